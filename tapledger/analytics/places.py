"""Infer locations from tap positions, since no table has coordinates for shelters or bus stops."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapledger.catalog import query
from tapledger.functions.expressions import named_exprs
from tapledger.functions.geo import to_cartesian, haversine_metres, is_valid_position
from tapledger.operators.combine import null_safe_join
from tapledger.operators.components import with_connected_components
from tapledger.operators.medians import exact_medians
from tapledger.plans.cleaning import BUS_FEED, SHELTER_FEED
from tapledger.plans.routing import get_listed_shelters
from tapledger.plans.taps import get_customer_taps
from tapledger.sources.parquet import ParquetTables
from tapledger.workspace import materialize, materialize_with_metrics

WALKING_METRES = 500
CELLS_PER_DEGREE = 1000

# Bin widths in degrees: about ten metres, then about a centimetre.
_MEDIAN_BINS = (1e-4, 1e-7)

# Adjacency is symmetric, so four of a cell's eight neighbours are enough to find every edge.
_FORWARD_NEIGHBOURS = ((0, 1), (1, -1), (1, 0), (1, 1))


def locate_shelters(shelter_taps: DataFrame, shelters: DataFrame) -> DataFrame:
    """Locate each listed shelter at its median tap coordinates, which are robust to GPS outliers."""
    axes = ["latitude", "longitude"]
    located_taps = shelter_taps.filter(is_valid_position()).join(
        shelters, "site", "left_semi"
    )
    coordinates = located_taps.unpivot("site", axes, "axis", "degrees")
    centres = (
        exact_medians(coordinates, ["site", "axis"], "degrees", _MEDIAN_BINS)
        .groupBy("site", "size")
        .agg(
            *named_exprs(
                **{axis: f"max(IF(axis = '{axis}', median, NULL))" for axis in axes}
            )
        )
    )
    return shelters.join(centres, "site", "left").selectExpr(
        "site AS shelter_name_var",
        "coalesce(size, 0) AS position_count",
        "latitude",
        "longitude",
    )


def _index_places_by_voxel(
    places: DataFrame, name_col: str, voxel_metres: float, join_keys: Sequence[str]
) -> DataFrame:
    """Build a spatial index mapping each voxel to the places in it or in an adjacent voxel."""
    voxels = places.dropna(subset=["latitude"]).withColumns(to_cartesian())
    for axis in "xyz":
        voxel_coord = f"floor({axis} / {voxel_metres})"
        voxels = voxels.withColumn(
            axis, F.expr(f"explode(sequence({voxel_coord} - 1, {voxel_coord} + 1))")
        )
    nearby_expr = f"collect_list(struct({name_col} AS name, latitude, longitude))"
    return materialize(
        voxels.groupBy(*join_keys, "x", "y", "z").agg(*named_exprs(nearby=nearby_expr))
    )


def with_nearest_place(
    taps: DataFrame,
    places: DataFrame,
    name_col: str,
    max_metres: float,
    join_keys: Sequence[str] = (),
) -> DataFrame:
    """Add ``name_col`` and ``distance_m`` for the nearest place within ``max_metres``.

    Both are null if no place is in range or the tap's position is invalid. A place must match the
    tap on ``join_keys``, and ties go to the smallest name. Each tap joins to at most one row, which
    lists the few places around its voxel, so taps are neither duplicated nor re-aggregated.
    """
    is_valid = is_valid_position()
    voxel_cols = {
        axis: F.when(is_valid, F.floor(coord / max_metres))
        for axis, coord in to_cartesian().items()
    }

    def to_distance_struct(place):
        distance = haversine_metres(
            "latitude", "longitude", place.latitude, place.longitude
        )
        return F.struct(distance.alias("distance_m"), place["name"].alias("name"))

    is_in_range = f"nearest.distance_m <= {max_metres}"
    return (
        taps.withColumns(voxel_cols)
        .join(
            _index_places_by_voxel(places, name_col, max_metres, join_keys),
            [*join_keys, *voxel_cols],
            "left",
        )
        .withColumn("nearest", F.array_min(F.transform("nearby", to_distance_struct)))
        .selectExpr(
            "* EXCEPT (x, y, z, nearby, nearest)",
            f"IF({is_in_range}, nearest.name, NULL) AS {name_col}",
            f"IF({is_in_range}, nearest.distance_m, NULL) AS distance_m",
        )
    )


def with_grid_cell(
    taps: DataFrame, cells_per_degree: float = CELLS_PER_DEGREE
) -> DataFrame:
    """Keep taps with a valid position and add their grid cell as ``cell_lat`` and ``cell_lon``."""
    return taps.filter(is_valid_position()).selectExpr(
        "*",
        f"int(floor(latitude * {cells_per_degree}D)) AS cell_lat",
        f"int(floor(longitude * {cells_per_degree}D)) AS cell_lon",
    )


def with_cell_components(cells: DataFrame) -> DataFrame:
    """Add ``component``, the smallest cell in each group connected by sides or corners."""

    def cell_expr(lat_offset: int, lon_offset: int) -> str:
        return f"struct(cell_lat + {lat_offset} AS cell_lat, cell_lon + {lon_offset} AS cell_lon)"

    nodes = cells.selectExpr("*", f"{cell_expr(0, 0)} AS node")
    neighbours = ", ".join(cell_expr(*offset) for offset in _FORWARD_NEIGHBOURS)
    candidate_edges = nodes.selectExpr(
        "node AS a", f"explode(array({neighbours})) AS b"
    )
    return with_connected_components(
        nodes, candidate_edges.join(nodes.selectExpr("node AS b"), "b", "left_semi")
    )


def find_hotspots(bus_taps: DataFrame) -> DataFrame:
    """Return grid cells with at least the mean boarding count, labeled by connected component."""
    cells, metrics = materialize_with_metrics(
        with_grid_cell(bus_taps.filter("gate_in_boo"))
        .groupBy("cell_lat", "cell_lon")
        .agg(*named_exprs(boardings="count(*)")),
        at_least_mean="coalesce((sum(boardings) + count(*) - 1) div greatest(count(*), 1), 0)",
    )
    dense_cells = materialize(
        with_cell_components(cells.filter(f"boardings >= {metrics['at_least_mean']}"))
    )
    hotspots = dense_cells.groupBy("component").agg(
        *named_exprs(hotspot_cells="count(*)", hotspot_boardings="sum(boardings)")
    )
    return null_safe_join(dense_cells, hotspots, ["component"]).selectExpr(
        "cell_lat",
        "cell_lon",
        "boardings",
        "component.cell_lat AS hotspot_lat",
        "component.cell_lon AS hotspot_lon",
        "hotspot_cells",
        "hotspot_boardings",
    )


@query
def shelter_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate shelter coordinates, which the shelter list lacks, from noisy tap positions."""
    tables = ParquetTables(spark, data_dir)
    return locate_shelters(
        get_customer_taps(tables, [SHELTER_FEED]), get_listed_shelters(tables)
    )


@query
def nearest_shelter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match bus taps to the nearest walkable shelter to show where buses feed the corridors."""
    taps = get_customer_taps(ParquetTables(spark, data_dir), [BUS_FEED]).filter(
        is_valid_position()
    )
    shelters = shelter_locations(spark, data_dir)
    enriched_taps = with_nearest_place(
        taps, shelters, "shelter_name_var", WALKING_METRES
    )
    return enriched_taps.select(
        "line_no", "tanggal", "gate_in_boo", "shelter_name_var", "distance_m"
    )


@query
def boarding_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find bus boarding hotspots as connected components of high-density grid cells."""
    return find_hotspots(get_customer_taps(ParquetTables(spark, data_dir), [BUS_FEED]))
