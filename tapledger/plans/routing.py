"""Resolve each tap's route from its bus's daily assignment or its shelter's corridor.

Lookups are exact, null-safe joins, and duplicate lookup keys produce duplicate matches. Input rows
must have ``source``, ``tanggal`` and ``site`` columns. Callers pass pre-aggregated totals rather
than individual taps where possible, so that the central shelter does not skew the joins.
"""

from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapledger.catalog import query
from tapledger.errors import InputError
from tapledger.functions.body_numbers import normalize_body_number
from tapledger.functions.expressions import named_exprs
from tapledger.functions.times import try_service_date
from tapledger.operators.combine import null_safe_join, union_all
from tapledger.plans.cleaning import FEEDS, Feed
from tapledger.plans.taps import get_customer_taps
from tapledger.sources.parquet import ParquetTables, Tables

UNKNOWN = "UNKNOWN"
BUS_DAY_KEYS = ["site", "tanggal"]

# Bus assignments vary by day. Shelter corridors do not, so lookup_day is null for shelters.
_ROUTE_JOIN_KEYS = ["site", "lookup_day", "source"]


def parse_assignments(assignments: DataFrame) -> DataFrame:
    """Add the parsed date as ``tanggal`` and the normalized body number as ``site``.

    Dates are validated eagerly, because the optimizer may prune a check inside a query plan and
    because a job must fail before it writes any output. Null dates are allowed.
    """
    parsed_df = assignments.withColumn("tanggal", try_service_date("tanggal_realisasi"))
    invalid_df = parsed_df.filter("tanggal IS NULL AND tanggal_realisasi IS NOT NULL")
    if invalid_row := invalid_df.select("tanggal_realisasi").head():
        raise InputError(
            f"bus_assignments holds {invalid_row[0]!r}, which is not a M/d/yyyy date"
        )
    return parsed_df.withColumn("site", normalize_body_number("bus_body_no"))


def get_listed_assignments(tables: Tables) -> DataFrame:
    """Return the rows from :func:`parse_assignments` whose route exists in the routes table."""
    assignments = parse_assignments(tables["bus_assignments"])
    return assignments.join(
        tables["routes"], F.expr("rute_realisasi = route_code"), "left_semi"
    )


def get_unambiguous_assignments(tables: Tables) -> DataFrame:
    """Return the ``assigned_route`` for each bus and day with exactly one distinct listed route."""
    route_aggs = named_exprs(
        assigned_route="min(rute_realisasi)", last_route="max(rute_realisasi)"
    )
    bus_days = get_listed_assignments(tables).groupBy(*BUS_DAY_KEYS).agg(*route_aggs)
    return bus_days.filter("assigned_route = last_route").drop("last_route")


def get_listed_shelters(tables: Tables) -> DataFrame:
    """Return the distinct non-null shelter names in the corridor lookup table as ``site``."""
    return (
        tables["shelter_corridors"]
        .selectExpr("shelter_name_var AS site")
        .dropna()
        .distinct()
    )


def fill_unknown_routes(routed_df: DataFrame) -> DataFrame:
    """Fill null route codes and route names with ``UNKNOWN``, each column independently."""
    return routed_df.fillna(UNKNOWN, ["route_code", "route_name"])


def _join_on_route_keys(df: DataFrame, lookup_df: DataFrame) -> DataFrame:
    keyed_df = df.selectExpr("*", "IF(source = 'bus', tanggal, NULL) AS lookup_day")
    return null_safe_join(keyed_df, lookup_df, _ROUTE_JOIN_KEYS).drop("lookup_day")


@dataclass(frozen=True)
class RouteLookup:
    """Lookup tables that map buses and shelters to route codes, and route codes to names."""

    codes: DataFrame
    routes: DataFrame

    @classmethod
    def build(cls, tables: Tables, standardize: bool = False) -> "RouteLookup":
        """Read the three lookup tables, raising on an invalid assignment date.

        The published reports join the tap's normalized body number to the assignment's raw one,
        so most buses do not match. Set ``standardize`` to normalize both sides.
        """
        buses = parse_assignments(tables["bus_assignments"]).selectExpr(
            "'bus' AS source",
            "tanggal AS lookup_day",
            "site" if standardize else "bus_body_no AS site",
            "rute_realisasi AS lookup_code",
        )
        shelters = tables["shelter_corridors"].selectExpr(
            "'shelter' AS source",
            "shelter_name_var AS site",
            "corridor_code",
            "CAST(corridor_code AS STRING) AS lookup_code",
        )
        routes = tables["routes"].select("route_code", "route_name")
        codes = union_all([buses, shelters])
        return cls(codes, routes.selectExpr("*", "route_code AS lookup_code"))

    def only(self, feed: Feed) -> "RouteLookup":
        """Return a lookup filtered to the given feed."""
        return RouteLookup(self.codes.filter(f"source = '{feed.source}'"), self.routes)

    def with_lookup_code(self, df: DataFrame) -> DataFrame:
        """Add ``lookup_code``, with one row per matching assignment or corridor; null if unmatched."""
        return _join_on_route_keys(df, self.codes)

    def with_listed_route(self, df: DataFrame) -> DataFrame:
        """Left join the routes table on ``lookup_code``, with one row per match; null if unmatched."""
        return null_safe_join(df, self.routes, ["lookup_code"])

    def route(self, df: DataFrame) -> DataFrame:
        """Apply both lookups, returning one row per combination of matches or one ``UNKNOWN`` row."""
        return fill_unknown_routes(self.with_listed_route(self.with_lookup_code(df)))

    def route_totals(self, totals: DataFrame) -> DataFrame:
        """Like :meth:`route`, but collapse duplicate lookup rows and count them in ``copies``.

        A total with a null ``source`` has no route. It matches nothing, so it remains a single row.
        """
        code_counts = self.codes.groupBy(*_ROUTE_JOIN_KEYS, "lookup_code").agg(
            *named_exprs(copies="count(*)")
        )
        joined_df = _join_on_route_keys(totals, code_counts).withColumn(
            "has_source", F.isnotnull("source")
        )
        routes = self.routes.withColumn("has_source", F.lit(True))
        routed_df = null_safe_join(joined_df, routes, ["lookup_code", "has_source"])
        return fill_unknown_routes(routed_df).fillna(1, ["copies"])

    def with_route_codes(self, df: DataFrame) -> DataFrame:
        """Add an array of distinct ``route_codes`` and a flag for whether a lookup row ``matched``.

        The join does not fan out, and the array holds at most the listed routes plus ``UNKNOWN``.
        """
        code_sets = (
            self.with_listed_route(self.codes)
            .groupBy(*_ROUTE_JOIN_KEYS)
            .agg(
                *named_exprs(
                    route_codes=f"collect_set(coalesce(route_code, '{UNKNOWN}'))"
                )
            )
        )
        return _join_on_route_keys(df, code_sets).withColumns(
            {
                "matched": F.isnotnull("route_codes"),
                "route_codes": F.expr(f"coalesce(route_codes, array('{UNKNOWN}'))"),
            }
        )

    def per_route(self, df: DataFrame) -> DataFrame:
        """Explode each input row into one row per distinct ``route_code``."""
        exploded_df = self.with_route_codes(df).withColumn(
            "route_code", F.explode("route_codes")
        )
        return exploded_df.drop("route_codes", "matched")

    def by_feed(self, taps: DataFrame) -> Iterator[tuple["RouteLookup", DataFrame]]:
        """Yield the lookup and taps for each feed, for joins that need individual taps.

        Shelter taps then join only the small corridor table, and are not shuffled along with the
        bus taps once the assignments exceed the broadcast threshold.
        """
        for feed in FEEDS:
            yield self.only(feed), taps.filter(f"source = '{feed.source}'")

    def subtotals(self, taps: DataFrame, /, *keys: str, **aggregates: str) -> DataFrame:
        """Compute SQL aggregates of the taps by ``keys`` and ``route_code``, separately per feed."""
        return union_all(
            lookup.per_route(feed_taps)
            .groupBy(*keys, "route_code")
            .agg(*named_exprs(**aggregates))
            for lookup, feed_taps in self.by_feed(taps)
        )


@query
def routed_taps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every customer tap with its route, for drilling down from the route report."""
    tables = ParquetTables(spark, data_dir)
    feeds = RouteLookup.build(tables).by_feed(get_customer_taps(tables))
    routed_df = union_all(lookup.route(taps) for lookup, taps in feeds)
    return routed_df.selectExpr(
        "source",
        "line_no",
        "uuid",
        "tanggal",
        "gate_in_boo",
        "fare_int",
        "lookup_code",
        "route_code",
        "route_name",
    )
