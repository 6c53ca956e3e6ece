"""Replay of an archived feed as a sequence of simulated deliveries.

Used to run the incremental and streaming jobs over historical data. Every archived row appears
unchanged in exactly one delivery.
"""

import datetime as dt
from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapledger import files
from tapledger.functions.times import parse_tap_time
from tapledger.sources.parquet import Tables
from tapledger.workspace import run_in_parallel, temporary_folder, write_scratch


def split_by_line(df: DataFrame, num_deliveries: int) -> list[DataFrame]:
    """Split a DataFrame into consecutive ``line_no`` ranges with roughly equal row counts."""
    quantiles = [i / num_deliveries for i in range(1, num_deliveries + 1)]
    (upper_bounds,) = df.agg(F.percentile_approx("line_no", quantiles, 100)).head()
    deliveries = []
    for upper_bound in (upper_bounds or [0] * num_deliveries)[:-1]:
        deliveries.append(df.filter(f"line_no <= {upper_bound}L"))
        df = df.filter(f"line_no > {upper_bound}L")
    return [*deliveries, df]


def split_by_arrival(
    taps_df: DataFrame, cutoffs: Sequence[dt.datetime]
) -> list[DataFrame]:
    """Split raw taps by insert time at each ascending cutoff; later and undated taps come last.

    Valid timestamp strings sort by date, so a range filter on the raw string lets the scan skip
    other deliveries.
    """
    raw_insert_time = F.col("insert_on_dtm")
    insert_time = parse_tap_time("insert_on_dtm")
    deliveries = []
    is_undelivered = F.lit(True)
    start_date = dt.date.min
    for cutoff in cutoffs:
        is_before_cutoff = insert_time < F.expr(f"TIMESTAMP_NTZ '{cutoff}'")
        in_date_range = raw_insert_time.between(
            str(start_date), str(cutoff.date() + dt.timedelta(days=1))
        )
        deliveries.append(
            taps_df.filter(in_date_range & is_undelivered & is_before_cutoff)
        )
        is_undelivered = ~is_before_cutoff.eqNullSafe(True)
        start_date = cutoff.date()
    return [*deliveries, taps_df.filter(is_undelivered)]


def deliver_files(
    spark: SparkSession, tables: Tables, landing_dir: str, num_deliveries: int
) -> Iterator[int]:
    """Deliver each table to ``<landing_dir>/<table>`` in line order, yielding after each delivery."""
    delivery_dirs = [f"delivery-{index:05d}" for index in range(num_deliveries)]
    with temporary_folder(spark, landing_dir) as staging_dir:

        def stage_table(name: str) -> None:
            paths = [
                f"{staging_dir}/{name}/{delivery_dir}" for delivery_dir in delivery_dirs
            ]
            write_args = zip(split_by_line(tables[name], num_deliveries), paths)
            run_in_parallel(spark, lambda args: write_scratch(*args), write_args)
            files.make_directory(spark, f"{landing_dir}/{name}")

        run_in_parallel(spark, stage_table, tables)
        for index, delivery_dir in enumerate(delivery_dirs):
            for name in tables:
                files.move(
                    spark,
                    f"{staging_dir}/{name}/{delivery_dir}",
                    f"{landing_dir}/{name}/{delivery_dir}",
                )
            yield index
