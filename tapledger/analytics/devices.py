"""Health metrics for gates and bus readers, based on all transactions including declined ones."""

from pyspark.sql import DataFrame, SparkSession

from tapledger.catalog import query
from tapledger.functions.expressions import named_exprs
from tapledger.functions.times import week_start
from tapledger.operators.combine import null_safe_join
from tapledger.operators.timeline import Timeline, apply_over_timelines, find_hot_keys
from tapledger.plans.cleaning import SHELTER_FEED
from tapledger.plans.taps import get_transactions
from tapledger.sources.parquet import ParquetTables
from tapledger.workspace import materialize

MIN_OUTAGE_HOURS = 2


def weekly_failure_rates(taps: DataFrame) -> DataFrame:
    """Compute each device's weekly tap failure rate alongside the overall rate of its feed."""
    device_counts = (
        taps.filter("tanggal IS NOT NULL")
        .groupBy(
            week_start("tanggal").alias("week_start"),
            "source",
            "site",
            "terminal_name_var",
        )
        .agg(*named_exprs(taps="count(*)", failed_taps="count_if(NOT is_pelanggan)"))
    )
    join_keys = ["week_start", "source"]
    feed_rates = device_counts.groupBy(*join_keys).agg(
        *named_exprs(source_rate="sum(failed_taps) / sum(taps)")
    )
    return null_safe_join(
        device_counts.selectExpr("*", "failed_taps / taps AS failure_rate"),
        feed_rates,
        join_keys,
    )


def _find_tap_gaps(taps: DataFrame, min_hours: int) -> DataFrame:
    """Find intraday gaps of at least ``min_hours`` between consecutive taps at each gate.

    Taps are pre-aggregated by hour, since only an hour's first or last tap can bound such a gap.
    """
    gate_keys = ["shelter_day", "site", "terminal_name_var"]
    active_hours = taps.groupBy(*gate_keys, *named_exprs(hour="hour(tap_time)")).agg(
        *named_exprs(first_tap="min(tap_time)", last_tap="max(tap_time)")
    )
    return (
        Timeline(gate_keys, ["hour"])
        .with_previous(active_hours, "last_tap")
        .filter(f"first_tap - previous_last_tap >= INTERVAL {min_hours} HOURS")
        .selectExpr(
            *gate_keys, "previous_last_tap AS silent_from", "first_tap AS silent_until"
        )
    )


def find_gate_outages(
    shelter_taps: DataFrame, min_hours: int = MIN_OUTAGE_HOURS
) -> DataFrame:
    """Find gaps of at least ``min_hours`` whole hours at a gate while its shelter had other taps.

    The other taps are counted as the difference between the shelter's running counts at the two
    ends of the gap, which avoids a range join. Only hours that overlap a gap are counted.
    """
    required_cols = ["site", "terminal_name_var", "tap_time", "line_no"]
    valid_taps = shelter_taps.dropna(subset=required_cols)
    taps = materialize(
        valid_taps.selectExpr("concat(site, tanggal) AS shelter_day", *required_cols)
    )
    gaps = materialize(_find_tap_gaps(taps, min_hours))
    gap_hours = gaps.selectExpr(
        "shelter_day",
        "explode(sequence(hour(silent_from), hour(silent_until))) AS hour",
    )
    taps_with_hour = taps.selectExpr(
        "shelter_day", "hour(tap_time) AS hour", "tap_time", "line_no"
    )
    gap_hour_taps = null_safe_join(
        taps_with_hour, gap_hours.distinct(), ["shelter_day", "hour"], "left_semi"
    )

    def compute_running_counts(df: DataFrame, timeline: Timeline) -> DataFrame:
        return (
            timeline.with_running(df, "position", "sum", "1")
            .groupBy(*timeline.keys, "tap_time")
            .agg(
                *named_exprs(
                    taps_before="min(position) - 1", taps_through="max(position)"
                )
            )
        )

    day_timeline = Timeline(["shelter_day"], ["tap_time", "line_no"])
    running_counts = apply_over_timelines(
        gap_hour_taps,
        day_timeline,
        compute_running_counts,
        find_hot_keys(taps, "shelter_day"),
    )
    outage_keys = [
        *named_exprs(shelter_name_var="site"),
        "terminal_name_var",
        "silent_from",
        "silent_until",
    ]
    return (
        gaps.selectExpr("*", "explode(array(silent_from, silent_until)) AS tap_time")
        .join(running_counts, ["tap_time", "shelter_day"])
        .groupBy(*outage_keys)
        .agg(
            *named_exprs(
                other_taps="sum(IF(tap_time = silent_until, taps_before, -taps_through))"
            )
        )
        .filter("other_taps > 0")
    )


@query
def device_failure_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly tap failure rates per gate and bus to find readers that need repair."""
    return weekly_failure_rates(get_transactions(ParquetTables(spark, data_dir)))


@query
def terminal_silences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect outages where a gate records no taps for hours while others in its shelter do."""
    return find_gate_outages(
        get_transactions(ParquetTables(spark, data_dir), [SHELTER_FEED])
    )
