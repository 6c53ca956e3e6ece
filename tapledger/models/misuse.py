"""Rank cards for inspection by combining several misuse signals.

Each signal is a count, compared with its expected value given the card's usage and the rate across
all cards. The excess is measured as a Poisson deviance, so one anomalous tap out of three is not
significant. It is then scaled by the mean deviance across all cards, so common behaviours carry
less weight than rare ones.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapledger.analytics.cards import with_jump_flags
from tapledger.analytics.revenue import DEBITED_AMOUNT
from tapledger.catalog import query
from tapledger.functions.expressions import named_exprs
from tapledger.functions.geo import is_valid_position
from tapledger.operators.timeline import (
    Timeline,
    apply_over_timelines,
    with_global_rank,
)
from tapledger.plans.taps import CARD_TIMELINE, find_hot_cards, get_transactions
from tapledger.sources.parquet import ParquetTables
from tapledger.workspace import materialize_with_metrics

# Maps each signal to its exposure: the usage count it is normally proportional to.
MISUSE_SIGNALS = {
    "taps": "active_days",
    "jumps": "taps",
    "free_rides": "taps",
    "refusals": "taps",
    "unexplained_debits": "taps",
    "wrong_debits": "taps",
}


def count_misuse_signals(
    taps: DataFrame, hot_cards: Sequence[str] | None = None
) -> DataFrame:
    """Count active days and :data:`MISUSE_SIGNALS` per card, using timestamped transactions."""
    position_cols = {
        axis: F.when(is_valid_position(), F.col(axis))
        for axis in ("latitude", "longitude")
    }
    flagged_taps = (
        taps.dropna(subset=["card_number_var", "tap_time"])
        .withColumns(position_cols)
        .selectExpr(
            *CARD_TIMELINE.columns,
            *position_cols,
            "balance_before_int",
            "balance_after_int",
            "is_pelanggan AND gate_in_boo AND free_service_boo AS is_free",
            "status_var IN ('F', 'f') AS is_refused",
            f"is_pelanggan AND {DEBITED_AMOUNT} != fare_int AS is_wrong",
        )
    )

    def aggregate_by_card(df: DataFrame, timeline: Timeline) -> DataFrame:
        lagged = with_jump_flags(
            timeline.with_previous(df, "tap_time", *position_cols, "balance_after_int")
        )
        return lagged.groupBy(*timeline.keys).agg(
            *named_exprs(
                active_days="count_if(NOT date(tap_time) <=> date(previous_tap_time))",
                taps="count(*)",
                jumps="count_if(is_jump)",
                free_rides="count_if(is_free)",
                refusals="count_if(is_refused)",
                unexplained_debits="count_if(balance_before_int < previous_balance_after_int)",
                wrong_debits="count_if(is_wrong)",
            )
        )

    return apply_over_timelines(
        flagged_taps, CARD_TIMELINE, aggregate_by_card, hot_cards
    )


def rank_by_misuse_score(counts: DataFrame) -> DataFrame:
    """Add ``misuse_score``, its top signal ``main_sign``, and a 1-based ``inspection_rank``."""
    cards, rates = materialize_with_metrics(
        counts,
        **{
            signal: f"coalesce(sum({signal}) / sum({exposure}), 0)"
            for signal, exposure in MISUSE_SIGNALS.items()
        },
    )

    def deviance(signal: str) -> str:
        expected = f"({rates[signal]}D * {MISUSE_SIGNALS[signal]})"
        unit_deviance = (
            f"2 * ({signal} * ln({signal} / {expected}) - {signal} + {expected})"
        )
        return f"IF({signal} > {expected}, greatest({unit_deviance}, 0), 0)"

    dispersions = cards.agg(
        *named_exprs(**{s: f"greatest(avg({deviance(s)}), 1)" for s in MISUSE_SIGNALS})
    ).head()
    scaled = [
        f"struct({deviance(s)} / {dispersions[s]}D AS excess, '{s}' AS sign)"
        for s in MISUSE_SIGNALS
    ]
    scored = cards.selectExpr("*", f"array({', '.join(scaled)}) AS signs").selectExpr(
        "* EXCEPT (signs)",
        "round(sqrt(aggregate(signs.excess, 0D, (total, one) -> total + one)), 6) AS misuse_score",
        "IF(array_max(signs).excess > 0, array_max(signs).sign, NULL) AS main_sign",
    )
    return with_global_rank(
        scored, "inspection_rank", "misuse_score", "card_number_var"
    )


@query
def score_card_misuse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank cards for inspection by anomalies in travel, free rides, refusals and debits."""
    tables = ParquetTables(spark, data_dir)
    return rank_by_misuse_score(
        count_misuse_signals(get_transactions(tables), find_hot_cards(tables))
    )
