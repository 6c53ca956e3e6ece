"""Simulate daily and weekly fare caps to measure revenue impact and how many cards benefit."""

import itertools
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapledger.catalog import query
from tapledger.functions.expressions import named_exprs
from tapledger.functions.times import week_start
from tapledger.plans.taps import get_customer_taps
from tapledger.sources.parquet import ParquetTables


class CapPolicy(NamedTuple):
    """Maximum amount charged to a card per day and per week (Monday to Sunday)."""

    daily_cap: int
    weekly_cap: int


CANDIDATE_POLICIES = tuple(
    itertools.starmap(
        CapPolicy, itertools.product((8000, 12_000, 20_000), (40_000, 60_000))
    )
)


def price_policies(taps: DataFrame, policies: Sequence[CapPolicy]) -> DataFrame:
    """Compute total and capped cards, and revenue before and after capping, per policy and week.

    Only taps with a date and a positive fare are included; taps without a card pay in full. Taps
    are aggregated to seven daily totals per card and week before the policies are applied, so
    adding a policy does not add a shuffle.
    """
    card_weeks = (
        taps.filter("tanggal IS NOT NULL AND fare_int > 0")
        .groupBy("card_number_var", week_start("tanggal").alias("week_start"))
        .agg(
            F.sum("fare_int").alias("fares"),
            F.array(
                *[
                    F.expr(f"sum(IF(weekday(tanggal) = {day}, fare_int, 0))")
                    for day in range(7)
                ]
            ).alias("days"),
        )
    )
    policy_array = F.array(
        *[F.struct(*map(F.lit, policy)) for policy in dict.fromkeys(policies)]
    )
    daily_capped_sum = (
        "aggregate(days, 0L, (total, day) -> total + least(day, daily_cap))"
    )
    return (
        card_weeks.select("*", F.inline(policy_array).alias(*CapPolicy._fields))
        .selectExpr(
            "*",
            f"IF(card_number_var IS NULL, fares, least({daily_capped_sum}, weekly_cap)) AS paid",
        )
        .groupBy(*CapPolicy._fields, "week_start")
        .agg(
            *named_exprs(
                cards="count(card_number_var)",
                capped_cards="count_if(paid < fares)",
                total_amount="sum(fares)",
                capped_amount="sum(paid)",
            )
        )
    )


@query
def simulate_fare_caps(
    spark: SparkSession,
    data_dir: str,
    policies: Sequence[CapPolicy] = CANDIDATE_POLICIES,
) -> DataFrame:
    """Simulate candidate daily and weekly fare caps, reporting retained revenue and capped cards."""
    return price_policies(get_customer_taps(ParquetTables(spark, data_dir)), policies)
