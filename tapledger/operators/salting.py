"""Salted joins for skewed keys.

Adaptive query execution splits a skewed join only in some plans, and only above its size
thresholds. When per-key row counts are already available, hot keys are salted explicitly instead.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapledger.operators.combine import null_safe_join

ROWS_PER_SALT = 1000
# Caps the size of the hot key broadcast. Any key beyond this limit holds less than 1 / SALTED_KEYS
# of the rows and is joined with a single salt.
SALTED_KEYS = 10_000


def salted_join(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    salt_by: Column | str,
    how: str = "left",
    counts: DataFrame | None = None,
    hint: str | None = None,
) -> DataFrame:
    """Run a left or inner :func:`null_safe_join`, salting hot keys to spread them across tasks.

    ``counts`` (default: ``table``) has one row per key, with its approximate row count in
    ``key_rows``. The salt is a hash of ``salt_by``, so it is deterministic across task retries, and
    matching rows in ``table`` are replicated once per salt. Wrong or missing counts affect only
    load balancing, never the result, which excludes ``key_rows``. Without a join ``hint`` for
    ``table``, Spark broadcasts it if it is below the session's broadcast threshold.
    """
    hot_keys = F.broadcast(
        (table if counts is None else counts)
        .filter(F.col("key_rows") > ROWS_PER_SALT)
        .select(*keys, F.ceil(F.col("key_rows") / ROWS_PER_SALT).alias("_salts"))
        .orderBy(F.desc("_salts"), *keys)
        .limit(SALTED_KEYS)
    )
    num_salts = F.coalesce("_salts", F.lit(1))

    def with_salt(df: DataFrame, salt: Column) -> DataFrame:
        return (
            null_safe_join(df, hot_keys, keys)
            .withColumn("_salt", salt)
            .drop("_salts", "key_rows")
        )

    salted = with_salt(rows, F.pmod(F.xxhash64(salt_by), num_salts))
    replicated = with_salt(table, F.explode(F.sequence(F.lit(0), num_salts - 1)))
    return null_safe_join(
        salted, replicated.hint(hint) if hint else replicated, [*keys, "_salt"], how
    ).drop("_salt")
