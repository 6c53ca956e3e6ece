"""Fuzzy string joins by edit distance, without a cross join."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def edit_distance_join(
    texts: DataFrame,
    text_col: str,
    candidates: DataFrame,
    candidate_col: str,
    max_edits: int,
) -> DataFrame:
    """Join rows whose strings are at most ``max_edits`` edits apart, and add ``edit_distance``.

    Each candidate is split into ``max_edits + 1`` segments. At least one segment survives the edits
    intact, shifted by at most ``max_edits`` positions, so an equi-join on segments finds every
    match (Li et al., "Pass-Join", VLDB 2011). A pair appears once per matching segment.
    """
    num_segments = max_edits + 1
    start = f"CAST(full_length * piece_no div {num_segments} AS INT)"
    width = f"CAST(full_length * (piece_no + 1) div {num_segments} AS INT) - {start}"
    segment_index = F.expr(f"explode(sequence(0, {max_edits}))")

    segments = (
        candidates.withColumn("full_length", F.length(candidate_col))
        .withColumn("piece_no", segment_index)
        .withColumn("piece", F.expr(f"substr({candidate_col}, {start} + 1, {width})"))
    )
    lengths = f"sequence(greatest(length({text_col}) - {max_edits}, 0), length({text_col}) + {max_edits})"
    offsets = f"sequence(greatest({start} - {max_edits}, 0), {start} + {max_edits})"
    substrings = f"array_distinct(transform({offsets}, place -> substr({text_col}, place + 1, {width})))"
    probes = (
        texts.withColumn("full_length", F.expr(f"explode({lengths})"))
        .withColumn("piece_no", segment_index)
        .withColumn("piece", F.expr(f"explode({substrings})"))
    )
    join_keys = ["full_length", "piece_no", "piece"]
    return (
        probes.join(segments, join_keys)
        .drop(*join_keys)
        .withColumn("edit_distance", F.levenshtein(text_col, candidate_col))
        .filter(f"edit_distance <= {max_edits}")
    )
