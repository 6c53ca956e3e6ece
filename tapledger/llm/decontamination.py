"""Detect and drop documents that contain exact or approximate matches of benchmark passages.

The benchmark is indexed in bounded-size blocks. Each block is broadcast and the documents are
searched map-side with :mod:`tapledger.llm.qgrams`, so neither text nor q-grams are shuffled and
frequent passages cause no skew. Each additional block costs one more pass over the documents.
"""

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapledger.llm.batches import map_texts
from tapledger.llm.corpus import text_or_empty
from tapledger.llm.prefix_sums import hash_bucket, with_prefix_sum
from tapledger.llm.qgrams import MatchRule, PassageIndex
from tapledger.operators.combine import null_safe_join, union_all
from tapledger.workspace import materialize, materialize_with_metrics

BLOCK_CHARS = 1_000_000


def _block_match_columns(
    benchmark: DataFrame, rule: MatchRule, block_chars: int
) -> Iterator[Column]:
    """Yield one column per benchmark block, containing that block's matches in ``text``.

    A block holds at most ``block_chars`` characters, excluding its last item.
    """
    items = benchmark.select(
        F.struct("item_id", text_or_empty().alias("text")).alias("item")
    )
    sized_items = items.distinct().withColumns(
        {
            "chars": F.length("item.text") + 1,
            "slice": hash_bucket("item"),
        }
    )
    item_offsets = with_prefix_sum(
        sized_items.withColumn("all", F.lit(0)), "chars", "all", ["slice"], "item"
    )
    blocks, metrics = materialize_with_metrics(
        item_offsets.selectExpr("item.*", f"sum_before div {block_chars} AS block"),
        numbers="collect_set(block)",
    )
    id_type = benchmark.schema["item_id"].dataType.simpleString()
    return_type = (
        f"array<struct<item_id: {id_type}, start: long, end: long, edits: int>>"
    )

    def build_match_column(block_items: list) -> Column:
        item_ids = [item.item_id for item in block_items]
        index = PassageIndex([item.text for item in block_items], rule)

        def search(texts: list[str]) -> list[list[tuple]]:
            return [
                [(item_ids[i], *rest) for i, *rest in matches]
                for matches in index.search(texts)
            ]

        return map_texts(F.col("text"), search, return_type)

    for block_id in sorted(metrics["numbers"]) or [0]:
        yield build_match_column(blocks.filter(F.col("block") == block_id).collect())


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: MatchRule = MatchRule(),
    block_chars: int = BLOCK_CHARS,
) -> DataFrame:
    """Return one row per document span that matches an item of ``benchmark`` (item_id, text).

    The columns are ``doc_id``, ``item_id``, ``start`` and ``end`` (code point offsets in the
    document, end exclusive) and ``edits``, the edit distance of the closest passage at that span.
    Null and empty texts on either side never match. Duplicate benchmark rows count once, while
    duplicate documents are each reported.
    """
    match_columns = _block_match_columns(benchmark, rule, block_chars)
    return union_all(
        materialize(docs.select("doc_id", F.inline(matches)))
        for matches in match_columns
    )


def flag_contaminated(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """Return ``doc_id``, a ``contaminated`` flag and the sorted ``matches`` for each input row.

    Matches come from :func:`find_leaks`. Rows with the same id, including a null id, share their
    matches.
    """
    match = F.struct("item_id", "start", "end", "edits")
    leaks = find_leaks(docs, benchmark, **options)
    matches_by_doc = leaks.groupBy("doc_id").agg(
        F.sort_array(F.collect_set(match)).alias("matches")
    )
    return null_safe_join(docs.select("doc_id"), matches_by_doc, ["doc_id"]).select(
        "doc_id",
        F.isnotnull("matches").alias("contaminated"),
        F.coalesce("matches", F.array()).alias("matches"),
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: MatchRule = MatchRule(),
    block_chars: int = BLOCK_CHARS,
) -> DataFrame:
    """Keep only the rows with no :func:`find_leaks` match, checking each row on its own text."""
    for block_index, matches in enumerate(
        _block_match_columns(benchmark, rule, block_chars)
    ):
        # Materialize between blocks so that no task holds two indexes at once.
        docs = (materialize(docs) if block_index else docs).filter(F.size(matches) == 0)
    return docs
