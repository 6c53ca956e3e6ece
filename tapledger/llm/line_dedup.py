"""Removing repeated passages by overlapping windows of lines, with built-in functions only.

Every run of three consecutive lines is hashed. Where a window occurs more than once in the corpus,
the first occurrence stays and the lines of all later ones go. A single common line, such as a
greeting, is therefore kept wherever its neighbours differ.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapledger.llm.arrays import let, runs
from tapledger.llm.corpus import row_key, text_or_empty
from tapledger.operators.salting import salted_join
from tapledger.workspace import materialize


def _split_lines() -> Column:
    return F.split(text_or_empty(), "\n")


def _hash_windows(lines: Column, width: int) -> Column:
    """Each window's hash, in halves ``high`` and ``low``, and its ``start`` and ``end`` line."""
    numbered = F.transform(
        lines,
        lambda line, at: F.struct(
            F.btrim(line, F.lit(" \t\r")).alias("text"), at.alias("at")
        ),
    )

    def describe(window: Column) -> Column:
        return F.struct(
            F.xxhash64(F.lit(0), window["text"]).alias("high"),
            F.xxhash64(F.lit(1), window["text"]).alias("low"),
            window[0]["at"].alias("start"),
            (window[width - 1]["at"] + 1).alias("end"),
        )

    def slide(filled: Column) -> Column:
        openers = F.slice(filled, 1, F.greatest(F.size(filled) - width + 1, F.lit(0)))
        return F.transform(
            openers, lambda _, at: let(F.slice(filled, at + 1, width), describe)
        )

    return let(F.filter(numbered, lambda line: line["text"] != ""), slide)


def _merge_windows(windows: Column) -> Column:
    """Join the windows that overlap or touch into spans."""
    chains = runs(
        F.sort_array(windows), lambda before, after: after["start"] > before["end"]
    )
    return F.transform(
        chains,
        lambda chain: F.struct(
            chain[0]["start"].alias("start"),
            F.element_at(chain, -1)["end"].alias("end"),
        ),
    )


def _lines_outside_spans(lines: Column, spans: Column) -> Column:
    """The lines before, between and after the spans."""
    starts = F.concat(F.array(F.lit(0)), spans["end"])
    ends = F.concat(spans["start"], F.array(F.size(lines)))
    gaps = F.zip_with(
        starts, ends, lambda start, end: F.slice(lines, start + 1, end - start)
    )
    return F.flatten(gaps)


def find_repeated_spans(docs: DataFrame, width: int = 3) -> DataFrame:
    """The ``row_key`` of each document that repeats earlier windows, and the ``spans`` they cover.

    A window's first occurrence is an aggregate, which is reduced before the shuffle, and the join
    with it is salted for the common windows. A passage may thus be in any share of the rows.
    """
    # Selected beside the windows, the key would hash the whole text once for each of them.
    keyed = docs.select(row_key(docs), "text")
    windows = materialize(
        keyed.select("row_key", F.inline(_hash_windows(_split_lines(), width)))
    )
    place = F.struct("row_key", "start")
    repeated = materialize(
        windows.groupBy("high", "low")
        .agg(F.min(place).alias("first_place"), F.count("*").alias("key_rows"))
        .filter("key_rows > 1")
    )
    occurrences = salted_join(windows, repeated, ["high", "low"], place, "inner")
    later = occurrences.filter(place != F.col("first_place"))
    covered = later.groupBy("row_key").agg(
        F.collect_set(F.struct("start", "end")).alias("windows")
    )
    return covered.select("row_key", _merge_windows(F.col("windows")).alias("spans"))


def remove_repeated_lines(docs: DataFrame, width: int = 3) -> DataFrame:
    """Cut from each document the windows of ``width`` lines that occur earlier in the corpus.

    Returns one row per input row: ``doc_id``, the remaining ``text``, ``n_lines``,
    ``removed_lines`` and ``removed_spans`` (line numbers from 0, end exclusive). Earlier means a
    lower id, or a lower line of the same document. A later window goes whole, also where it
    overlaps the first.

    Lines are compared without outer blanks. Blank lines do not count towards a window, and go only
    from within one. A text with fewer lines than a window is unchanged, and null stays null.
    Identical rows are one document, and each gets its result.
    """
    if width < 1:
        raise ValueError("a window needs at least one line")
    # Spans grow with the corpus, so they are never broadcast; hashing them spares sorting texts.
    spans = materialize(find_repeated_spans(docs, width)).hint("shuffle_hash")
    texts = docs.select(row_key(docs), F.col("text").cast("string").alias("text"))
    remaining = let(
        _split_lines(),
        lambda lines: F.array_join(_lines_outside_spans(lines, F.col("spans")), "\n"),
    )
    removed = F.coalesce("spans", F.array())
    lengths = F.transform(removed, lambda span: span["end"] - span["start"])
    return texts.join(spans, "row_key", "left").select(
        "row_key.doc_id",
        F.when(F.isnull("spans"), F.col("text")).otherwise(remaining).alias("text"),
        F.when(F.col("text") != "", F.size(_split_lines()))
        .otherwise(0)
        .alias("n_lines"),
        F.aggregate(lengths, F.lit(0), lambda total, more: total + more).alias(
            "removed_lines"
        ),
        removed.alias("removed_spans"),
    )
