"""Tests for the q-gram filter, checked against full alignment, and the decontamination jobs."""

import random

import numpy as np
import pyarrow as pa
import pytest

from tapledger.llm import batches, qgrams
from tapledger.llm.decontamination import drop_contaminated, flag_contaminated
from tapledger.llm.qgrams import MatchRule, PassageIndex
from tapledger.llm.queries import benchmark_leaks
from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_DOCUMENTS,
    documents,
    collect_ids,
    make_text,
    read_sample_rows,
    table,
)

BENCHMARK_ITEMS = [make_text(f"item {n}", 40) for n in range(4)]


def reference_min_edits(item: str, text: str, rule: MatchRule) -> int | None:
    """Return the minimum edit distance of a matching passage of any offset and length, by full DP."""
    item, text = (
        np.array([ord(c) for c in " ".join(string.split())]) for string in (item, text)
    )
    if len(item) < rule.min_chars:
        return None
    offsets = np.arange(len(text) + 1)
    distances = np.zeros((len(item) + 1, len(text) + 1), int)
    for length in range(1, len(item) + 1):
        distances = distances[:-1]
        mismatches = item[length - 1 :, None] != text
        distances = np.c_[
            distances[:, 0] + 1,
            np.minimum(distances[:, :-1] + mismatches, distances[:, 1:] + 1),
        ]
        distances = np.minimum.accumulate(distances - offsets, axis=1) + offsets
        if length >= min(
            len(item), rule.passage_chars
        ) and distances.min() <= rule.edits(length):
            return distances.min()
    return None


def add_typos(text: str, rate: float, rng: random.Random) -> str:
    """Randomly delete, substitute and insert characters at the given rate."""
    return "".join(
        rng.choice(["", "x", f"{c}y"]) if rng.random() < rate else c for c in text
    )


@pytest.mark.parametrize("at_once", [1 << 19, 150])
@pytest.mark.parametrize("rule", [MatchRule(), MatchRule(40, 12, edit_rate=0.2, q=3)])
def test_qgram_filter_matches_full_alignment(rule, at_once, monkeypatch):
    monkeypatch.setattr(qgrams, "_HITS_AT_ONCE", at_once)
    monkeypatch.setattr(batches, "CHUNK_BYTES", at_once // 4)
    rng = random.Random(at_once)
    items = [make_text(n, num_words) for n, num_words in enumerate((1, 6, 12, 26))] + [
        "ab" * 20,
        "",
    ]
    texts = []
    for n in range(60):
        noisy_item = add_typos(
            items[n % 5], rng.uniform(0.5, 1.6) * rule.edit_rate, rng
        )
        texts.append(
            f"{make_text(-n - 9, n % 3 * 4)} {noisy_item} {make_text(n + 99, n % 2 * 5)}"
        )
    texts += [items[2][:40], items[2][40:], ""]

    results = PassageIndex(items, rule).search(texts)
    min_edits = [
        [
            min((m[3] for m in matches if m[0] == item_index), default=None)
            for item_index in range(len(items))
        ]
        for matches in results
    ]
    assert min_edits == [
        [reference_min_edits(item, text, rule) for item in items] for text in texts
    ]
    assert 15 < sum(map(bool, results)) < 55


@pytest.mark.parametrize(
    ("length", "changed", "is_found"),
    [
        (50, [], True),
        (50, range(6, 35, 7), True),
        (50, range(6, 42, 7), False),
        (44, [], False),
        (60, range(20, 38, 3), True),
        (90, range(41, 50), True),
        (100, range(10, 100, 20), True),
        (110, range(5, 110, 14), True),
    ],
)
def test_excerpt_matching_is_independent_of_offset(length, changed, is_found):
    # The item is synthetic, and its excerpts are deliberately corrupted.
    item = make_text("quoted", 90).replace(" ", "")
    texts = [
        "".join(
            "x" if n in changed else c
            for n, c in enumerate(item[start : start + length])
        )
        for start in range(len(item) - length + 1)
    ]
    results = PassageIndex([item], MatchRule()).search(texts)
    spans = [[match[:3] for match in matches] for matches in results]
    assert spans == [[(0, 0, length)] if is_found else []] * len(texts)


@pytest.mark.parametrize("section_offsets", [128, 5])
def test_partial_quotes_match_full_alignment_at_all_offsets(
    section_offsets, monkeypatch
):
    monkeypatch.setattr(qgrams, "_SECTION_OFFSETS", section_offsets)
    rng = random.Random(section_offsets)
    rule = MatchRule()
    texts = []
    for n in range(120):
        start = rng.randrange(len(BENCHMARK_ITEMS[0]) - 50)
        quote = add_typos(
            BENCHMARK_ITEMS[0][start : start + rng.randint(45, 130)],
            rng.uniform(0, 0.2),
            rng,
        )
        texts.append(f"{make_text(n, n % 4)} {quote} {make_text(n + 500, n % 3)}")
    results = PassageIndex(BENCHMARK_ITEMS[:1], rule).search(texts)
    min_edits = [
        min((match[3] for match in matches), default=None) for matches in results
    ]
    assert min_edits == [
        reference_min_edits(BENCHMARK_ITEMS[0], text, rule) for text in texts
    ]
    assert 40 < sum(map(bool, results)) < 110


@pytest.mark.parametrize("piece_chars", [10**6, 20])
def test_match_offsets_refer_to_raw_text_regardless_of_punctuation(
    piece_chars, monkeypatch
):
    monkeypatch.setattr(batches, "CHUNK_BYTES", piece_chars)
    unnormalized_item = BENCHMARK_ITEMS[1].upper().replace(" ", "!!\n ")
    (matches,) = PassageIndex(BENCHMARK_ITEMS, MatchRule()).search(
        [f"𝄞 start: {unnormalized_item}. end"]
    )
    assert matches == [(1, 9, 9 + len(unnormalized_item), 0)]


def test_rejects_rule_incompatible_with_qgram_lemma():
    with pytest.raises(ValueError):
        MatchRule(edit_rate=0.2, q=7)


@pytest.fixture(scope="module")
def benchmark(spark):
    rows = [
        *enumerate(BENCHMARK_ITEMS[:3]),
        (0, BENCHMARK_ITEMS[0]),
        (None, BENCHMARK_ITEMS[3]),
        (7, None),
        (8, ""),
        (9, "ba"),
    ]
    return table(spark, rows, item_id=pa.int64(), text=pa.string())


CONTAMINATED_DOCUMENTS = [
    (
        1,
        f"{make_text(1, 50)} {BENCHMARK_ITEMS[0]} {make_text(2, 9)} {BENCHMARK_ITEMS[2]}",
    ),
    (2, f"{LONG_TEXT} {add_typos(BENCHMARK_ITEMS[1], 0.05, random.Random(1))}"),
    (3, BENCHMARK_ITEMS[3][40:175]),
]


@pytest.mark.parametrize("block_chars", [10**6, 500])
def test_flag_contaminated_is_independent_of_block_size(spark, benchmark, block_chars):
    docs_df = documents(spark, CONTAMINATED_DOCUMENTS + EDGE_CASE_DOCUMENTS)
    rows = flag_contaminated(docs_df, benchmark, block_chars=block_chars).collect()
    assert collect_ids(rows) == collect_ids(
        CONTAMINATED_DOCUMENTS + EDGE_CASE_DOCUMENTS
    )
    item_ids_by_doc = {
        row.doc_id: [m.item_id for m in row.matches] for row in rows if row.contaminated
    }
    assert item_ids_by_doc == {1: [0, 2], 2: [1], 3: [None]}


def test_drops_only_contaminated_rows(spark, benchmark):
    docs_df = documents(
        spark,
        [*CONTAMINATED_DOCUMENTS, (904, BENCHMARK_ITEMS[0]), *EDGE_CASE_DOCUMENTS],
    )
    clean_df = drop_contaminated(docs_df, benchmark, block_chars=500)
    assert clean_df.columns == docs_df.columns
    assert collect_ids(clean_df.collect()) == collect_ids(EDGE_CASE_DOCUMENTS)


def test_empty_corpus_or_benchmark_has_no_matches(spark, benchmark):
    assert flag_contaminated(documents(spark), benchmark).collect() == []
    assert drop_contaminated(
        documents(spark, CONTAMINATED_DOCUMENTS), benchmark.limit(0)
    ).count() == len(CONTAMINATED_DOCUMENTS)


def test_flags_sample_documents_containing_benchmark_items(spark, sample_dir):
    items = [item["text"].lower() for item in read_sample_rows(sample_dir, "benchmark")]
    texts = {
        row["doc_id"]: row["text"].lower()
        for row in read_sample_rows(sample_dir, "documents")
    }
    expected_flags = {
        doc_id: any(item in text for item in items) for doc_id, text in texts.items()
    }
    assert {
        row[0]: row[1] for row in benchmark_leaks(spark, sample_dir).collect()
    } == expected_flags
