"""Tests for line-level deduplication against a sequential reference and the SQL definition."""

import random
from collections import Counter

import duckdb

from tapledger.catalog import sql_definition
from tapledger.llm.line_dedup import remove_repeated_lines
from tapledger.llm.queries import deduplicated_lines
from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_DOCUMENTS,
    documents,
    get_physical_plan,
)


def reference_line_dedup(texts: list[str]) -> list[str]:
    seen, results = set(), []
    for text in texts:
        lines, removed_indices = text.split("\n"), set()
        non_blank = [
            (i, line.strip(" \t\r"))
            for i, line in enumerate(lines)
            if line.strip(" \t\r")
        ]
        for window in zip(non_blank, non_blank[1:], non_blank[2:]):
            indices, content = zip(*window)
            if content in seen:
                removed_indices.update(range(indices[0], indices[-1] + 1))
            seen.add(content)
        results.append(
            "\n".join(line for i, line in enumerate(lines) if i not in removed_indices)
        )
    return results


def test_random_corpus_matches_reference(spark):
    rng = random.Random(1)
    lines = ["a", "b", "ab", "c", " c\r", "é", "f", "g", "", " "]
    texts = ["\n".join(rng.choices(lines, k=rng.randint(0, 14))) for _ in range(150)]
    deduped_df = remove_repeated_lines(
        documents(spark, list(enumerate(texts))).repartition(5)
    )
    assert "Python" not in get_physical_plan(deduped_df)
    assert [row.text for row in sorted(deduped_df.collect())] == reference_line_dedup(
        texts
    )


def test_merges_overlapping_windows_and_preserves_edge_case_rows(spark):
    rows = [
        (1, "a\nb\nc\nd"),
        (1, "a\nb\nc\nd"),
        (2, "x\na\nb\n\nc\nd\ny\nb\nc\nd"),
        (None, "a\nb\nc\nz"),
        (907, f"own\n{LONG_TEXT}"),
    ]
    result = remove_repeated_lines(
        documents(spark, rows + EDGE_CASE_DOCUMENTS)
    ).collect()
    changed = {row.doc_id: tuple(row[1:]) for row in result if row.removed_lines}
    assert changed == {
        2: ("x\ny", 10, 8, [(1, 6), (7, 10)]),
        None: ("z", 4, 3, [(0, 3)]),
        907: ("own", 8001, 8000, [(1, 8001)]),
    }
    unchanged = Counter(row[:2] for row in result if not row.removed_lines)
    assert unchanged == Counter(row[:2] for row in rows[:2] + EDGE_CASE_DOCUMENTS)


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_lines(documents(spark)).collect() == []


def test_sample_documents_match_sql_definition(spark, sample_dir):
    conn = duckdb.connect()
    conn.read_parquet(f"{sample_dir}/documents.parquet").create_view("documents")
    expected = conn.sql(sql_definition("deduplicated_lines")).fetchall()
    assert sorted(
        map(tuple, deduplicated_lines(spark, sample_dir).collect())
    ) == sorted(expected)
