"""Tests for Merkle tree fingerprints (against a pure Python reference) and edit detection."""

import hashlib
import random
from collections import Counter

import pytest

from tapledger.llm.merkle import fingerprint_documents, locate_edits
from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_DOCUMENTS,
    documents,
    get_physical_plan,
    make_text,
)

LINES = [make_text(n, 8) for n in range(60)]


def digest(level: str, content: str) -> str:
    return hashlib.sha256(f"{level}:{content}".encode()).hexdigest()


def reference_merkle_root(text: str | None) -> str:
    sections, prev_line = [], None
    for line in (text or "").split("\n"):
        is_boundary = (
            prev_line is None
            or not prev_line.strip(" \t\r")
            or sections[-1][-1][0] in "01"
        )
        if is_boundary or line.startswith("#"):
            sections.append([])
        sections[-1].append(digest("paragraph", line))
        prev_line = line
    return digest(
        "root", "".join(digest("section", "".join(leaves)) for leaves in sections)
    )


def random_version(seed) -> str:
    return "\n".join(random.Random(seed).choices([*LINES[:6], "", "# title"], k=25))


VERSION_PAIRS = {
    1: ("\n".join(LINES), "\n".join(LINES)),
    2: ("\n".join(LINES), "\n".join([*LINES[:30], "changed", *LINES[31:]])),
    3: ("\n".join(LINES), "\n".join(["inserted", *LINES])),
    4: ("a\nb", "b\na"),
    5: ("a\na\na", "a"),
    6: (None, ""),
    7: (LONG_TEXT, LONG_TEXT + "!"),
    None: ("x", "y"),
    **{100 + n: (random_version(n), random_version(-n - 50)) for n in range(20)},
}


@pytest.fixture(scope="module")
def edits(spark):
    old_rows = [(doc_id, versions[0]) for doc_id, versions in VERSION_PAIRS.items()]
    new_rows = [(doc_id, versions[1]) for doc_id, versions in VERSION_PAIRS.items()]
    snapshots = [*old_rows, old_rows[0], (8, "deleted")], [*new_rows, (9, "created")]
    tree_dfs = (fingerprint_documents(documents(spark, rows)) for rows in snapshots)
    result = locate_edits(*tree_dfs).collect()
    assert len(result) == len(VERSION_PAIRS) + 2
    return {row.doc_id: row for row in result}


def test_root_hashes_match_reference_without_python_udfs(spark):
    rows = [
        *EDGE_CASE_DOCUMENTS,
        (1, "a\n\n# b\nc\n"),
        (2, "a\n\n# b\nc"),
        (3, "a\r\n\r\nb"),
    ]
    trees_df = fingerprint_documents(documents(spark, rows).repartition(2))
    assert "Python" not in get_physical_plan(trees_df)
    actual = Counter(map(tuple, trees_df.select("doc_id", "fingerprint").collect()))
    assert actual == Counter((row[0], reference_merkle_root(row[1])) for row in rows)


def test_only_identical_texts_are_equal_with_similarity_one(edits):
    assert {doc_id for doc_id, row in edits.items() if row.equal} == {1, 6}
    assert all(row.equal == (row.likeness == 1) for row in edits.values())


def test_reports_only_changed_paragraphs_and_sections(edits):
    diffs = {
        n: (edits[n].removed_paragraphs, edits[n].added_paragraphs)
        for n in (2, 3, 4, 7, 8)
    }
    assert diffs == {
        2: ([30], [30]),
        3: ([], [0]),
        4: ([], []),
        7: ([7999], [7999]),
        8: ([0], [0]),
    }
    assert len(edits[5].removed_paragraphs) == 2
    assert edits[3].added_sections == [0]
    assert len(edits[7].removed_sections) == 1


def test_similarity_is_fraction_of_characters_in_shared_paragraphs(edits):
    for doc_id, (old, new) in VERSION_PAIRS.items():
        if (old or "") != new:
            shared_lines = Counter(old.split("\n")) & Counter(new.split("\n"))
            shared_chars = 2 * sum(len(line) + 1 for line in shared_lines.elements())
            assert edits[doc_id].likeness == pytest.approx(
                shared_chars / (len(old) + len(new) + 3)
            )


def test_empty_input_returns_no_rows(spark):
    empty_df = fingerprint_documents(documents(spark))
    assert empty_df.collect() == locate_edits(empty_df, empty_df).collect() == []
