"""Tests for SimHash near-duplicate clustering against a brute-force pairwise reference."""

import itertools
import random
import re

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from tapledger.llm.queries import simhash_classes
from tapledger.llm.simhash import (
    covering_masks,
    drop_near_duplicates,
    fingerprint_components,
    near_duplicate_classes,
)
from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_DOCUMENTS,
    documents,
    collect_ids,
    read_sample_rows,
    table,
)


def reference_fingerprint(text: str | None) -> int:
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowercased)
    shingles = [
        " ".join(words[i : i + 4]) for i in range(max(len(words) - 3, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def reference_component_labels(labels: list[int], fingerprints: list[int]) -> list[int]:
    bits = np.array([value % 2**64 for value in fingerprints], np.uint64)
    adjacency = np.bitwise_count(bits[:, None] ^ bits) <= 4
    current = np.array(labels)
    while (
        (updated := np.where(adjacency, current, current.max()).min(axis=1)) < current
    ).any():
        current = updated
    return current.tolist()


@pytest.mark.parametrize("radius", [0, 2, 4])
def test_masks_cover_all_bit_differences_within_radius(radius):
    single_bits = [1 << bit for bit in range(64)]
    uncovered = np.array(
        [sum(bits) for bits in itertools.combinations(single_bits, radius)], np.uint64
    )
    for mask in covering_masks(radius):
        assert (mask % 2**64).bit_count() >= 32
        uncovered = uncovered[uncovered & np.uint64(mask % 2**64) != 0]
    assert not len(uncovered)


def test_splitting_oversized_buckets_preserves_components(spark):
    rng = random.Random(1)
    center = rng.getrandbits(64)
    variable_bits = rng.sample(range(64), 44)
    neighbors = {
        center ^ sum(1 << bit for bit in rng.sample(variable_bits, 5))
        for _ in range(300)
    }
    fingerprints = [
        value - 2**63 for value in neighbors | {rng.getrandbits(64) for _ in range(50)}
    ]
    fingerprints_df = table(
        spark, [(value,) for value in fingerprints], fingerprint=pa.int64()
    )
    components = dict(fingerprint_components(fingerprints_df, bucket_size=16).collect())
    assert [components[value] for value in fingerprints] == reference_component_labels(
        fingerprints, fingerprints
    )
    assert 60 < len(set(components.values())) < 300


ROWS = [
    *EDGE_CASE_DOCUMENTS,
    (1, "Two WORDS"),
    (2, "two\twords\n"),
    (3, "É b"),
    (4, LONG_TEXT + " more"),
]


def test_assigns_fingerprints_and_clusters_to_edge_case_rows(spark):
    result = near_duplicate_classes(documents(spark, ROWS)).collect()
    actual = [(row.doc_id, row.fingerprint % 2**64) for row in result]
    expected = [(row[0], reference_fingerprint(row[1])) for row in ROWS]
    assert sorted(actual, key=repr) == sorted(expected, key=repr)
    duplicates = {
        (row.doc_id, row.component_id)
        for row in result
        if row.doc_id != row.component_id
    }
    assert duplicates == {(2, 1), (902, 901), (903, 901), (None, 901), (906, 4)}


def test_keeps_one_representative_per_cluster(spark):
    docs_df = documents(spark, ROWS)
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert collect_ids(deduped_df.collect()) == [None, 1, 3, 4, 901, 904, 905, 905]


def test_empty_input_returns_no_rows(spark):
    assert near_duplicate_classes(documents(spark)).collect() == []


def test_sample_clusters_match_brute_force_reference(spark, sample_dir):
    rows = read_sample_rows(sample_dir, "documents")
    doc_ids = [row["doc_id"] for row in rows]
    fingerprints = [reference_fingerprint(r["text"]) for r in rows]
    expected = zip(
        doc_ids,
        map("{:016x}".format, fingerprints),
        reference_component_labels(doc_ids, fingerprints),
    )
    assert sorted(map(tuple, simhash_classes(spark, sample_dir).collect())) == sorted(
        expected
    )
