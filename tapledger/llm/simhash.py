"""Near-duplicate detection using SimHash (Charikar, 2002) and covering LSH (Pagh, 2016).

Each bit position is assigned a non-zero label of ``radius + 1`` bits. Each non-zero vector of that
length defines a mask: the positions whose label has an odd dot product with the vector. The labels
of ``radius`` positions cannot span the whole space, so some vector is orthogonal to all of them.
Two fingerprints within Hamming distance ``radius`` are therefore equal under at least one mask, so
there are no false negatives.

Fingerprints are deduplicated before bucketing. Oversized buckets are split recursively, using masks
over only the bits in which their members differ, until every bucket is within the size limit.
"""

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapledger.llm.arrays import let
from tapledger.llm.batches import map_texts, slice_by_size
from tapledger.llm.corpus import apply_decisions, row_key
from tapledger.operators.combine import union_all
from tapledger.operators.components import with_connected_components
from tapledger.operators.salting import salted_join
from tapledger.workspace import materialize, materialize_with_metrics

BITS = 64
SHINGLE_SEED = 42
_SHINGLE_BATCH_SIZE = 1 << 16


def _fingerprint(text: str, shingle_size: int) -> int:
    words = text.encode().lower().split()
    width = min(shingle_size, len(words))
    shingles = map(
        b" ".join, zip(*(itertools.islice(words, i, None) for i in range(width)))
    )
    digests = map(xxhash.xxh64_digest, shingles, itertools.repeat(SHINGLE_SEED))
    bit_counts = np.zeros(BITS, np.int64)
    num_shingles = 0
    while chunk := b"".join(itertools.islice(digests, _SHINGLE_BATCH_SIZE)):
        bits = np.unpackbits(np.frombuffer(chunk, np.uint8)).reshape(-1, BITS)
        bit_counts += bits.sum(axis=0, dtype=np.int32)
        num_shingles += len(bits)
    return int.from_bytes(
        np.packbits(2 * bit_counts > num_shingles).tobytes(), "big", signed=True
    )


def simhash(text: Column, shingle_size: int = 4) -> Column:
    """Compute the 64-bit SimHash fingerprint of a text column.

    A bit is set if it is set in the XXH64 hash of more than half of the word shingles. Text is
    split on ASCII whitespace, and only A-Z are lowercased. A text with fewer than ``shingle_size``
    words forms a single shingle. Nulls and texts without words have fingerprint 0.
    """
    return map_texts(
        text, lambda texts: [_fingerprint(t, shingle_size) for t in texts], "long"
    )


def covering_masks(radius: int) -> list[int]:
    """Return the ``2 ** (radius + 1) - 1`` covering LSH masks as signed integers.

    For any ``radius`` bit positions, at least one mask excludes all of them. The lowest bits are
    labelled with the unit vectors, so every mask includes one of the lowest ``radius + 1`` bits.
    Labels of odd Hamming weight come next, which keeps short prefixes of the masks dense.
    """
    vectors = range(1, 2 ** (radius + 1))
    by_weight = sorted(
        vectors, key=lambda label: (label.bit_count() % 2 == 0, label.bit_count())
    )
    labels = list(itertools.islice(itertools.cycle(by_weight), BITS))
    masks = [
        sum(
            ((label & vector).bit_count() % 2) << bit
            for bit, label in enumerate(labels)
        )
        for vector in vectors
    ]
    return np.array(masks, np.uint64).view(np.int64).tolist()


def _refine_masks(masks: Column) -> Column:
    """Extend a bucket's ``mask`` with each covering mask, mapped onto its ``varying`` bits."""
    bit_positions = F.sequence(F.lit(0), F.lit(BITS - 1))

    def extend_mask(covering_mask: Column, varying_bits: Column) -> Column:
        selected_bits = F.transform(
            varying_bits,
            lambda bit, i: F.call_function(
                "shiftleft", F.getbit(covering_mask, i).cast("long"), bit
            ),
        )
        return F.aggregate(
            selected_bits, F.col("mask"), lambda acc, bit: acc.bitwiseOR(bit)
        )

    return let(
        F.filter(bit_positions, lambda bit: F.getbit("varying", bit) == 1),
        lambda varying_bits: F.transform(
            masks, lambda mask: extend_mask(mask, varying_bits)
        ),
    )


def _with_bucket_keys(df: DataFrame, masks: Column) -> DataFrame:
    exploded_df = df.select("fingerprint", F.explode(masks).alias("mask"))
    return exploded_df.withColumn("key", F.col("fingerprint").bitwiseAND(F.col("mask")))


def _candidate_buckets(
    fingerprints: DataFrame, radius: int, bucket_size: int
) -> Iterator[DataFrame]:
    """Yield DataFrames of candidate buckets, each holding 2 to ``bucket_size`` fingerprints.

    Every pair within Hamming distance ``radius`` shares at least one bucket.
    """
    masks = F.array(*[F.lit(mask).cast("long") for mask in covering_masks(radius)])
    keyed_df = _with_bucket_keys(fingerprints, masks)
    while True:
        stats_df = keyed_df.groupBy("mask", "key").agg(
            F.count("*").alias("key_rows"),
            F.bit_or("fingerprint")
            .bitwiseXOR(F.bit_and("fingerprint"))
            .alias("varying"),
        )
        refined_masks = F.when(F.col("key_rows") > bucket_size, _refine_masks(masks))
        buckets_df, metrics = materialize_with_metrics(
            stats_df.filter("key_rows > 1").select(
                "mask", "key", "key_rows", refined_masks.alias("finer")
            ),
            crowded="count(finer)",
        )
        joined_df = salted_join(
            keyed_df,
            buckets_df,
            ["mask", "key"],
            "fingerprint",
            "inner",
            hint="shuffle_hash",
        )
        members_df = materialize(joined_df)
        small_buckets = members_df.filter("finer IS NULL").groupBy("mask", "key")
        yield small_buckets.agg(F.collect_list("fingerprint").alias("bucket")).select(
            "bucket"
        )
        if not metrics["crowded"]:
            return
        keyed_df = materialize(_with_bucket_keys(members_df, F.col("finer")).distinct())


def _union_roots(roots: np.ndarray, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Run vectorized union-find over the ``(src, dst)`` edges and return each node's root."""
    while (unmerged := roots[src] != roots[dst]).any():
        src, dst = src[unmerged], dst[unmerged]
        np.minimum.at(
            roots,
            np.maximum(roots[src], roots[dst]),
            np.minimum(roots[src], roots[dst]),
        )
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots


def _spanning_edges(buckets: pa.ListArray, radius: int) -> pa.RecordBatch:
    """Return a spanning forest of the near-duplicate pairs, with at most one edge per fingerprint.

    Buckets are concatenated, largest first, and the resulting array is compared with itself at
    every offset. A pair within ``radius`` that crosses a bucket boundary is also a valid edge.
    """
    sizes = buckets.value_lengths().to_numpy()
    values = buckets.take(np.argsort(-sizes)).flatten().to_numpy()
    end_by_shift = len(values) - np.bincount(sizes, sizes).cumsum().astype(int)
    nodes, labels = np.unique(values, return_inverse=True)
    bits = values.view(np.uint64)
    roots = np.arange(len(nodes))
    for shift, end in enumerate(end_by_shift[1:-1], 1):
        within_radius = (
            np.bitwise_count(bits[: end - shift] ^ bits[shift:end]) <= radius
        )
        new_matches = np.flatnonzero(
            within_radius & (labels[: end - shift] != labels[shift:end])
        )
        if len(new_matches):
            roots = _union_roots(
                roots, labels[new_matches], labels[new_matches + shift]
            )
            labels = roots[labels[:end]]
    has_parent = roots != np.arange(len(nodes))
    return pa.record_batch({"a": nodes[has_parent], "b": nodes[roots[has_parent]]})


def fingerprint_components(
    fingerprints: DataFrame, radius: int = 4, bucket_size: int = 8192
) -> DataFrame:
    """Add a ``component`` column with the smallest fingerprint in each connected component.

    The input must be unique on ``fingerprint``. Two fingerprints are connected if their Hamming
    distance is at most ``radius``. ``bucket_size`` limits the number of fingerprints compared in
    one bucket; it affects performance but never the result.
    """
    if radius < 0 or bucket_size < 2**radius:
        raise ValueError(
            "the radius cannot be negative, nor the bucket size below 2 ** radius"
        )

    def find_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in slice_by_size(
                batch["bucket"], 8 * batch["bucket"].value_lengths().to_numpy()
            ):
                yield _spanning_edges(chunk, radius)

    buckets_df = union_all(_candidate_buckets(fingerprints, radius, bucket_size))
    nodes_df = fingerprints.withColumnRenamed("fingerprint", "node")
    components_df = with_connected_components(
        nodes_df, buckets_df.mapInArrow(find_edges, "a long, b long")
    )
    return components_df.withColumnRenamed("node", "fingerprint")


def _cluster_documents(
    docs: DataFrame, shingle_size: int, **options
) -> tuple[DataFrame, DataFrame]:
    """Return the fingerprint of each row and the cluster of each distinct fingerprint.

    The second DataFrame includes ``component``, ``first_row`` and ``key_rows``.
    """
    fingerprint = simhash(F.col("text"), shingle_size).alias("fingerprint")
    fingerprints_df = materialize(docs.select(row_key(docs), fingerprint))
    agg_exprs = F.min("row_key").alias("first_row"), F.count("*").alias("key_rows")
    distinct_df = materialize(fingerprints_df.groupBy("fingerprint").agg(*agg_exprs))
    return fingerprints_df, fingerprint_components(distinct_df, **options)


def near_duplicate_classes(
    docs: DataFrame, shingle_size: int = 4, **options
) -> DataFrame:
    """Assign each document to a near-duplicate cluster.

    Returns one row per input row with ``doc_id``, ``fingerprint`` and ``component_id``. The
    component ID is the smallest ``doc_id`` in the cluster, including the row's own, and is null
    only if every ID in the cluster is null. Null and empty texts have fingerprint 0 and are
    clustered like any other. Rows that share an ID are each clustered by their own text. See
    :func:`fingerprint_components` for options.
    """
    fingerprints_df, clusters_df = _cluster_documents(docs, shingle_size, **options)
    clusters_df = materialize(clusters_df)
    agg_exprs = F.min("first_row.doc_id").alias("component_id"), F.count("*").alias(
        "key_rows"
    )
    component_ids_df = materialize(clusters_df.groupBy("component").agg(*agg_exprs))
    labelled_df = salted_join(
        clusters_df, component_ids_df, ["component"], "fingerprint", "inner"
    )
    result_df = salted_join(
        fingerprints_df, labelled_df, ["fingerprint"], "row_key", "inner", clusters_df
    )
    return result_df.select("row_key.doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame, shingle_size: int = 4, **options
) -> DataFrame:
    """Deduplicate documents, keeping the row with the smallest ID in each near-duplicate cluster.

    Clusters are those of :func:`near_duplicate_classes`. Exactly one row is kept per cluster, even
    if rows are exact duplicates or IDs are tied or null.
    """
    _, clusters_df = _cluster_documents(docs, shingle_size, **options)
    representatives_df = clusters_df.groupBy("component").agg(
        F.min("first_row").alias("row_key")
    )
    return apply_decisions(docs, representatives_df.select("row_key"))
