"""Build training shards from raw documents: filter, deduplicate, decontaminate, mix and shard.

Each stage takes a Spark session, the output of the previous stage, and the directory containing
the ``labels`` and ``benchmark`` tables. Its result is written to shared storage and read back, so
losing an executor never causes an earlier stage to be recomputed.

Every stage accepts empty input, treats null text as empty, and preserves any extra columns.
"""

import argparse
import logging
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tapledger.llm import queries
from tapledger.llm.corpus import read_table
from tapledger.llm.decontamination import drop_contaminated
from tapledger.llm.mixing import mix_sources, cyclic_weights
from tapledger.llm.sharding import shard_documents, write_shards
from tapledger.llm.simhash import drop_near_duplicates
from tapledger.llm.toxicity import drop_toxic, train_toxicity_model
from tapledger.workspace import (
    write_with_metrics,
    new_scratch_path,
    scratch_scope,
    write_scratch,
)

log = logging.getLogger(__name__)


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity model on the labeled documents and drop those it flags.

    Nothing is dropped if there are no labels.
    """
    return drop_toxic(
        docs, train_toxicity_model(docs, queries.training_labels(spark, sf_dir))
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id per group of duplicate, near-duplicate or empty texts."""
    return drop_near_duplicates(
        docs, queries.SHINGLE_WORDS, radius=queries.MAX_BIT_DISTANCE
    )


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the rows whose text contains a benchmark passage."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target weight; repeated rows keep their id."""
    weights = cyclic_weights(queries.SOURCE_WEIGHTS)
    return mix_sources(docs, weights, max_copies=queries.MAX_COPIES)


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign a ``shard`` and a ``slot`` to every row, including repeated rows."""
    return shard_documents(docs, queries.SHARDS)


STAGES = [
    ("toxicity", remove_toxic),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("mixing", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table in ``sf_dir`` and return the sharded corpus.

    A stage's intermediate tables are removed as soon as its result is written.
    """
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = new_scratch_path(spark, name)
        with scratch_scope(spark):
            result = stage(spark, docs, sf_dir)
            metrics = write_with_metrics(
                result, partial(write_scratch, path=path), rows="count(*)"
            )
        log.info("%s: %d rows", name, metrics["rows"])
        docs = spark.read.schema(result.schema).parquet(path)
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    """Run the pipeline and write its shards."""
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "data_dir", help="holds documents, labels and benchmark as Parquet"
    )
    parser.add_argument("output_dir", help="a new folder for the shards")
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    log.setLevel(logging.INFO)
    spark = (
        SparkSession.builder.appName("corpus")
        .config("spark.ui.enabled", False)
        .getOrCreate()
    )
    write_shards(run(spark, args.data_dir), args.output_dir)


if __name__ == "__main__":
    main()
