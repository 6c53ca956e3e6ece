"""Queries that run the corpus operators with production settings on a directory of Parquet tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tapledger.llm.corpus import read_table, text_or_empty
from tapledger.llm.decontamination import flag_contaminated
from tapledger.llm.line_dedup import remove_repeated_lines
from tapledger.llm.mixing import plan_mix, cyclic_weights
from tapledger.llm.sharding import plan_shards
from tapledger.llm.simhash import near_duplicate_classes
from tapledger.llm.site_templates import extract_main_text
from tapledger.llm.toxicity import score_toxicity, train_toxicity_model
from tapledger.llm.url_filter import ALLOW, BLOCK, classify_urls

# Crawl policy rules as (host, path prefix, verdict).
URL_RULES = (
    ("org", "/", ALLOW),
    ("example.org", "/es/", BLOCK),
    ("example.org", "/en/1", BLOCK),
    ("com", "/fr/", ALLOW),
    ("com", "/de/", BLOCK),
)
SHARDS = 16
SHINGLE_WORDS = 4
MAX_BIT_DISTANCE = 4
SOURCE_WEIGHTS = (5, 2, 1)
MAX_COPIES = 3


def is_held_out() -> Column:
    """Return whether a document is in the one-third holdout set used for model evaluation."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))


def training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training labels, excluding the holdout set."""
    return read_table(spark, data_dir, "labels").filter(~is_held_out())


def _format_spans(spans: Column, *fields: str) -> Column:
    """Format spans as a comma-separated string, with each span's fields joined by colons."""
    span_strings = F.transform(
        spans, lambda span: F.concat_ws(":", *[span[field] for field in fields])
    )
    return F.array_join(span_strings, ",")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page based on the crawl policy and the verdicts for its aliases."""
    rules_array = F.array(*[F.struct(*map(F.lit, rule)) for rule in URL_RULES])
    rules_df = (
        spark.range(1, numPartitions=1)
        .select(F.inline(rules_array))
        .toDF("host", "path", "verdict")
    )
    classified_df = classify_urls(read_table(spark, data_dir, "pages"), rules_df)
    return classified_df.select(
        "page_id", "host", "path", "rule", "verdict", "alias_group", "blocked_by"
    )


def shard_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a shard and slot, balancing shards and co-locating identical texts."""
    keep_cols = ["doc_id", F.crc32(text_or_empty()).alias("text_crc32")]
    return plan_shards(
        read_table(spark, data_dir, "documents"), SHARDS, keep_cols
    ).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
        "tokens",
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether and where each document contains a benchmark passage."""
    docs_df, benchmark_df = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return flag_contaminated(docs_df, benchmark_df)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity using a model trained without the held-out labels."""
    docs_df = read_table(spark, data_dir, "documents")
    scored_df = score_toxicity(
        docs_df, train_toxicity_model(docs_df, training_labels(spark, data_dir))
    )
    return scored_df.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def simhash_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id among its near duplicates."""
    docs_df = read_table(spark, data_dir, "documents")
    classes_df = near_duplicate_classes(docs_df, SHINGLE_WORDS, radius=MAX_BIT_DISTANCE)
    return classes_df.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main content of each page as a single line of text."""
    texts_df = extract_main_text(read_table(spark, data_dir, "pages"), separator=" ")
    length = F.length("text").cast("long").alias("n_chars")
    return texts_df.select("page_id", "url", "text", length, "template_subtrees")


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate spans of three or more consecutive lines across the corpus."""
    deduplicated_df = remove_repeated_lines(
        read_table(spark, data_dir, "documents"), width=3
    )
    return deduplicated_df.withColumn(
        "removed_spans", _format_spans(F.col("removed_spans"), "start", "end")
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how many words each document contributes to a mix the same size as the corpus."""
    docs_df = read_table(spark, data_dir, "documents")
    plan_df = plan_mix(docs_df, cyclic_weights(SOURCE_WEIGHTS), max_copies=MAX_COPIES)
    sampled_words = (F.col("size") * F.col("copies")).alias("taken")
    return plan_df.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )
