"""Toxicity scoring using gradient-boosted trees over dense features, with isotonic calibration.

Training uses a bounded sample of the labelled documents. Spark counts words and stems by label, and
terms strongly associated with the toxic class form a learned lexicon that supplements the seed
lexicons. Each example is featurized with an out-of-fold lexicon, so the trees are trained on how
the lexicon performs on unseen text. Scoring is a single pass over the texts with no shuffle.
"""

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapledger.llm.batches import as_bytes, decode_in_chunks, map_texts
from tapledger.llm.boosting import Classifier, fit_classifier
from tapledger.llm.toxicity_features import FEATURES, FeatureExtractor, Lexicon
from tapledger.workspace import materialize_with_metrics

NUM_FOLDS = 5
THRESHOLD = 0.7

# A term enters the lexicon if it is at least MIN_LIFT times as frequent in toxic text and has a
# log-likelihood ratio of at least MIN_EVIDENCE. Counts are capped at COUNTS_PER_TEXT per document,
# and one document alone can never qualify a term. At FULL_LIFT, a term has a seed word's weight.
MIN_LIFT, FULL_LIFT = 8.0, 200.0
MIN_EVIDENCE = 10.0
COUNTS_PER_TEXT = 5


@dataclass(frozen=True)
class ToxicityModel:
    """Feature extractor, lexicon and classifier for scoring. Without a classifier, scores are 0."""

    extractor: FeatureExtractor
    lexicon: Lexicon | None = None
    classifier: Classifier | None = None

    def score(self, text: Column) -> Column:
        """Return the probability that the text is toxic. Null is treated as an empty string."""
        if self.classifier is None:
            return F.lit(0.0)

        def predict_proba(texts: list[str]) -> np.ndarray:
            return self.classifier.probability(
                self.extractor.features(texts, self.lexicon)
            )

        return map_texts(text, predict_proba, "double")


def _sample_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Sample training examples, deduplicated by text and label. ``cell`` is ``2 * fold + label``."""
    valid_labels_df = labels.filter("doc_id IS NOT NULL AND toxic IS NOT NULL")
    doc_labels_df = valid_labels_df.groupBy("doc_id").agg(
        F.max(F.col("toxic").cast("boolean")).alias("toxic")
    )
    sample_df = doc_labels_df.orderBy(F.xxhash64("doc_id"), "doc_id").limit(
        max_examples
    )
    texts_df = docs.select("doc_id", as_bytes(F.col("text")).alias("text"))
    labelled_df = texts_df.join(F.broadcast(sample_df), "doc_id").withColumn(
        "digest", F.xxhash64("text")
    )
    cell = F.pmod("digest", F.lit(NUM_FOLDS)) * 2 + F.col("toxic").cast("int")
    return labelled_df.select("digest", cell.alias("cell"), "text").distinct()


def _split_batches_by_cell(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, pa.RecordBatch]]:
    for batch in batches:
        for cell in pc.unique(batch["cell"]).to_pylist():
            yield cell, batch.filter(pc.equal(batch["cell"], cell))


def _term_weight_sql(toxic_count: str, clean_count: str, toxic_fraction: float) -> str:
    """Build the SQL expression for a term's weight, which is null if the term does not qualify.

    ``toxic_fraction`` is the fraction of all training text that is toxic.
    """
    lift = f"({toxic_count} / {toxic_fraction}D + 1) / ({clean_count} / {1 - toxic_fraction}D + 1)"
    log_likelihood_ratio = " + ".join(
        f"{count} * ln(greatest({count}, 1) / greatest({toxic_count} + {clean_count}, 1) / {fraction}D)"
        for count, fraction in (
            (toxic_count, toxic_fraction),
            (clean_count, 1 - toxic_fraction),
        )
    )
    condition = f"{toxic_count} > {COUNTS_PER_TEXT} AND {lift} >= {MIN_LIFT}"
    condition += f" AND {log_likelihood_ratio} >= {MIN_EVIDENCE}"
    # Multiples of 1/64 sum exactly in floating point, so scores do not depend on batching.
    return f"IF({condition}, ceil(64 * pow(least(log({FULL_LIFT}, {lift}), 1), 2)) / 64, NULL)"


def _learn_lexicons(
    examples: DataFrame,
    cell_sizes: Counter,
    extractor: FeatureExtractor,
    max_terms: int,
) -> list[Lexicon]:
    """Return one out-of-fold lexicon per fold, followed by the lexicon for all examples."""

    def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for cell, batch in _split_batches_by_cell(batches):
            for texts in decode_in_chunks(batch["text"]):
                terms, counts = extractor.term_counts(texts, COUNTS_PER_TEXT)
                cells = np.full_like(terms, cell)
                yield pa.record_batch({"term": terms, "cell": cells, "n": counts})

    weight_cols = {}
    for held_out in range(NUM_FOLDS + 1):
        clean_cells, toxic_cells = (
            [2 * f + label for f in range(NUM_FOLDS) if f != held_out]
            for label in (0, 1)
        )
        clean_size, toxic_size = (
            1 + sum(cell_sizes[cell] for cell in cells)
            for cells in (clean_cells, toxic_cells)
        )
        count_exprs = [
            "(" + " + ".join(f"n{cell}" for cell in cells) + ")"
            for cells in (toxic_cells, clean_cells)
        ]
        weight_sql = _term_weight_sql(
            *count_exprs, toxic_size / (toxic_size + clean_size)
        )
        weight_cols[f"without_{held_out}"] = F.expr(weight_sql)

    cell_counts = [
        F.expr(f"sum(IF(cell = {cell}, n, 0)) AS n{cell}")
        for cell in range(2 * NUM_FOLDS)
    ]
    toxic_count = sum(F.col(f"n{2 * fold + 1}") for fold in range(NUM_FOLDS))
    term_weights = (
        examples.mapInArrow(count_terms, "term long, cell long, n long")
        .groupBy("term")
        .agg(*cell_counts)
        .withColumns(weight_cols)
        .filter(F.coalesce(*weight_cols).isNotNull())
        .orderBy(toxic_count.desc(), "term")
        .limit(max_terms)
        .toArrow()
    )
    lexicon_tables = [
        term_weights.select(["term", name]).drop_null() for name in weight_cols
    ]
    return [
        Lexicon(*(column.to_numpy() for column in table.columns))
        for table in lexicon_tables
    ]


def _train_classifier(
    examples: DataFrame,
    extractor: FeatureExtractor,
    lexicons: list[Lexicon],
    max_examples: int,
) -> Classifier:
    def extract_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for cell, batch in _split_batches_by_cell(batches):
            matrices = [
                extractor.features(texts, lexicons[cell // 2])
                for texts in decode_in_chunks(batch["text"])
            ]
            columns = dict(zip(FEATURES, np.vstack(matrices).T))
            yield pa.record_batch(
                {"digest": batch["digest"], "cell": batch["cell"], **columns}
            )

    schema = "digest long, cell long, " + ", ".join(
        f"{name} double" for name in FEATURES
    )
    features_df = (
        examples.mapInArrow(extract_features, schema)
        .orderBy("digest", "cell")
        .limit(max_examples)
    )
    table = features_df.toArrow()
    folds, labels = np.divmod(table["cell"].to_numpy(), 2)
    return fit_classifier(
        np.column_stack([table[name] for name in FEATURES]), labels, folds
    )


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 20_000,
    max_terms: int = 20_000,
) -> ToxicityModel:
    """Train a toxicity model on at most ``max_examples`` rows of ``labels`` (doc_id, toxic).

    Sampling is by ID hash, so training is deterministic. The lexicon is limited to its
    ``max_terms`` most frequent terms, and features are derived from the text only. Labels that are
    null or match no document are ignored, an ID with conflicting labels is treated as toxic, and
    duplicate texts are counted once. If either class has no examples, the returned model scores
    everything 0.
    """
    examples, metrics = materialize_with_metrics(
        _sample_examples(docs, labels, max_examples),
        **{
            str(cell): f"sum(IF(cell = {cell}, length(text) + 1, 0))"
            for cell in range(2 * NUM_FOLDS)
        },
    )
    cell_sizes = Counter({int(cell): size for cell, size in metrics.items() if size})
    extractor = FeatureExtractor()
    if {cell % 2 for cell in cell_sizes} != {0, 1}:
        return ToxicityModel(extractor)
    *fold_lexicons, full_lexicon = _learn_lexicons(
        examples, cell_sizes, extractor, max_terms
    )
    return ToxicityModel(
        extractor,
        full_lexicon,
        _train_classifier(examples, extractor, fold_lexicons, max_examples),
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return ``doc_id``, ``score`` and ``predicted`` for each input row.

    ``predicted`` is 1 if the score is at least ``threshold``, and 0 otherwise. The score depends
    only on the text, so duplicate rows get the same score. Null is treated as an empty string.
    """
    scored_df = docs.select("doc_id", model.score(F.col("text")).alias("score"))
    return scored_df.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Filter out the rows that :func:`score_toxicity` predicts to be toxic."""
    return docs.filter(model.score(F.col("text")) < threshold)
