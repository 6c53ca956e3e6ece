"""Tests for toxicity features, boosting, calibration and held-out accuracy on synthetic insults."""

import random
import zlib

import numpy as np
import pyarrow as pa
import pytest

from tapledger.llm import batches
from tapledger.llm.boosting import fit_classifier, fit_isotonic
from tapledger.llm.queries import toxicity_scores, training_labels
from tapledger.llm.toxicity import drop_toxic, score_toxicity, train_toxicity_model
from tapledger.llm.toxicity_features import FEATURES, FeatureExtractor, Lexicon
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    documents,
    collect_ids,
    make_text,
    read_sample_rows,
    table,
)

EMPTY_LEXICON = Lexicon(np.array([], np.int64), np.array([]))


@pytest.fixture(scope="module")
def measure():
    extractor = FeatureExtractor()
    return lambda *texts: [
        dict(zip(FEATURES, row)) for row in extractor.features(texts, EMPTY_LEXICON)
    ]


def test_features_match_hand_computed_values(measure):
    (features,) = measure("YOU are an idiot! one two three four five scum")
    assert features["insult_density"] == features["abuse_density"] == 2 / 10
    assert (
        features["second_person_rate"] == features["second_person_proximity"] == 1 / 10
    )
    assert features["capital_rate"] == 3 / 46
    assert features["punctuation_rate"] == features["exclamation_rate"] == 1 / 46
    assert features["obfuscation_rate"] == features["profanity_density"] == 0


def test_obfuscated_insults_count_as_both_obfuscation_and_insults(measure):
    *obfuscated, numeric, spelled_out = measure(
        "1d10t", "stup!d", "STUUUPID", "in 1301", "i d i o t"
    )
    assert all(
        row["insult_density"] == 1 and row["obfuscation_rate"] > 0 for row in obfuscated
    )
    assert numeric["obfuscation_rate"] == 0
    assert spelled_out["spelled_out_rate"] > 0


def test_features_are_independent_of_batching_and_chunk_size(measure, monkeypatch):
    texts = ["so you", "idiot " + make_text(1, 300), "", "loser"]
    batch_features = measure(*texts)
    assert batch_features == [measure(text)[0] for text in texts]
    assert not any(batch_features[2].values())
    monkeypatch.setattr(batches, "CHUNK_BYTES", 100)
    assert measure(*texts) == batch_features


def test_isotonic_regression_pools_adjacent_violators():
    scores, probabilities = fit_isotonic(
        np.array([1.0, 2, 3, 4, 4]), np.array([0, 1, 0, 1, 1])
    )
    assert (scores.tolist(), probabilities.tolist()) == ([1, 2.5, 4], [0, 0.5, 1])


def test_boosted_trees_learn_interaction_with_calibrated_probabilities():
    rng = np.random.default_rng(1)
    features = rng.random((8000, 3))
    true_probs = np.where((features[:, 0] > 0.3) ^ (features[:, 1] > 0.6), 0.8, 0.1)
    labels = (rng.random(8000) < true_probs).astype(int)
    model = fit_classifier(features[:6000], labels[:6000], np.arange(6000) % 5)
    assert np.abs(model.probability(features[6000:]) - true_probs[6000:]).mean() < 0.05


def make_toxic_text(seed: int) -> str:
    """Build a text with three synthetic slurs that share a stem and are not in any seed list."""
    rng = random.Random(seed)
    words = make_text(seed, 60).split() + [
        f"grxl{make_text(rng.random(), 1)}" for _ in range(3)
    ]
    return " ".join(rng.sample(words, len(words)))


TRAINING_DOCUMENTS = [
    (n, make_toxic_text(n) if n % 5 == 0 else make_text(n, 60)) for n in range(300)
]


def make_labels_df(spark, rows):
    return table(spark, rows, doc_id=pa.int64(), toxic=pa.int32())


def test_learns_lexicon_from_bounded_sample_and_scores_edge_case_rows(spark):
    edge_case_labels = [
        (None, 1),
        (1, None),
        (0, 1),
        (0, 0),
        (901, 0),
        (905, 0),
        (999, 1),
    ]
    labels_df = make_labels_df(
        spark, [(n, int(n % 5 == 0)) for n in range(300)] + edge_case_labels
    )
    model = train_toxicity_model(
        documents(spark, TRAINING_DOCUMENTS + EDGE_CASE_DOCUMENTS), labels_df, 250
    )

    toxic_rows = [(n, make_toxic_text(n)) for n in range(500, 520)]
    clean_rows = [(n, make_text(n, 60)) for n in (600, 601)]
    docs_df = documents(spark, toxic_rows + clean_rows + EDGE_CASE_DOCUMENTS)
    scored = score_toxicity(docs_df, model).collect()
    assert collect_ids(scored) == collect_ids(
        toxic_rows + clean_rows + EDGE_CASE_DOCUMENTS
    )
    assert all(0 <= row.score <= 1 for row in scored)
    assert collect_ids(row for row in scored if row.predicted) == collect_ids(
        toxic_rows
    )

    filtered_df = drop_toxic(docs_df, model)
    assert filtered_df.columns == docs_df.columns
    assert collect_ids(filtered_df.collect()) == collect_ids(
        clean_rows + EDGE_CASE_DOCUMENTS
    )
    assert score_toxicity(documents(spark), model).collect() == []


@pytest.mark.parametrize("labels", [[], [(0, 1), (5, 1)], [(0, 1), (1, 0)]])
def test_keeps_all_documents_when_labels_are_insufficient(spark, labels):
    docs_df = documents(spark, TRAINING_DOCUMENTS[:10])
    assert (
        drop_toxic(
            docs_df, train_toxicity_model(docs_df, make_labels_df(spark, labels))
        ).count()
        == 10
    )


def test_held_out_sample_has_high_recall_and_low_false_positive_rate(spark, sample_dir):
    scored = toxicity_scores(spark, sample_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 3 == 1) for row in scored
    )
    held_out = {row.doc_id: row.predicted for row in scored if row.held_out}
    assert held_out.keys().isdisjoint(
        collect_ids(training_labels(spark, sample_dir).collect())
    )

    labels = [
        row
        for row in read_sample_rows(sample_dir, "labels")
        if row["doc_id"] in held_out
    ]
    recall, false_positive_rate = (
        np.mean([held_out[row["doc_id"]] for row in labels if row["toxic"] == toxic])
        for toxic in (1, 0)
    )
    assert recall > 0.8 and false_positive_rate < 0.02
