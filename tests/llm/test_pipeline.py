"""End-to-end tests for the five pipeline stages on a synthetic corpus with known cases."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.llm.corpora import EDGE_CASE_DOCUMENTS, documents, collect_ids, make_text

BENCHMARK_ITEM = make_text("item", 30)
CLEAN_DOCUMENTS = [(n, make_text(n, 80), "abc"[n % 3]) for n in range(120)] + [
    (120, make_text(120, 3000), "a")
]
TOXIC_DOCUMENTS = [
    (200 + n, f"you idiot {make_text(200 + n, 80)} pathetic scum", "a")
    for n in range(40)
]
DUPLICATE_DOCUMENTS = [
    (300, CLEAN_DOCUMENTS[0][1].replace(" ", "\n"), "c"),
    (301, CLEAN_DOCUMENTS[120][1] + " more", "b"),
]
CONTAMINATED_DOCUMENTS = [(400, f"{make_text(400, 40)} {BENCHMARK_ITEM}", "a")]


@pytest.fixture(scope="module")
def folder(tmp_path_factory) -> str:
    path = tmp_path_factory.mktemp("corpus")
    labels = [
        {"doc_id": row[0], "toxic": int(row in TOXIC_DOCUMENTS)}
        for row in CLEAN_DOCUMENTS[:100] + TOXIC_DOCUMENTS[:30]
    ]
    pq.write_table(pa.Table.from_pylist(labels), path / "labels.parquet")
    pq.write_table(
        pa.table({"item_id": [1], "text": [BENCHMARK_ITEM]}), path / "benchmark.parquet"
    )
    return str(path)


def test_each_stage_removes_only_expected_documents(spark, folder, monkeypatch):
    docs_df = documents(
        spark,
        CLEAN_DOCUMENTS
        + TOXIC_DOCUMENTS
        + DUPLICATE_DOCUMENTS
        + CONTAMINATED_DOCUMENTS
        + EDGE_CASE_DOCUMENTS,
    )
    docs_df.write.parquet(f"{folder}/documents.parquet")
    stage_inputs = []

    def capture_input(stage):
        return lambda session, df, path: stage_inputs.append(df) or stage(
            session, df, path
        )

    stages = [(name, capture_input(stage)) for name, stage in corpus_pipeline.STAGES]
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
    corpus_pipeline.main([folder, f"{folder}/shards"])
    sharded_rows = spark.read.parquet(f"{folder}/shards").collect()
    assert all(df.dtypes == docs_df.dtypes for df in stage_inputs)

    non_toxic_ids, deduped_ids, decontaminated_ids, mixed_ids = (
        collect_ids(df.collect()) for df in stage_inputs[1:]
    )
    deduped_edge_cases = [(None,), (901,), (904,), (905,), (905,), (906,)]
    assert non_toxic_ids == collect_ids(
        CLEAN_DOCUMENTS
        + DUPLICATE_DOCUMENTS
        + CONTAMINATED_DOCUMENTS
        + EDGE_CASE_DOCUMENTS
    )
    assert deduped_ids == collect_ids(
        CLEAN_DOCUMENTS + CONTAMINATED_DOCUMENTS + deduped_edge_cases
    )
    assert decontaminated_ids == collect_ids(CLEAN_DOCUMENTS + deduped_edge_cases)
    assert set(mixed_ids) <= set(decontaminated_ids) and mixed_ids.count(0) > 1
    assert collect_ids(sharded_rows) == mixed_ids
    assert len({(row.shard, row.slot) for row in sharded_rows}) == len(sharded_rows)


def test_every_stage_handles_empty_input(spark, folder):
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, documents(spark), folder).collect() == []
