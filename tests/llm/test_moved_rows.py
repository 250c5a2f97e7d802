"""Joins of large texts with few ids should not move all texts."""

import pytest
from pyspark.sql import DataFrameWriter

from tessera.llm import line_chunks, mixing, near_copies, quality


@pytest.fixture
def join_plans(spark, monkeypatch):
    """The optimized plans of all joins that are written as tables, where no side is small enough for a broadcast."""
    plans, write = [], DataFrameWriter.parquet

    def record(writer, path, *args, **kwargs):
        plan = writer._df._jdf.queryExecution().optimizedPlan().toString()
        if "Join " in plan:
            plans.append(plan)
        write(writer, path, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", record)
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield plans
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


@pytest.fixture
def corpus(spark, tmp_path):
    """Made-up texts in a file, as Spark filters early only what it reads from files; 1 and 2 are alike."""
    passage = " ".join(f"word{i}" for i in range(60))
    rows = [(1, passage + "\nfirst end"), (2, passage + "\nother end"), *((i, " ".join(f"w{i * k}" for k in range(1, 60))) for i in range(3, 12))]
    spark.createDataFrame(rows, "doc_id bigint, text string").write.parquet(f"{tmp_path}/documents")
    return spark.read.parquet(f"{tmp_path}/documents")


def test_quality_moves_hashed_words_of_trusted_documents(spark, corpus, join_plans):
    labels = spark.createDataFrame([(1, 1, 0), (3, 0, 0)], "doc_id bigint, quality int, toxic int")
    assert quality.judge_quality(corpus, labels).count() == 11
    assert join_plans and not any("text#" in p for p in join_plans)
    assert "might_contain" in join_plans[0]


def test_mixing_moves_hashed_words_of_labelled_documents(spark, corpus, join_plans):
    labels = spark.createDataFrame([(1, 1, 0), (3, 0, 0)], "doc_id bigint, quality int, toxic int")
    assert mixing.document_rates(corpus, labels).count() == 11
    assert join_plans and not any("text#" in p for p in join_plans)
    assert "might_contain" in join_plans[0]


def test_near_copies_move_only_texts_to_compare(corpus, join_plans):
    found = {r.doc_id: r.component_id for r in near_copies.near_copy_classes(corpus).collect()}
    assert found == {i: 1 if i == 2 else i for i in range(1, 12)}
    moved = [p for p in join_plans if "text#" in p]
    assert moved and all("might_contain" in p for p in moved)


def test_repeated_passages_move_only_texts_to_compare(corpus, join_plans):
    found = {r.doc_id: r.n_chunks_removed for r in line_chunks.remove_repeated_passages(corpus).collect()}
    assert found == {i: int(i == 2) for i in range(1, 12)}
    moved = [p for p in join_plans if "text#" in p]
    assert moved and all("might_contain" in p for p in moved)
