"""The whole pipeline on invented documents: good ones stay, the others go. Columns with unusual names pass through."""

import random

import corpus_pipeline
from tessera.llm.line_chunks import remove_repeated_passages


def test_pipeline_keeps_clean_documents_only(spark, tmp_path):
    rng = random.Random(3)

    def text(kind, n=90):
        return " ".join(f"{kind}{rng.randrange(300)}" for _ in range(n))

    clean = {k: text("word") for k in range(200)}
    rows = {**clean, **{k: text("vile") for k in range(200, 230)}, **{k: text("junk") for k in range(230, 260)}}
    passage = text("word", 12)
    rows |= {300: clean[5].replace(clean[5].split()[40], "other", 1), 301: f"{text('word', 40)} {passage} {text('word', 40)}", 302: None, 303: ""}
    documents = spark.createDataFrame([(k, t, "x", 1) for k, t in rows.items()], "doc_id bigint, text string, `a.b` string, _id int")
    documents.write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(k, int(k < 230), int(200 <= k < 230)) for k in range(260)], "doc_id bigint, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    spark.createDataFrame([(1, passage), (2, None)], "item_id bigint, text string").write.parquet(str(tmp_path / "benchmark.parquet"))

    docs = documents
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path))
        assert docs.columns == documents.columns
    kept = {r.doc_id for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert set(clean) <= kept and not kept & {*range(230, 260), 300, 301, 302, 303}
    assert len(kept & set(range(200, 230))) <= 3


def test_repeated_passages_beside_unusual_columns(spark):
    line = " ".join(f"w{i}" for i in range(60))
    rows = spark.createDataFrame([(1, line, "a", "b"), (2, line, "c", "d")], "doc_id bigint, text string, _id string, `x.y` string")
    assert {tuple(r) for r in remove_repeated_passages(rows).collect()} == {(1, line, "a", "b", 0), (2, "", "c", "d", 1)}
