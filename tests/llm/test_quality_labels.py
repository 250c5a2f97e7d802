from tessera.llm.quality import labelled_documents, ngram_scores


def test_every_trusted_document_counts(spark):
    # Made-up texts of one word each; the word of the last 5,000 documents is as trusted as that of the others.
    documents = spark.range(15_000).selectExpr("id AS doc_id", "if(id < 10000, 'early', 'late') AS text")
    trusted = labelled_documents(documents.selectExpr("doc_id", "1 AS quality"), "quality = 1")
    assert trusted.count() == 15_000
    scores = ngram_scores(documents, trusted).selectExpr("max(abs(score)) AS most").first()
    assert scores.most == 0
