"""Benchmark searches that find nothing."""

from tessera.llm.decontaminate import benchmark_overlap


def test_words_of_items_without_a_whole_item(spark):
    """All word triples of the document are in some item, but no item is in the document."""
    items = spark.createDataFrame([("a", "one two three nine"), ("b", "six two three four")], "item_id string, text string")
    documents = spark.createDataFrame([(1, "one two three four")], "doc_id bigint, text string")
    (row,) = benchmark_overlap(documents, items).collect()
    assert (row.n_words, row.n_hit, row.matches) == (4, 0, [])
