"""Remove passages that stand in more than one place of the corpus.

Texts are cut into chunks of lines. A line ends a chunk if the hash of it and the next line says so,
whatever stands before. So inserted or removed lines shift no boundary but their own, and a repeated
passage is cut alike everywhere, except at its two ends, where chunks take in neighbouring lines. To find
passages of few lines and the ends of others, every line of many words is looked up as well, and so are
two or three shorter lines that have as many words together. Hashes of all these pieces are counted first;
only pieces whose hash comes twice are compared byte by byte.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.tables import few, own_columns, saved, unused_name

#: One line in so many ends a chunk.
CHUNK_LINES = 3
#: Words from which one to three lines are a passage of their own.
PASSAGE_WORDS = 50
_CUT, _PLACE = "\x1e\x1d\x1e", "\x1f"
_PIECES = "array<struct<place:int,n:int,piece:string>>"


def _chunks() -> Column:
    """The chunks of two or more of the ``_lines``. Each is marked with the number of its first line while the text is cut."""
    ended = f"zip_with(_lines, slice(_lines, 2, greatest(size(_lines), 0)), (a, b) -> struct(a AS line, b is null AS last, b is not null and pmod(xxhash64(a, b), {CHUNK_LINES}) = 0 AS cut))"
    marked = F.expr(f"transform({ended}, (x, i) -> concat(x.line, if(x.cut, concat('{_CUT}', i + 1, '{_PLACE}'), if(x.last, '', '\n'))))")
    chunks = F.split(F.concat(F.lit("0" + _PLACE), F.array_join(marked, "")), _CUT)
    placed = F.transform(chunks, lambda c: F.struct(F.substring_index(c, _PLACE, 1).try_cast("int").alias("place"), F.expr("0").alias("n"), F.regexp_replace(c, rf"\A[0-9]+{_PLACE}", "").alias("piece")))
    counted = F.transform(placed, lambda p: F.struct(p["place"], F.length(p["piece"]) - F.length(F.replace(p["piece"], F.lit("\n"), F.lit(""))) + 1, p["piece"])).cast(_PIECES)
    return F.filter(counted, lambda p: p["place"].isNotNull() & F.btrim(p["piece"], F.lit(" \t\n\x0b\f\r")).contains("\n"))


def _is_long(text: Column) -> Column:
    return F.coalesce(text.rlike(rf"\A[ \t-\r]*+(?:[^ \t-\r]++[ \t-\r]++){{{PASSAGE_WORDS - 1}}}[^ \t-\r]"), F.lit(False))


def _with_pieces(documents: DataFrame) -> DataFrame:
    """Add ``_lines`` and ``_pieces``: the chunks, and each run of up to three lines that has enough words, but not without its first or last line."""
    runs = documents.withColumn("_lines", F.split(F.col("text").cast("string"), "\n"))
    runs = runs.withColumn("_run1", F.transform("_lines", lambda a: F.struct(a.alias("run"), _is_long(a).alias("long"))))
    for n in (2, 3):
        after, last = F.expr(f"slice(_run{n - 1}, 2, greatest(size(_lines), 0))"), F.expr(f"slice(_lines, {n}, greatest(size(_lines), 0))")
        grown = F.zip_with(F.zip_with(f"_run{n - 1}", after, lambda a, b: F.when(~a["long"] & ~b["long"], a["run"])), last, lambda a, b: F.concat(a, F.lit("\n"), b))
        runs = runs.withColumn(f"_run{n}", F.transform(grown, lambda r: F.struct(r.alias("run"), (r.isNull() | _is_long(r)).alias("long"))))
    found = [F.filter(F.expr(f"transform(_run{n}, (r, i) -> struct(i, {n}, if(r.long, r.run, null)))").cast(_PIECES), lambda p: p["piece"].isNotNull()) for n in (1, 2, 3)]
    return runs.withColumn("_pieces", F.concat(_chunks(), *found)).drop("_run1", "_run2", "_run3")


def _repeated_lines(documents: DataFrame) -> DataFrame:
    """``_id`` and ``_lost``, the numbers of the lines in pieces that stand in an earlier place.

    Texts are moved only to compare pieces of equal hash. Should different pieces have the same hash, all of them stay.
    """
    texts = documents.where("doc_id is not null").select("doc_id", "text")
    # Without "outer", Spark would cut all texts once more beforehand, to leave out those without pieces.
    hashes = saved(_with_pieces(texts).select("doc_id", F.inline_outer("_pieces")).where("place is not null").select("doc_id", "place", "n", F.xxhash64("piece").alias("hash")), "passage-hashes")
    place = F.struct("doc_id", "place")
    repeated = hashes.groupBy("hash").agg(F.min(place).alias("first"), F.max(place).alias("last")).where("first != last").drop("last")
    suspects = saved(hashes.join(repeated, "hash"), "repeated-hashes")
    wanted = saved(suspects.groupBy("doc_id").agg(F.collect_set("hash").alias("_hashes")), "documents-to-compare")
    compared = _with_pieces(texts.join(few(wanted), "doc_id")).select(F.explode_outer(F.expr("filter(transform(_pieces, p -> struct(xxhash64(p.piece) AS hash, p.piece AS piece)), p -> array_contains(_hashes, p.hash))")).alias("p")).select("p.*").where("hash is not null")
    equal = saved(compared.groupBy("hash").agg(F.count_distinct("piece").alias("texts")).where("texts = 1").select("hash"), "equal-passages", wanted.count())
    # A piece that overlaps its own first place stays, or that place would lose lines.
    apart = (F.col("doc_id") != F.col("first.doc_id")) | (F.col("place") >= F.col("first.place") + F.col("n"))
    later = suspects.where(apart).join(equal, "hash", "left_semi").select("doc_id", F.explode(F.expr("sequence(place, place + n - 1)")).alias("line"))
    return saved(later.groupBy(F.col("doc_id").alias("_id")).agg(F.collect_set("line").alias("_lost")), "repeated-lines")


def remove_repeated_passages(documents: DataFrame) -> DataFrame:
    """The documents with each repeated passage left in its first place only.

    Passages are chunks of two or more lines, and one to three lines of :data:`PASSAGE_WORDS` words or
    more. Places are ordered by ``doc_id``, then within the text. Adds ``n_chunks_removed``, the number
    of lines removed. Columns pass through; a null text stays null, and a text may become empty. Rows of equal id lose the lines that any
    of them loses; rows without an id stay as they are.
    """
    key, lost = unused_name(documents, "_id"), unused_name(documents, "_lost")
    repeated = _repeated_lines(documents).select(F.col("_id").alias(key), F.col("_lost").alias(lost))
    joined = documents.join(repeated, F.col("doc_id") == F.col(key), "left")
    lines = F.split(F.col("text").cast("string"), "\n")
    kept = F.array_join(F.filter(F.transform(lines, lambda c, i: F.struct(c.alias("c"), i.alias("i"))), lambda x: ~F.array_contains(lost, x["i"]))["c"], "\n")
    columns = [F.when(F.col(lost).isNull(), F.col("text")).otherwise(kept).alias("text") if name == "text" else column for name, column in zip(documents.columns, own_columns(documents)) if name != "n_chunks_removed"]
    return joined.select(*columns, F.coalesce(F.size(lost), F.lit(0)).alias("n_chunks_removed"))


def corpus_without_repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents, with repeated passages left in their first place only."""
    return remove_repeated_passages(spark.read.parquet(f"{sf_dir}/documents.parquet"))
