"""Keep documents that read like trusted ones: fixed text rules and a log-likelihood ratio of hashed n-grams.

Two multinomials over hashed one- and two-word n-grams are counted, one from trusted documents and
one from the whole corpus. A document's score is the mean log ratio of the two over its n-grams, so
its length doesn't matter. The threshold is the score that best parts labelled good and bad documents:
the same document always gets the same verdict. Everything is built-in SQL functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.patterns import WORD_OR_PUNCTUATION
from tessera.llm.tables import few, own_columns, saved

#: Hash buckets for one-word n-grams, and as many for two-word ones.
BUCKETS = 10_000
#: Steps of the score at which a threshold is tried.
SCORE_STEP = 0.001

SPACE = r"[ \t-\r]+"


def text_measures(text: Column) -> dict[str, Column]:
    """The ``words`` of a text, ``n_symbols`` and ``n_dup_lines``."""
    trimmed = F.btrim(text, F.lit(" \t\n\x0b\f\r"))
    words = F.when(F.length(trimmed) > 0, F.split(trimmed, SPACE)).otherwise(F.array().cast("array<string>"))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^ \t-\r]"))
    return {
        "words": words,
        "n_symbols": F.length(F.regexp_replace(text, r"[^#*$%&|<>]+", "")).cast("bigint"),
        "n_dup_lines": (F.size(lines) - F.size(F.array_distinct(lines))).cast("bigint"),
    }


def with_repeated_words(measured: DataFrame, size: int = 8) -> DataFrame:
    """Add ``n_repeat_words``, the words in windows of ``size`` words that a text has more than once.

    Works within each row: the windows' hashes, sorted with their places, stand next to their equals.
    """
    n = F.size("words")
    windows = F.when(n > size, F.expr(f"transform(sequence(1, size(words) - {size - 1}), i -> xxhash64(slice(words, i, {size})))"))
    hashed = measured.withColumn("_windows", windows)
    repeated = F.size("_windows") > F.size(F.array_distinct("_windows"))
    ranked = hashed.withColumn("_ranked", F.when(repeated, F.array_sort(F.transform("_windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))))
    # Lambdas see array elements only, never another column: the optimizer may put that column's
    # whole expression in its place, to be computed anew for every element.
    places = F.expr("array_sort(array_distinct(flatten(zip_with(_ranked, slice(_ranked, 2, size(_ranked)), (a, b) -> if(a.h <=> b.h, array(a.i, b.i), array())))))")
    placed = ranked.withColumn("_places", places)
    covered = F.expr(f"aggregate(zip_with(_places, slice(_places, 2, size(_places)), (a, b) -> least({size}, b - a)), 0L, (sum, n) -> sum + n)")
    return placed.withColumn("n_repeat_words", F.coalesce(covered, F.lit(0)).cast("bigint")).drop("_windows", "_ranked", "_places")


def _hashed_words(texts: DataFrame) -> DataFrame:
    """``doc_id`` and ``words``, the buckets of the text's words in their order. Runs of punctuation count as words."""
    tokens = F.regexp_extract_all("text", F.lit(WORD_OR_PUNCTUATION), F.lit(0))
    return texts.select("doc_id", F.transform(tokens, lambda t: F.pmod(F.xxhash64(t), F.lit(BUCKETS)).cast("smallint")).alias("words"))


def _grams(hashed: DataFrame, *keep: str) -> DataFrame:
    """A row for each one- and two-word n-gram of :func:`_hashed_words`: its bucket ``gram``, and the columns to keep."""
    pairs = F.expr(f"zip_with(words, slice(words, 2, 1 << 30), (a, b) -> {BUCKETS} + pmod(hash(a, b), {BUCKETS}))")
    # A column of its own: Spark generates no code for an explode that has a lambda inside.
    listed = hashed.withColumn("grams", F.concat(F.col("words").cast("array<int>"), pairs))
    return listed.select(*keep, F.explode_outer("grams").alias("gram")).where("gram is not null")


def labelled_documents(labels: DataFrame, condition: str) -> DataFrame:
    """The ``doc_id`` of every labelled document that meets a condition, once each."""
    return labels.where("doc_id is not null").where(condition).select("doc_id").distinct()


def ngram_scores(documents: DataFrame, trusted: DataFrame) -> DataFrame:
    """Each document's mean log ratio of its n-grams' shares, trusted documents over all: ``doc_id``, ``score``.

    Documents without n-grams are left out. Rows of equal id are scored as one document. Without
    trusted documents every score is 0.
    """
    texts = documents.select("doc_id", F.col("text").cast("string").alias("text"))

    # Hashed words take a fraction of the texts' room, on disk and where many labels need a shuffle.
    hashed = saved(_hashed_words(texts), "hashed-words")
    everywhere = _grams(hashed).groupBy("gram").agg(F.count("*").alias("n_all"))
    in_trusted = _grams(hashed.join(few(trusted), "doc_id", "left_semi")).groupBy("gram").agg(F.count("*").alias("n_trusted"))
    counts = saved(everywhere.join(in_trusted, "gram", "left").select("gram", "n_all", F.coalesce("n_trusted", F.lit(0)).alias("n_trusted")), "gram-counts", trusted.count())
    n_all, n_trusted = counts.agg(F.coalesce(F.sum("n_all"), F.lit(0)), F.coalesce(F.sum("n_trusted"), F.lit(0))).first()
    share = {c: (F.col(c) + 1.0) / float(n + 2 * BUCKETS) for c, n in (("n_all", n_all), ("n_trusted", n_trusted))}
    ratios = counts.select("gram", (F.log(share["n_trusted"] / share["n_all"]) if n_trusted else F.lit(0.0)).alias("ratio"))
    return _grams(hashed, "doc_id").join(F.broadcast(ratios), "gram").groupBy("doc_id").agg(F.avg("ratio").alias("score"))


def best_threshold(good: DataFrame, bad: DataFrame) -> float | None:
    """The lowest ``score`` with the best balanced accuracy, or None if one group is missing.

    A few wrong labels change the accuracies by their share only, so they hardly move it.
    """
    step = F.floor(F.col("score") / SCORE_STEP).alias("step")
    both = good.select(step, F.lit(1).alias("good")).union(bad.select(step, F.lit(0).alias("good")))
    counts = both.groupBy("step").agg(F.sum("good").alias("good"), F.sum(1 - F.col("good")).alias("bad")).orderBy("step").collect()
    n_good, n_bad = sum(r.good for r in counts), sum(r.bad for r in counts)
    if not n_good or not n_bad:
        return None
    best, threshold, kept, rejected = -1.0, None, n_good, 0
    for row in counts:
        if kept / n_good + rejected / n_bad > best:
            best, threshold = kept / n_good + rejected / n_bad, row.step * SCORE_STEP
        kept, rejected = kept - row.good, rejected + row.bad
    return threshold


def judge_quality(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Measure every document and decide whether to keep it.

    ``labels`` has ``doc_id``, ``quality`` (1 for good) and ``toxic``. Returns ``doc_id``, ``n_words``,
    ``word_chars``, ``n_symbols``, ``n_dup_lines``, ``n_repeat_words``, ``base_failed`` (fewer than 20 words,
    or over 30 % of them in repeated windows of eight), ``score`` and ``kept``. A null text counts as
    empty and fails. Without labels of both kinds, the fixed rules alone decide.
    """
    trusted = saved(labelled_documents(labels, "quality = 1 and coalesce(toxic, 0) = 0"), "trusted")
    scores = saved(ngram_scores(documents, trusted), "scores")
    bad = labelled_documents(labels, "quality = 0")
    threshold = best_threshold(scores.join(trusted, "doc_id"), scores.join(bad, "doc_id"))
    texts = documents.select("doc_id", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    measured = with_repeated_words(texts.withColumns(text_measures(F.col("text"))).drop("text"))
    measured = measured.withColumns({"n_words": F.size("words").cast("bigint"), "word_chars": F.length(F.concat_ws("", "words")).cast("bigint")}).drop("words")
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    scores = scores.select(F.col("doc_id").alias("scored_id"), "score")
    judged = measured.withColumn("base_failed", failed).join(scores, F.col("doc_id").eqNullSafe(F.col("scored_id")), "left")
    good = F.lit(True) if threshold is None else F.coalesce(F.col("score") >= threshold, F.lit(False))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", (~F.col("base_failed") & good).alias("kept"), "score")


def keep_good(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that :func:`judge_quality` keeps, unchanged.

    Rows of equal id are dropped together if one of them is rejected; rows without an id are kept.
    """
    rejected = judge_quality(documents, labels).where("not kept").select("doc_id").distinct()
    return documents.join(rejected, "doc_id", "left_anti").select(own_columns(documents))


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The quality measures and verdict of every document."""
    return judge_quality(spark.read.parquet(f"{sf_dir}/documents.parquet"), spark.read.parquet(f"{sf_dir}/labels.parquet"))
