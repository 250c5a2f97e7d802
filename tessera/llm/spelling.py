"""Group words that differ by one letter, and name the usual spelling of each.

A word is marked with a terminator and turned into all its rotations, so that any of its letters comes last
in one of them. Two words that differ in one replaced letter then share a rotation but for that last letter.
A word with one letter more shares it with a whole rotation of the shorter word. Sorted by what comes before
the last letter, words that are near each other therefore stand together. As the members of such a group differ
in a single letter, a group is never larger than the alphabet; each member takes from it a count and the
most frequent of the others, so no pairs are written out.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.tables import saved

LETTERS = "A-Za-zÀ-ÿ"
MIN_LETTERS = 7
#: How much more frequent a near word must be to count as the usual spelling.
TIMES = 10
#: Stands behind the last letter of a word; no letter itself.
_END = "$"


def words_of(documents: DataFrame, min_letters: int = MIN_LETTERS) -> DataFrame:
    """Every run of at least so many letters in the texts, ASCII letters in lower case: ``doc_id`` and ``word``."""
    runs = F.regexp_extract_all(F.col("text").cast("string"), F.lit(f"([{LETTERS}]{{{min_letters},}})"), F.lit(1))
    lower = F.translate("word", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return documents.select("doc_id", F.explode(runs).alias("word")).select("doc_id", lower.alias("word"))


def frequent_words(words: DataFrame, min_letters: int = MIN_LETTERS, min_count: int = 2) -> DataFrame:
    """The distinct values of ``word`` that have enough letters and occurrences: ``word`` and ``n``."""
    return words.where(F.length("word") >= min_letters).groupBy("word").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_count)


def _rotations(words: DataFrame) -> DataFrame:
    """For each letter of a word, the rotation that ends before it, and for each cut, the whole rotation.

    ``counts`` marks the first of equal neighbouring letters: dropping any of them gives the same word.
    """
    places = F.sequence(F.lit(1), F.length("word"))

    def around(i: Column, after: Column) -> Column:
        return F.concat(F.substr("word", after), F.lit(_END), F.substr("word", F.lit(1), i - 1))

    without = F.transform(places, lambda i: F.struct(
        around(i, i + 1).alias("rest"), F.lit(False).alias("whole"),
        ((i == 1) | (F.substr("word", i, F.lit(1)) != F.substr("word", i - 1, F.lit(1)))).alias("counts"),
    ))
    whole = F.transform(F.sequence(F.lit(1), F.length("word") + 1), lambda i: F.struct(around(i, i).alias("rest"), F.lit(True).alias("whole"), F.lit(True).alias("counts")))
    return words.select((-F.col("n")).alias("rank"), "word", F.explode(F.concat(without, whole)).alias("r")).select("rank", "word", "r.*")


def near_words(words: DataFrame) -> DataFrame:
    """For each distinct ``word`` with its frequency ``n``: how many others are near it, and the most frequent of those.

    Two words are near if one inserted, deleted or replaced letter turns one into the other. Returns ``word``,
    ``n``, ``n_near`` (0 if none), ``near`` and ``near_n`` (null if none); of equally frequent near words the
    first in code-point order. ``word`` must be unique, not null, and free of the character ``$``.
    """
    groups = _rotations(words).groupBy("rest").agg(F.array_sort(F.collect_list(F.struct("rank", "word", "whole", "counts"))).alias("all")).where(F.size("all") > 1)
    members = groups.withColumns({
        "whole": F.exists("all", lambda x: x["whole"]).cast("int"),
        "longer": F.size(F.filter("all", lambda x: ~x["whole"])),
        "shortened": F.size(F.filter("all", lambda x: ~x["whole"] & x["counts"])),
    }).select("*", F.explode("all").alias("own"))
    n_near = F.when(F.col("own.whole"), F.col("shortened")).otherwise(F.col("longer") - 1 + F.when(F.col("own.counts"), F.col("whole")).otherwise(0))
    first, second = F.col("all")[0], F.col("all")[1]
    best = F.when(first["word"] != F.col("own.word"), F.struct(first["rank"], first["word"])).otherwise(F.struct(second["rank"], second["word"]))
    found = members.select(F.col("own.word").alias("word"), n_near.alias("n_near"), best.alias("best")).groupBy("word").agg(F.sum("n_near").alias("n_near"), F.min("best").alias("best"))
    return words.join(found, "word", "left").select("word", "n", F.coalesce("n_near", F.lit(0)).cast("bigint").alias("n_near"), F.col("best.word").alias("near"), (-F.col("best.rank")).alias("near_n"))


def usual_spellings(words: DataFrame, times: int = TIMES) -> DataFrame:
    """For each distinct ``word`` with its frequency ``n``: its more usual spelling, and where that leads.

    ``form`` is the most frequent near word (see :func:`near_words`) if it occurs at least ``times`` as often,
    else null, and ``form_n`` its frequency. ``root`` follows from form to form until there is none; it is the
    word itself if it has no form. Also returns ``n_near``. An empty table gives an empty result.
    """
    usual = F.col("near_n") >= times * F.col("n")
    forms = saved(near_words(words).select("word", "n", "n_near", F.when(usual, F.col("near")).alias("form"), F.when(usual, F.col("near_n")).alias("form_n")), "spelling-forms")
    roots = forms.where("form is not null").select("word", F.col("form").alias("root"))
    # Each step is ``times`` as frequent, which bounds the way; every pass doubles what is covered of it.
    steps = math.log(max(forms.agg(F.max("n")).first()[0] or 1, 1), times)
    for _ in range(math.ceil(math.log2(steps + 1))):
        roots = saved(roots.alias("a").join(roots.select(F.col("word").alias("root"), F.col("root").alias("next")), "root", "left").select("word", F.coalesce("next", "root").alias("root")), "spelling-roots")
    return forms.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
