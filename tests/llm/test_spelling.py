"""Near words and usual spellings against all pairs."""

import random

import pytest
from pyspark.sql import functions as F

from tessera.llm.spelling import frequent_words, usual_spellings, words_of


def _near(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) - len(a) == 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def _plain(counts, times=10):
    out, forms = {}, {}
    for w, n in counts.items():
        near = [v for v in counts if _near(w, v)]
        best = min(near, key=lambda v: (-counts[v], v), default=None)
        forms[w] = best if best is not None and counts[best] >= times * n else None
        out[w] = [forms[w], w, n, len(near), counts.get(forms[w])]
    for w in out:
        while forms[out[w][1]]:
            out[w][1] = forms[out[w][1]]
    return sorted([(w, *v) for w, v in out.items()], key=str)


@pytest.mark.parametrize("letters,size", [("ab", 6), ("aéz×", 5), ("abcdefgh", 3)])
def test_matches_all_pairs(spark, letters, size):
    """Made-up words of few letters, with doubled ones, many ties and chains of forms."""
    rng = random.Random(len(letters))
    counts = {"".join(rng.choice(letters) for _ in range(rng.randrange(1, size + 1))): 10 ** rng.randrange(1, 7) for _ in range(150)}
    words = spark.createDataFrame(list(counts.items()), "word string, n bigint").withColumn("rest", F.lit(1)).repartition(3)
    assert sorted(map(tuple, usual_spellings(words).collect()), key=str) == _plain(counts)
    assert usual_spellings(words.limit(0)).collect() == []


def test_words_of_texts(spark):
    """Made-up texts."""
    rows = [(1, "Straßenbahn ÉLÉGance short num8bers letterss-letters 𝒳wordlesss"), (2, None), (3, ""), (4, "x" * 70_000)]
    words = words_of(spark.createDataFrame(rows, "doc_id bigint, text string"))
    assert sorted(map(tuple, words.collect())) == [(1, "letters"), (1, "letterss"), (1, "straßenbahn"), (1, "wordlesss"), (1, "ÉlÉgance"), (4, "x" * 70_000)]
    counted = frequent_words(words.union(words.where("doc_id = 1")))
    assert {r.word: r.n for r in counted.collect()} == {"letters": 2, "letterss": 2, "straßenbahn": 2, "wordlesss": 2, "ÉlÉgance": 2}
