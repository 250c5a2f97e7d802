"""Merkle trees against a plain recursive version."""

import hashlib
import itertools

import pytest
from pyspark.sql import functions as F

from tessera.llm.merkle import fold, merkle_proofs, proof_digest, row_digest


def _sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def _plain(digests, width):
    """The root, and of each leaf the siblings on its way, in order."""
    proofs, own, level = [[] for _ in digests], [[i] for i in range(len(digests))], list(digests)
    while len(level) > 1:
        above, groups = [], []
        for k in range(0, len(level), width):
            run = level[k : k + width]
            for j in range(len(run)):
                for leaf in own[k + j]:
                    proofs[leaf] += run[:j] + run[j + 1 :]
            above.append(_sha("".join(run)))
            groups.append(list(itertools.chain(*own[k : k + width])))
        level, own = above, groups
    return level[0], proofs


def _value(v):
    return "-" if v is None else f"{len(str(v).encode())}:{v}"


@pytest.mark.parametrize("width", [2, 3, 8])
def test_matches_plain_trees(spark, width):
    """Groups of one, of exactly one run, of a run and one more, and larger; null, empty and repeated values."""
    sizes = {"a": 1, None: width, "": width + 1, "é": 3 * width * width + 1, "zz": 40}
    rows = [(i, lang, f"Text {i} é" if i % 7 else None) for i, lang in enumerate(l for l, n in sizes.items() for _ in range(n))]
    rows += [(None, "zz", "no id"), (rows[-1][0], "zz", "no id"), rows[-1], rows[-1]]
    frame = spark.createDataFrame(rows, "id bigint, lang string, text string").withColumn("path", F.lit("other")).withColumn("a.b", F.lit(1)).repartition(5)
    digest = row_digest(F.col("id"), F.col("lang"), F.col("text"))
    proofs = merkle_proofs(frame, digest, F.col("lang"), F.col("id"), {"id": F.col("id"), "lang": F.col("lang")}, width)
    got = proofs.select("id", "lang", "leaf", "subroot", "root", proof_digest(F.col("path")), fold(F.col("leaf"), F.col("path")), fold(F.lit("00"), F.col("path")) == F.col("root")).collect()

    trees = {}
    for i, lang, text in rows:
        trees.setdefault(lang, []).append((-1 if i is None else i, _sha(_value(i) + _value(lang) + _value(text)), i))
    order = sorted(trees, key=lambda lang: (lang is not None, (lang or "").encode()))
    built = {lang: _plain([d for _, d, _ in sorted(trees[lang], key=lambda x: x[:2])], width) for lang in order}
    root, upper = _plain([built[lang][0] for lang in order], width)
    expected = [
        (i, lang, leaf, built[lang][0], root, _sha("".join(proof + upper[k])), root, False)
        for k, lang in enumerate(order) for (_, leaf, i), proof in zip(sorted(trees[lang], key=lambda x: x[:2]), built[lang][1])
    ]
    assert sorted(map(tuple, got), key=str) == sorted(expected, key=str)


def test_single_row_and_empty_table(spark):
    frame = spark.createDataFrame([(1, "x")], "id bigint, text string")
    for rows, expected in ((frame, [(1, _sha("1:1"), _sha("1:1"), _sha("1:1"), [])]), (frame.limit(0), [])):
        assert [tuple(r) for r in merkle_proofs(rows, row_digest(F.col("id")), F.lit(None), F.col("id"), {"id": F.col("id")}).collect()] == expected
