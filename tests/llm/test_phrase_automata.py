"""Repeated passages of words against a plain scan."""

import random
import re

import pytest

from tessera.llm import phrase_automata
from tessera.llm.phrase_automata import remove_repeated_phrases


def _plain(rows, size):
    texts = [(doc, re.findall(r"[^\x20\x09-\x0D]+", text or "")) for doc, text in rows]
    first = {}
    for doc, words in texts:
        for i in range(len(words) - size + 1):
            key = tuple(words[i : i + size])
            first[key] = min(first.get(key, float("inf")), float("inf") if doc is None else doc)
    out = []
    for doc, words in texts:
        gone = set()
        for i in range(len(words) - size + 1):
            if first[tuple(words[i : i + size])] < (float("inf") if doc is None else doc):
                gone.update(range(i, i + size))
        out.append((doc, len(words), len(gone), " ".join(w for i, w in enumerate(words) if i not in gone)))
    return sorted(out, key=str)


def _found(spark, rows, size, **columns):
    frame = spark.createDataFrame(rows, "doc_id bigint, text string").repartition(3)
    return sorted((tuple(r) for r in remove_repeated_phrases(frame.selectExpr("*", "'x' as anchor", "1 as `n.words`"), size).collect()), key=str)


@pytest.mark.parametrize("crowd", [100_000, 5])
@pytest.mark.parametrize("size,letters", [(5, 2), (5, 40), (50, 1000)])
def test_matches_a_plain_scan(spark, monkeypatch, size, letters, crowd):
    """Made-up texts of few or many words that share passages; with a low limit every anchor is crowded."""
    monkeypatch.setattr(phrase_automata, "ANCHOR_WINDOWS", crowd)
    rng = random.Random(3)
    passages = [[f"é{rng.randrange(letters)}" for _ in range(rng.randrange(size, 4 * size))] for _ in range(4)]
    rows = []
    for doc in range(40):
        words = []
        for _ in range(rng.randrange(5)):
            part = rng.choice(passages)
            cut = rng.randrange(len(part))
            words += part[cut:] if rng.random() < 0.5 else [f"w{rng.randrange(letters)}" for _ in range(rng.randrange(2 * size))]
        rows.append((doc, "".join(w + rng.choice([" ", "\n", "\t ", "  "]) for w in words)))
    rows += [(40, None), (41, ""), (42, " \n"), (43, rows[5][1]), (43, rows[5][1]), (44, rows[5][1]), (None, rows[5][1]), (None, rows[6][1])]
    assert _found(spark, rows, size) == _plain(rows, size)


def test_long_text_and_empty_table(spark):
    """The last text has the same few windows again and again."""
    long = " ".join(f"w{i % 9973}" for i in range(200_000))
    found = _found(spark, [(1, long), (2, "before " + long + " after"), (3, "a b " * 60_000), (4, "a b " * 60_000)], 50)
    assert [r[:3] for r in found] == [(1, 200_000, 0), (2, 200_002, 200_000), (3, 120_000, 0), (4, 120_000, 120_000)] and found[1][3] == "before after"
    assert _found(spark, [], 50) == []
