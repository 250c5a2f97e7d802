"""Remove passages of whole words that already stand in an earlier document.

1. Every window of ``size`` words has an anchor: of the shorter word runs inside it, the one with the
   lowest hash. Neighbouring windows mostly share an anchor and so form one stretch of text. A stretch
   whose anchor stands in a single document can't recur and is done with.
2. Of each other stretch, one document hands over the words. Stretches with the same anchor meet in one
   task, which compiles their windows into an Aho-Corasick automaton over words and runs every stretch
   through it. That confirms which windows recur, and tells the first document of each.
3. Every document looks up its stretches and drops the words that an earlier document has.

The automata are sharded by anchor, so a document visits only those that may know its passages. The stretches
of a crowded anchor, as of a common passage between ever different neighbours, are cut into single windows.
Equal ones are then folded before they are dealt out, so an automaton sees each window once.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b
from itertools import groupby

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.tables import saved
from tessera.llm.words import NOT_SPACE, pieces, prefix_sums, stretch_hashes, window_minimum, word_spans

#: Consecutive words that must stand in an earlier document to be removed.
PHRASE_WORDS = 50
#: Windows after which an automaton takes in no further anchor.
AUTOMATON_WINDOWS = 10_000
#: Windows of one anchor that may share an automaton.
ANCHOR_WINDOWS = 100_000
#: Text that is hashed at a time, so that the arrays fit the processor's cache.
_CACHED_BYTES = 1 << 16
#: Stands for a missing document id, which counts as the highest.
_NO_ID = (1 << 63) - 1
_STRETCHES = "anchor bigint, stretch bigint, doc bigint, body bigint, start bigint, n bigint"
_FIRST = "anchor bigint, stretch bigint, offset bigint, length bigint, first bigint"


def _stretches(size: int):
    """Each text's stretches: runs of ``n`` windows that have the same anchor."""
    inner = max(1, size // 5)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            docs, bodies = batch.column("doc").to_numpy(), batch.column("body").to_numpy()
            for base, _, data, offsets in pieces(batch.column("text"), _CACHED_BYTES):
                begin, end, first = word_spans(data, offsets, NOT_SPACE)
                if len(begin) < size:
                    continue
                sums = prefix_sums(stretch_hashes(prefix_sums(data), begin, end))
                at = np.arange(len(begin) - inner + 1)
                anchor = window_minimum(stretch_hashes(sums, at, at + inner), size - inner + 1)
                row = np.repeat(np.arange(len(first) - 1), np.diff(first))[: len(anchor)]
                window = np.flatnonzero(np.arange(len(anchor)) + size <= first[row + 1])
                if not len(window):
                    continue
                anchor, row = anchor[window], row[window]
                new = np.flatnonzero(np.concatenate([[True], (anchor[1:] != anchor[:-1]) | (row[1:] != row[:-1])]))
                n, start = np.diff(np.append(new, len(window))), window[new]
                stretch = stretch_hashes(sums, start, start + n + size - 1)
                row = row[new]
                columns = [anchor[new].view(np.int64), stretch.view(np.int64), docs[base + row], bodies[base + row], start - first[row], n]
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["anchor", "stretch", "doc", "body", "start", "n"])

    return cut


def _texts_of_stretches(size: int):
    """The words of the stretches that a document was asked for.

    Those of crowded anchors come by distinct windows, each with its places in the stretch and its hash as ``part``.
    """

    def hand_over(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc, text, wanted in zip(batch.column("doc").to_pylist(), batch.column("text"), batch.column("wanted").to_pylist()):
                words, rows = text.as_py().encode().split(), []
                for x in wanted:
                    own = words[x["start"] : x["start"] + x["n"] + size - 1]
                    if not x["crowded"]:
                        rows.append((x["anchor"], x["stretch"], [0], doc, 0, b" ".join(own)))
                        continue
                    windows: dict[bytes, list[int]] = {}
                    for k in range(x["n"]):
                        windows.setdefault(b" ".join(own[k : k + size]), []).append(k)
                    rows += [(x["anchor"], x["stretch"], at, doc, int.from_bytes(blake2b(w, digest_size=8).digest(), "little", signed=True) or 1, w) for w, at in windows.items()]
                columns = [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.int64(), pa.int64(), pa.binary()))]
                yield pa.RecordBatch.from_arrays(columns, ["anchor", "stretch", "places", "doc", "part", "phrase"])

    return hand_over


def _first_documents(size: int):
    """For the windows of every stretch, the first document that has them; neighbours with the same one together."""

    def search(rows: list[tuple]) -> pa.RecordBatch:
        numbers: dict[bytes, int] = {}
        texts = [tuple(numbers.setdefault(w, len(numbers)) for w in row[-1].split(b" ")) for row in rows]
        automaton = ahocorasick.Automaton(ahocorasick.STORE_ANY, ahocorasick.KEY_SEQUENCE)
        # A window that comes again takes the place of the one before, so the first document goes last.
        for k in sorted(range(len(rows)), key=lambda k: -rows[k][2]):
            for i in range(len(texts[k]) - size + 1):
                automaton.add_word(texts[k][i : i + size], rows[k][2])
        automaton.make_automaton()
        found = []
        for (anchor, stretch, *_), text in zip(rows, texts):
            for doc, own in groupby(automaton.iter(text), lambda hit: hit[1]):
                ends = [end for end, _ in own]
                found.append((anchor, stretch, ends[0] - size + 1, len(ends), doc))
        return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*found)], ["anchor", "stretch", "offset", "length", "first"])

    def compile_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, windows = [], 0
        every = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
        for _, shard in groupby(every, lambda row: (row[0], row[3])):
            if windows >= AUTOMATON_WINDOWS:
                yield search(held)
                held, windows = [], 0
            shard = list(shard)
            held += shard
            windows += sum(row[-1].count(b" ") + 2 - size for row in shard)
        if held:
            yield search(held)

    return compile_shards


def _without(size: int):
    """Each text without the words of its repeated windows."""

    def drop(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, repeats in zip(batch.column("text"), batch.column("repeats").to_pylist()):
                words = (text.as_py() or "").encode().split()
                kept = np.ones(len(words), bool)
                for x in repeats or []:
                    kept[x["start"] : x["start"] + x["length"] + size - 1] = False
                left = words if kept.all() else [w for w, k in zip(words, kept.tolist()) if k]
                rows.append((len(words), len(words) - len(left), b" ".join(left)))
            columns = [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.int64(), pa.binary()))] if rows else [pa.array([], t) for t in (pa.int64(), pa.int64(), pa.binary())]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), columns[0], columns[1], columns[2].cast(pa.string())], ["doc_id", "n_words", "n_removed", "text"])

    return drop


def remove_repeated_phrases(documents: DataFrame, size: int = PHRASE_WORDS) -> DataFrame:
    """Drop every word that lies in ``size`` consecutive words which a document of lower ``doc_id`` also has.

    Words are runs of anything but ASCII white space, compared as they are. Windows are judged on the
    input, not on what is left of it.

    Returns a row for each row of ``documents``: ``doc_id``, ``n_words``, ``n_removed`` and ``text``, the
    kept words joined by one space. A null text counts as empty. ``doc_id`` must be an integer; rows of
    equal id don't repeat each other, and rows without one come after all others. Further columns are
    ignored. An empty table gives an empty result.
    """
    texts = documents.select(
        F.col("doc_id").cast("bigint").alias("doc_id"), F.coalesce(F.col("doc_id").cast("bigint"), F.lit(_NO_ID)).alias("doc"),
        F.col("text").cast("string").alias("text"), F.xxhash64(F.col("text").cast("string")).alias("body"),
    )
    every = saved(texts.select("doc", "body", "text").mapInArrow(_stretches(size), _STRETCHES), "phrase-stretches")
    recurring = every.groupBy("anchor").agg(F.min("doc").alias("low"), F.max("doc").alias("high")).where("low < high")
    shared = saved(every.join(recurring.select("anchor"), "anchor", "left_semi"), "phrase-stretches-shared")

    distinct = shared.groupBy("anchor", "stretch").agg(F.min(F.struct("doc", "body", "start", "n")).alias("at")).select("anchor", "stretch", "at.*")
    crowded = distinct.groupBy("anchor").agg(F.sum("n").alias("windows")).where(F.col("windows") > ANCHOR_WINDOWS).select("anchor", F.lit(True).alias("crowded"))
    wanted = (
        distinct.join(crowded, "anchor", "left").withColumn("crowded", F.coalesce("crowded", F.lit(False)))
        .groupBy("doc", "body").agg(F.collect_list(F.struct("anchor", "stretch", "start", "n", "crowded")).alias("wanted"))
    )
    phrases = saved(
        texts.select("doc", "body", "text").join(wanted, ["doc", "body"]).dropDuplicates(["doc", "body"]).select("doc", "text", "wanted")
        .mapInArrow(_texts_of_stretches(size), "anchor bigint, stretch bigint, places array<bigint>, doc bigint, part bigint, phrase binary"), "phrase-texts",
    )
    windows = phrases.where("part <> 0")
    folded = windows.groupBy("anchor", F.col("part").alias("stretch"), "phrase").agg(F.min("doc").alias("doc")).select("anchor", "stretch", "doc", F.col("stretch").alias("part"), "phrase")
    first = saved(
        phrases.where("part = 0").select("anchor", "stretch", "doc", "part", "phrase").union(folded)
        .repartition("anchor", "part").sortWithinPartitions("anchor", "part").mapInArrow(_first_documents(size), _FIRST), "phrase-first-documents",
    )
    placed = windows.select("anchor", F.col("stretch").alias("whole"), F.col("part").alias("stretch"), "places").join(first, ["anchor", "stretch"]).select("anchor", F.col("whole").alias("stretch"), F.explode("places").alias("offset"), "length", "first")
    known = first.union(placed).groupBy("anchor", "stretch").agg(F.collect_list(F.struct("offset", "length", "first")).alias("known"))
    repeats = (
        shared.join(known, ["anchor", "stretch"])
        .select("doc", "body", F.transform(F.filter("known", lambda x: x["first"] < F.col("doc")), lambda x: F.struct((F.col("start") + x["offset"]).alias("start"), x["length"].alias("length"))).alias("own"))
        .where(F.size("own") > 0).groupBy("doc", "body").agg(F.flatten(F.collect_list("own")).alias("repeats"))
    )
    return texts.join(repeats, ["doc", "body"], "left").select("doc_id", "text", "repeats").mapInArrow(_without(size), "doc_id bigint, n_words bigint, n_removed bigint, text string")


def corpus_without_repeated_phrases(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents without passages of 50 words or more that an earlier one has: counts, and a digest of what is kept."""
    kept = remove_repeated_phrases(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
