"""Remove stretches of text that already stand earlier in the corpus, byte by byte.

A string is filed under its anchor: of the shorter strings inside it, the one with the lowest hash.
Neighbouring strings mostly share an anchor, so they travel together as one stretch of text, and a
corpus has about one stretch for every 20 bytes. Most have an anchor of their own and are done with. Of
equal stretches, all but the first are repeats as a whole. What is left are strings that different
stretches might share, as they have a common anchor; those are cut into smaller parts, which are compared
alike, and at last into single strings.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.tables import saved
from tessera.llm.words import mix, pieces, power_table, prefix_sums, stretch_hashes

#: Bytes that must stand earlier as they are for a stretch to be removed.
MIN_BYTES = 100
#: Text that is hashed at a time, so that the arrays fit the processor's cache.
_CACHED_BYTES = 1 << 16
#: A stretch: hashes of its anchor and its bytes, where it starts, its number of strings, and the bytes before the anchor.
_COLUMNS = ["anchor", "hash", "doc_id", "start", "n", "lead"]


def _lowest(values: np.ndarray, width: int) -> np.ndarray:
    """The place of the lowest value in every window of ``width`` values: the first one of those equal in their upper 40 bits."""
    places = np.uint64((1 << 24) - 1)
    step, found = (1 << 20), []
    for begin in range(0, len(values) - width + 1, step):
        part = values[begin : begin + step + width - 1]
        lowest, span = part & ~places | np.arange(len(part), dtype=np.uint64), 1
        while span < width:
            shift = min(span, width - span)
            lowest = np.minimum(lowest[:-shift], lowest[shift:])
            span += shift
        found.append((lowest & places).astype(np.int64) + begin)
    return np.concatenate(found)


def _stretches(size: int, whole: bool = True):
    """Each text as stretches: runs of ``n`` strings of ``size`` bytes that have the same anchor; if not ``whole``, their anchors only."""
    inner = max(1, size // 2)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for base, _, data, offsets in pieces(batch.column("text"), _CACHED_BYTES):
                if len(data) < size:
                    continue
                sums = prefix_sums(data)
                hashes = mix((sums[inner:] - sums[:-inner]) * power_table(len(sums), inverse=True)[: len(sums) - inner])
                anchor = _lowest(hashes, size - inner + 1)
                row = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))[: len(anchor)]
                string = np.flatnonzero(np.arange(len(anchor)) + size <= offsets[row + 1])
                if not len(string):
                    continue
                anchor, row = anchor[string], row[string]
                first = np.flatnonzero(np.concatenate(([True], (anchor[1:] != anchor[:-1]) | (row[1:] != row[:-1]))))
                anchors = pa.array(hashes[anchor[first]].view(np.int64))
                if not whole:
                    yield pa.RecordBatch.from_arrays([anchors], ["anchor"])
                    continue
                n, begin, row = np.diff(np.append(first, len(string))), string[first], row[first]
                found = stretch_hashes(sums, begin, begin + n + size - 1)
                columns = [anchors, pa.array(found.view(np.int64)), batch.column("doc_id").take(pa.array(row + base)), pa.array(begin - offsets[row]), pa.array(n), pa.array(anchor[first] - begin)]
                yield pa.RecordBatch.from_arrays(columns, _COLUMNS)

    return cut


def _parts(size: int, width: int):
    """The stretches that a text is listed with, in parts of up to ``width`` strings.

    Parts are counted from the anchor, so equal strings fall into like parts. A part's own anchor is
    what all ``width`` strings have in common.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, (text, stretches) in enumerate(zip(batch.column("text"), batch.column("stretches"))):
                sums = prefix_sums(np.frombuffer(text.as_py().encode(), np.uint8))
                start, n, lead = (stretches.values.field(f).to_numpy() for f in ("start", "n", "lead"))
                at = np.repeat(start - np.cumsum(n) + n, n) + np.arange(n.sum())
                inside = at + size < len(sums)  # rows of equal id may differ in length
                at, anchor = at[inside], np.repeat(start + lead, n)[inside]
                if not len(at):
                    continue
                part = (anchor - at) // width
                first = np.flatnonzero(np.concatenate(([True], (part[1:] != part[:-1]) | (anchor[1:] != anchor[:-1]))))
                begin, n, common = at[first], np.diff(np.append(first, len(at))), (anchor - part * width)[first]
                found = stretch_hashes(sums, common, common + size - width + 1), stretch_hashes(sums, begin, begin + n + size - 1)
                ids = batch.column("doc_id").take(pa.array(np.full(len(first), row)))
                yield pa.RecordBatch.from_arrays([*(pa.array(f.view(np.int64)) for f in found), ids, pa.array(begin), pa.array(n), pa.array(common - begin)], _COLUMNS)

    return cut


def _remove(size: int):
    """Cut the repeated stretches out of the texts."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, stretches in zip(batch.column("text"), batch.column("stretches")):
                data = np.frombuffer((text.as_py() or "").encode(), np.uint8)
                marks = np.zeros(len(data) + 1, np.int64)
                if stretches.is_valid:
                    start, n = (stretches.values.field(f).to_numpy() for f in ("start", "n"))
                    np.add.at(marks, np.minimum(start, len(data)), 1)
                    np.add.at(marks, np.minimum(start + n + size - 1, len(data)), -1)
                gone = np.cumsum(marks)[:-1] > 0
                spans = int(gone[:1].sum() + (gone[1:] & ~gone[:-1]).sum())
                kept = data[~gone].tobytes()
                rows.append((len(data), int(gone.sum()), spans, hashlib.sha256(kept).hexdigest(), kept))
            columns = list(zip(*rows)) or [[]] * 5
            made = [pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.binary()))]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *made], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"])

    return cut


def _first_places(stretches: DataFrame) -> DataFrame:
    """Every different stretch once: its first place, ``doc_id`` and ``start``, and how often it stands in the corpus."""
    return stretches.groupBy("anchor", "hash").agg(F.min(F.struct("doc_id", "start")).alias("first"), F.min("n").alias("n"), F.min("lead").alias("lead"), F.count("*").alias("places"))


def _later_places(stretches: DataFrame, first: DataFrame) -> DataFrame:
    repeated = first.where("places > 1").select("anchor", "hash", "first")
    return stretches.join(repeated, ["anchor", "hash"]).where(F.struct("doc_id", "start") != F.col("first")).select("doc_id", "start", "n")


def _by_document(stretches: DataFrame, *columns: str) -> DataFrame:
    return stretches.groupBy(F.col("doc_id").alias("_id")).agg(F.collect_list(F.struct(*columns)).alias("stretches"))


def remove_repeated_bytes(documents: DataFrame, size: int = MIN_BYTES) -> DataFrame:
    """Each document without the bytes covered by a ``size``-byte string that also starts earlier.

    Earlier means in a document of smaller ``doc_id``, or before in the same one; strings are judged on
    the texts as given. Returns ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (removed stretches),
    ``kept_sha256`` and ``kept``, the rest as bytes, since a cut may split a character. A null text
    counts as empty. Rows without an id stay whole. Ids should be unique: rows of equal id are taken for
    one document, and each loses what any of them does, as far as its text reaches.
    """
    texts = documents.select("doc_id", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    kind = documents.schema["doc_id"].dataType.simpleString()
    columns = f"anchor bigint, hash bigint, doc_id {kind}, start bigint, n bigint, lead bigint"
    same_id = F.col("doc_id") == F.col("_id")

    known = texts.where("doc_id is not null")
    found = known.mapInArrow(_stretches(size), columns)
    common = known.select("text").mapInArrow(_stretches(size, whole=False), "anchor bigint").groupBy("anchor").count().where("count > 1")
    stretches = saved(found.join(common, "anchor", "left_semi").select(_COLUMNS), "stretches")
    repeats = []
    for width in (max(1, size // 12), 1):
        first = saved(_first_places(stretches), "first-places")
        repeats.append(saved(_later_places(stretches, first), "repeats"))
        shared = first.groupBy("anchor").count().where("count > 1")
        unclear = _by_document(first.join(shared, "anchor", "left_semi").select("first.*", "n", "lead"), "start", "n", "lead")
        stretches = saved(texts.join(unclear, same_id).select("doc_id", "text", "stretches").mapInArrow(_parts(size, width), columns), "parts")
    repeats.append(saved(_later_places(stretches, _first_places(stretches)), "repeats"))

    lost = _by_document(repeats[0].union(repeats[1]).union(repeats[2]), "start", "n")
    joined = texts.join(lost, same_id, "left").select("doc_id", "text", "stretches")
    return joined.mapInArrow(_remove(size), f"doc_id {kind}, n_bytes bigint, n_removed bigint, n_spans bigint, kept_sha256 string, kept binary")


def corpus_without_repeated_bytes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What is left of every document when strings of 100 bytes that stand earlier are removed."""
    return remove_repeated_bytes(spark.read.parquet(f"{sf_dir}/documents.parquet")).drop("kept")
