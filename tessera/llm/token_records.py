"""Write tokenized documents as checksummed binary records with an offset index, and read them.

A data set is a folder with two parts:

``records/``
    Files of records in ascending document order, over all files by part number and then within
    each file. A record is::

        length of the payload   8 bytes
        masked CRC-32 of those  4 bytes
        payload                 1 byte: bytes per token id, plus 128 if the document id is null
                                8 bytes: document id
                                the token ids
        masked CRC-32 of it     4 bytes
        line feed               1 byte

    Numbers are little-endian. A checksum is masked (rotated by 15 bits, plus a constant) so that
    records which hold other records are still checked reliably.
``index/``
    A Parquet table with each record's file and offset, so that a reader can fetch documents in
    any order without scanning the files.

Spark's own writer and committer write the files, so a lost or repeated task leaves no half file.
"""

from __future__ import annotations

import os
import struct
import zlib
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.words import pieces
from tessera.session import scratch_path

#: Text that goes into one file of records.
FILE_BYTES = 32 << 20
#: New words after which a Python worker forgets those that it has not met since as many before.
WORDS_KEPT = 200_000
#: Words that are tokenized at once; the tokenizer needs about a kilobyte for each.
WORDS_AT_ONCE = 4_000
#: Words that are tokenized as one text.
WORDS_JOINED = 100
#: Bytes of text whose tokens are put together at once.
PIECE_BYTES = 2 << 20

INDEX = "doc_id bigint, part bigint, file string, offset bigint, length bigint, start_in_part bigint, n_tokens bigint, ids_crc32 bigint"

#: A space is a safe place to cut a text where a visible ASCII or a two-byte letter stands on either side.
_GRAPHIC = np.array([0x20 < b < 0x7F for b in range(256)])
_TWO_BYTE_LEAD = np.array([0xC3 <= b <= 0xDF for b in range(256)])
_INNER = _GRAPHIC | _TWO_BYTE_LEAD
_GRAPHIC_BYTES, _LEAD_BYTES, _INNER_BYTES = (frozenset(np.flatnonzero(x).tolist()) for x in (_GRAPHIC, _TWO_BYTE_LEAD, _INNER))


def _masked(data: bytes) -> int:
    crc = zlib.crc32(data)
    return ((crc >> 15 | crc << 17) + 0xA282EAD8) & 0xFFFFFFFF


def frame(doc_id: int | None, ids: np.ndarray) -> bytes:
    """One record without its line feed; ``ids`` is an array of 2- or 4-byte unsigned integers."""
    payload = struct.pack("<Bq", ids.itemsize | (128 if doc_id is None else 0), doc_id or 0) + ids.tobytes()
    length = struct.pack("<Q", len(payload))
    return length + struct.pack("<I", _masked(length)) + payload + struct.pack("<I", _masked(payload))


def unframe(data: memoryview, offset: int) -> tuple[int | None, np.ndarray, int]:
    """The document id and token ids of the record at ``offset``, and where the next one begins."""
    (size,), (check,) = struct.unpack_from("<Q", data, offset), struct.unpack_from("<I", data, offset + 8)
    if _masked(data[offset : offset + 8]) != check:
        raise ValueError(f"damaged record length at offset {offset}")
    payload = data[offset + 12 : offset + 12 + size]
    if len(payload) != size or _masked(payload) != struct.unpack_from("<I", data, offset + 12 + size)[0]:
        raise ValueError(f"damaged record at offset {offset}")
    kind, doc_id = struct.unpack_from("<Bq", payload)
    return None if kind & 128 else doc_id, np.frombuffer(payload, f"<u{kind & 127}", offset=9), offset + size + 17


class _Encoder:
    """Token ids of whole texts. Words that come again are not tokenized again."""

    cached: dict[str, "_Encoder"] = {}

    def __init__(self, tokenizer_json: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.dtype = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        self.known: dict[bytes, bytes] = {}
        self.earlier: dict[bytes, bytes] = {}
        # A byte-level tokenizer that begins a new word at each single space gives the same ids
        # for the words as for the whole text.
        import json

        spec = json.loads(tokenizer_json)
        first = spec.get("pre_tokenizer") or {}
        self.by_word = spec.get("normalizer") is None and first.get("type") == "ByteLevel" and not first.get("add_prefix_space") and first.get("use_regex", True) and not any(t.get("lstrip") or t.get("rstrip") or " " in t["content"] for t in spec.get("added_tokens", []))
        # A byte-level vocabulary writes each byte as one character; added tokens stand there as they are.
        self.id_bytes = np.zeros(max(self.tokenizer.get_vocab().values(), default=0) + 1, np.int64)
        for token, number in self.tokenizer.get_vocab().items():
            self.id_bytes[number] = len(token)
        for added in spec.get("added_tokens", []):
            self.id_bytes[added["id"]] = len(added["content"].encode())

    @classmethod
    def of(cls, tokenizer_json: str) -> "_Encoder":
        """The worker's encoder, kept from task to task."""
        if tokenizer_json not in cls.cached:
            cls.cached = {tokenizer_json: cls(tokenizer_json)}
        return cls.cached[tokenizer_json]

    def _joins(self, word: bytes) -> bool:
        """Whether a word has the same ids within a text of such words: a safe place to cut lies at both its ends."""
        return self.by_word and len(word) > 2 and word[0] == 0x20 and word[1] in _INNER_BYTES and (word[-1] in _GRAPHIC_BYTES or word[-2] in _LEAD_BYTES)

    def _joined(self, words: list[bytes]) -> Iterator[tuple[bytes, bytes]]:
        """Words with their ids, from texts of many words, which take half the time of single ones.

        The ids' lengths in bytes tell where each word ends. Without ids for every byte they can't, and no word comes back.
        """
        texts = [b"".join(words[k : k + WORDS_JOINED]).decode() for k in range(0, len(words), WORDS_JOINED)]
        ids = np.concatenate([np.array(e.ids, self.dtype) for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)])
        sizes, ends = np.cumsum(self.id_bytes[ids]), np.cumsum(np.fromiter(map(len, words), np.int64, len(words)))
        stops = np.searchsorted(sizes, ends) + 1
        if stops[-1] != len(ids) or (sizes[stops - 1] != ends).any():
            return iter(())
        data, stops = ids.tobytes(), (stops * self.dtype.itemsize).tolist()
        return zip(words, (data[a:b] for a, b in zip([0, *stops], stops)))

    def _singly(self, words: list[bytes]) -> None:
        code = "H" if self.dtype.itemsize == 2 else "I"
        for k in range(0, len(words), WORDS_AT_ONCE):
            part = words[k : k + WORDS_AT_ONCE]
            encoded = self.tokenizer.encode_batch_fast([w.decode() for w in part], add_special_tokens=False)
            self.known.update((w, array(code, e.ids).tobytes()) for w, e in zip(part, encoded))

    def _lookup(self, words: list[bytes]) -> list[bytes]:
        if len(self.known) > WORDS_KEPT:
            self.earlier, self.known = self.known, {}
        if new := [w for w in words if w not in self.known]:
            self.known.update((w, self.earlier[w]) for w in new if w in self.earlier)
            new = [w for w in new if w not in self.earlier]
            inner = [w for w in new if self._joins(w)]
            for k in range(0, len(inner), WORDS_AT_ONCE):
                self.known.update(self._joined(inner[k : k + WORDS_AT_ONCE]))
            self._singly([w for w in new if w not in self.known])
        return [self.known[w] for w in words]

    def encode(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Each row's token ids."""
        for _, _, data, offsets in pieces(texts, PIECE_BYTES):
            cut = np.zeros(len(data) + 1, bool)
            if self.by_word and len(data) > 2:
                before = _GRAPHIC[data]
                before[1:] |= _TWO_BYTE_LEAD[data[:-1]]
                cut[1 : len(data) - 1] = (data[1:-1] == 0x20) & before[:-2] & _INNER[data[2:]]
            cut[offsets] = True
            bounds = np.flatnonzero(cut).astype(np.int32)
            words = pa.Array.from_buffers(pa.binary(), len(bounds) - 1, [None, pa.py_buffer(bounds), pa.py_buffer(np.ascontiguousarray(data))]).dictionary_encode()
            ids = self._lookup(words.dictionary.to_pylist())
            sizes = np.fromiter(map(len, ids), np.int64, len(ids)) // self.dtype.itemsize
            flat = np.frombuffer(b"".join(ids), self.dtype)
            which = words.indices.to_numpy()
            own = sizes[which]
            ends = np.cumsum(own)
            tokens = flat[np.arange(ends[-1] if len(ends) else 0) + np.repeat((np.cumsum(sizes) - sizes)[which] - (ends - own), own)]
            at = np.concatenate([[0], ends])[np.searchsorted(bounds, offsets)]
            for k in range(len(offsets) - 1):
                yield tokens[at[k] : at[k + 1]]


def write_token_records(documents: DataFrame, path: str, tokenizer_json: str, end_id: int) -> None:
    """Tokenize whole texts, end each with ``end_id``, and write the data set to the folder ``path``.

    ``tokenizer_json`` is the content of a tokenizer file. ``doc_id`` must be an integer; documents
    are written in its ascending order, null first, and equal ids in the order of their texts. A
    null text counts as empty and gives the end id alone. An empty table gives an empty data set.
    """
    spark = documents.sparkSession
    texts = documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0

    def frames(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        encoder = _Encoder.of(tokenizer_json)
        for batch in batches:
            for k in range(0, batch.num_rows, 2000):
                part = batch.slice(k, 2000)
                ids = encoder.encode(part.column("text"))
                end = np.array([end_id], encoder.dtype)
                records = [frame(d, np.concatenate([x, end])) for d, x in zip(part.column("doc_id").to_pylist(), ids)]
                yield pa.RecordBatch.from_arrays([pa.array(records, pa.binary())], ["record"])

    records = texts.repartitionByRange(size // FILE_BYTES + 1, "doc_id").sortWithinPartitions("doc_id", "text").mapInArrow(frames, "record binary")
    records.select(F.col("record").cast("string")).write.text(f"{path}/records")
    _read_files(spark, path).mapInArrow(_index_rows, INDEX).write.parquet(f"{path}/index")


def _read_files(spark: SparkSession, path: str) -> DataFrame:
    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(f"{path}/records")
    name = F.element_at(F.split("path", "/"), -1)
    return files.select(name.alias("file"), F.split_part(name, F.lit("-"), F.lit(2)).cast("bigint").alias("part"), "content")


def _index_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for file, part, content in zip(batch.column("file"), batch.column("part"), batch.column("content")):
            data, offset, start, rows = memoryview(content.as_buffer()), 0, 0, []
            while offset < len(data):
                doc_id, ids, after = unframe(data, offset)
                rows.append((doc_id, offset, after - offset, start, len(ids), zlib.crc32(ids.astype("<u4").tobytes())))
                offset, start = after, start + len(ids)
            if rows:
                columns = [pa.array(x, pa.int64()) for x in zip(*rows)]
                columns[1:1] = [pa.array([part.as_py()] * len(rows), pa.int64()), pa.array([file.as_py()] * len(rows), pa.string())]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "part", "file", "offset", "length", "start_in_part", "n_tokens", "ids_crc32"])


def read_index(spark: SparkSession, path: str) -> DataFrame:
    """The index with ``start``, the number of token ids in all records before this one."""
    index = spark.read.schema(INDEX).parquet(f"{path}/index")
    totals = index.groupBy("part").agg(F.sum("n_tokens").alias("total"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = totals.select("part", F.coalesce(F.sum("total").over(before), F.lit(0)).alias("before"))
    return index.join(starts, "part").withColumn("start", F.col("before") + F.col("start_in_part")).drop("before")


def read_tokens(spark: SparkSession, path: str, entries: DataFrame | None = None) -> DataFrame:
    """The documents' token ids (``doc_id``, ``ids``), or only those of some rows of the index."""
    files = _read_files(spark, path)
    if entries is None:
        files = files.withColumn("offsets", F.lit(None).cast("array<bigint>"))
    else:
        files = files.join(entries.groupBy("file").agg(F.collect_list("offset").alias("offsets")), "file")

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content, offsets in zip(batch.column("content"), batch.column("offsets").to_pylist()):
                data, rows, offset = memoryview(content.as_buffer()), [], 0
                for at in offsets or []:
                    rows.append(unframe(data, at)[:2])
                while offsets is None and offset < len(data):
                    doc_id, ids, offset = unframe(data, offset)
                    rows.append((doc_id, ids))
                yield pa.RecordBatch.from_arrays([pa.array([r[0] for r in rows], pa.int64()), pa.array([r[1] for r in rows], pa.list_(pa.int64()))], ["doc_id", "ids"])

    return files.select("content", "offsets").mapInArrow(decode, "doc_id bigint, ids array<bigint>")


def tokenizer_file(name: str = "byte_bpe_50k.json", folder: str | None = None) -> str:
    """The content of a tokenizer file, by default from the folder that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()


def token_table(documents: DataFrame, end_id: int = 2) -> DataFrame:
    """Write the documents as token records to the shared scratch folder; what the files hold of each."""
    spark = documents.sparkSession
    path = scratch_path(spark, "token-records")
    write_token_records(documents, path, tokenizer_file(), end_id)
    return read_index(spark, path).select("doc_id", "start", "n_tokens", "ids_crc32", "file", "offset", "length")


def token_records(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all documents as token records and return each one's place, size and checksum from the files."""
    return token_table(spark.read.parquet(f"{sf_dir}/documents.parquet"))
