"""Find and remove training documents that repeat passages of a benchmark.

Every task turns its documents into a word-level suffix array, limited to the suffixes that
begin with word triples of the benchmark, since no other suffix can be the answer to a search.
It then looks up every benchmark suffix by binary search. A search yields all places where the
suffix's first ``window`` words occur; neighbouring places join up to the longest verbatim matches.
The documents are read once and never shuffled.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.words import ALPHANUMERIC, LOWER, pieces, word_spans

WINDOW = 10
#: Benchmark text that one search holds in memory; a larger benchmark is searched in several blocks.
BLOCK_BYTES = 16 << 20
_TRIPLE_BITS = 22

MATCHES = "array<struct<item_id:string,start:bigint,n_words:bigint>>"


def _words(data: np.ndarray, offsets: np.ndarray) -> tuple[pa.Array, np.ndarray]:
    """All lower-case words, and each row's first word."""
    data = LOWER[data]
    begin, end, first = word_spans(data, offsets, ALPHANUMERIC)
    bounds = np.concatenate([[0], np.cumsum(end - begin)]).astype(np.int32)
    letters = np.ascontiguousarray(data[ALPHANUMERIC[data]])
    return pa.Array.from_buffers(pa.binary(), len(begin), [None, pa.py_buffer(bounds), pa.py_buffer(letters)]), first


def _triples(words: np.ndarray) -> np.ndarray:
    a, b, c = (words[i : len(words) - 2 + i].astype(np.uint64) for i in range(3))
    code = (a * np.uint64(0x9E3779B97F4A7C15) + b) * np.uint64(0xBF58476D1CE4E5B9) + c * np.uint64(0x94D049BB133111EB)
    return (code >> np.uint64(64 - _TRIPLE_BITS)).astype(np.int64)


def _suffix_keys(words: np.ndarray, at: np.ndarray, length: int) -> np.ndarray:
    """The first ``length`` words of each suffix as byte strings that sort like the suffixes."""
    rows = np.ascontiguousarray(words[at[:, None] + np.arange(length)].astype(">u4"))
    return rows.view(f"S{4 * length}").ravel()


class TestSuffixes:
    """The suffixes of some benchmark items, cut to ``window`` words, ready to be searched for.

    An item of fewer words than the window is one suffix of its own length.
    """

    __test__ = False

    def __init__(self, items: list[tuple[str, str]], window: int):
        ids, texts = zip(*items)
        column = pa.array(texts, pa.string())
        self.item_ids, sequences, base = list(ids), [], 0
        parts = [(first, *_words(data, offsets)) for first, _, data, offsets in pieces(column)]
        self.vocabulary = pc.unique(pa.chunked_array([p[1] for p in parts], pa.binary()))
        found: dict[int, list[tuple[int, np.ndarray]]] = {}
        for base, words, first in parts:
            codes = self.encode(words)
            for k in range(len(first) - 1):
                own = codes[first[k] : first[k + 1]]
                if len(own):
                    sequences.append(own)
                    found.setdefault(min(len(own), window), []).append((base + k, own))
        self.triples = np.zeros(1 << _TRIPLE_BITS, bool)
        for own in sequences:
            if len(own) >= 3:
                self.triples[_triples(own)] = True
        self.searches = []
        for length, own in sorted(found.items()):
            keys = [_suffix_keys(words, np.arange(len(words) - length + 1), length) for _, words in own]
            item = np.repeat([k for k, _ in own], [len(k) for k in keys])
            keys, which = np.unique(np.concatenate(keys), return_inverse=True)
            pairs = np.unique(np.stack([which.ravel(), item], 1), axis=0)
            self.searches.append((length, keys, pairs[:, 1], np.searchsorted(pairs[:, 0], np.arange(len(keys) + 1))))

    def encode(self, words: pa.Array) -> np.ndarray:
        """Each word's number in the vocabulary, from 1; 0 for a word that no item has."""
        return pc.fill_null(pc.index_in(words, value_set=self.vocabulary), -1).to_numpy(zero_copy_only=False).astype(np.uint32) + np.uint32(1)

    def occurrences(self, words: np.ndarray, first: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
        """For each suffix length: places of occurring suffixes, with the place and the item of each."""
        ends = np.repeat(first[1:], np.diff(first))
        at = np.arange(len(words))
        known = words > 0
        joined = np.zeros(len(words), bool)
        if len(words) >= 3:
            joined[:-2] = self.triples[_triples(words)]
        for length, keys, items, bounds in self.searches:
            good, reach = (joined, length - 2) if length >= 3 else (known, length)
            stops = np.append(np.flatnonzero(~good), len(words))
            run = stops[np.searchsorted(stops, at)] - at
            suffixes = np.flatnonzero((run >= reach) & (at + length <= ends))
            if not len(suffixes):
                continue
            held = _suffix_keys(words, suffixes, length)
            order = np.argsort(held, kind="stable")
            suffixes, held = suffixes[order], held[order]
            low, high = np.searchsorted(held, keys, "left"), np.searchsorted(held, keys, "right")
            hit = np.flatnonzero(high > low)
            if not len(hit):
                continue
            which = np.repeat(hit, (high - low)[hit])
            places = suffixes[_ranges(low[hit], high[hit])]
            n_items = (bounds[1:] - bounds[:-1])[which]
            yield length, places, np.repeat(places, n_items), items[_ranges(bounds[which], bounds[which + 1])]


def _ranges(low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """The numbers of all ranges low..high-1, one range after the other."""
    sizes = high - low
    return np.arange(sizes.sum()) + np.repeat(low - (np.cumsum(sizes) - sizes), sizes)


def _longest(places: np.ndarray, items: np.ndarray, lengths: np.ndarray, first: np.ndarray) -> dict[int, dict[int, tuple[int, int]]]:
    """For each row and item, the longest stretch of words that the item's suffixes cover without a gap."""
    rows = np.searchsorted(first, places, side="right") - 1
    order = np.lexsort((places, items, rows))
    rows, items, places, lengths = rows[order], items[order], places[order], lengths[order]
    new = np.ones(len(rows), bool)
    new[1:] = (rows[1:] != rows[:-1]) | (items[1:] != items[:-1]) | (places[1:] != places[:-1] + 1)
    begin = np.flatnonzero(new)
    last = np.append(begin[1:], len(rows)) - 1
    best: dict[int, dict[int, tuple[int, int]]] = {}
    for row, item, start, end in zip(rows[begin].tolist(), items[begin].tolist(), places[begin].tolist(), (places[last] + lengths[last]).tolist()):
        own = best.setdefault(row, {})
        if item not in own or end - start > own[item][1]:
            own[item] = (start - int(first[row]), end - start)
    return best


def _search(suffixes: TestSuffixes, texts: pa.Array, covered: list[bytes | None]) -> Iterator[tuple[int, bytes | None, int, list[dict]]]:
    """Of each row: its number of words, the covered words as bits, their number, and the matches."""
    for base, _, data, offsets in pieces(texts):
        words, first = _words(data, offsets)
        found = list(suffixes.occurrences(suffixes.encode(words), first))
        marks = np.zeros(len(words) + 1, np.int64)
        for length, places, _, _ in found:
            np.add.at(marks, places, 1)
            np.add.at(marks, places + length, -1)
        hit = np.cumsum(marks)[:-1] > 0
        best = _longest(*(np.concatenate(x) for x in zip(*((p, i, np.full(len(p), n)) for n, _, p, i in found))), first) if found else {}
        for k in range(len(first) - 1):
            own = hit[first[k] : first[k + 1]]
            if before := covered[base + k]:
                own = own | np.unpackbits(np.frombuffer(before, np.uint8), count=len(own)).astype(bool)
            n = int(own.sum())
            matches = [{"item_id": suffixes.item_ids[i], "start": s, "n_words": w} for i, (s, w) in best.get(k, {}).items()]
            yield len(own), np.packbits(own).tobytes() if n else None, n, matches


def _blocks(benchmark: DataFrame, item_id: Column, text: Column) -> Iterator[list[tuple[str, str]]]:
    """The benchmark's items in blocks of bounded size."""
    rows = benchmark.select(item_id.cast("string"), text.cast("string")).where("text is not null").toLocalIterator()
    size = 0

    def block(row) -> int:
        nonlocal size
        size += len(row[1].encode())
        return size // BLOCK_BYTES

    for _, own in groupby(rows, block):
        yield [(row[0], row[1]) for row in own]


def benchmark_overlap(documents: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """How much of each document's text occurs in benchmark items, and where.

    Words are runs of letters, digits and non-ASCII characters; case and what stands between words
    don't matter. A document word counts as hit if it lies in ``window`` consecutive words of an
    item, or in the whole of a shorter item.

    Returns a row for each row of ``documents``: ``doc_id``, ``n_words``, ``n_hit`` and ``matches``,
    the longest stretch shared with each item (``item_id``, first word, number of words). A null or
    wordless text has no words and no matches; a null or wordless item matches nothing, and items
    of equal id count as one. An empty table on either side gives no rows or no matches.
    """
    found = documents.select("doc_id", F.col("text").cast("string").alias("text"), F.lit(0).cast("bigint").alias("n_words"), F.lit(None).cast("binary").alias("covered"), F.lit(0).cast("bigint").alias("n_hit"), F.lit(None).cast(MATCHES).alias("matches"))
    schema, any_block = found.schema, False
    for items in _blocks(benchmark, F.col("item_id"), F.col("text").alias("text")):
        found, any_block = found.mapInArrow(_annotator(TestSuffixes(items, window)), schema), True
    if not any_block:
        found = found.mapInArrow(_annotator(TestSuffixes([("", "")], window)), schema)
    return found.select("doc_id", "n_words", "n_hit", F.coalesce("matches", F.array().cast(MATCHES)).alias("matches"))


def _annotator(suffixes: TestSuffixes) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def annotate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            earlier = batch.column("matches").to_pylist()
            rows = list(_search(suffixes, batch.column("text"), batch.column("covered").to_pylist()))
            made = {
                "n_words": [r[0] for r in rows], "covered": [r[1] for r in rows], "n_hit": [r[2] for r in rows],
                "matches": [(a or []) + r[3] for a, r in zip(earlier, rows)],
            }
            columns = [pa.array(made[f.name], f.type) if f.name in made else batch.column(f.name) for f in batch.schema]
            yield pa.RecordBatch.from_arrays(columns, schema=batch.schema)

    return annotate


def remove_contaminated(documents: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """The documents without those that share ``window`` consecutive words, or a whole shorter item, with the benchmark.

    Kept rows pass through unchanged, with all their columns; null and wordless texts are kept.
    """
    names = documents.columns
    text = [name.lower() for name in names].index("text")
    kept = documents.toDF(*(f"c{i}" for i in range(len(names))))  # mapInArrow can't read columns with a dot in their name
    for items in _blocks(benchmark, F.col("item_id"), F.col("text").alias("text")):
        suffixes = TestSuffixes(items, window)

        def clean(batches: Iterator[pa.RecordBatch], suffixes: TestSuffixes = suffixes) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                hits = _search(suffixes, batch.column(text), [None] * batch.num_rows)
                yield batch.filter(pa.array([n == 0 for _, _, n, _ in hits], pa.bool_()))

        kept = kept.mapInArrow(clean, kept.schema)
    return kept.toDF(*names)


def contamination_report(spark, sf_dir: str) -> DataFrame:
    """Per document, how many of its words occur in ten-word windows of the benchmark, and in which items."""
    found = benchmark_overlap(spark.read.parquet(f"{sf_dir}/documents.parquet"), spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    items = F.array_sort(F.array_distinct("matches.item_id"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size(items).cast("bigint").alias("n_items"),
        F.sha2(F.concat_ws(",", items), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"), "matches",
    )
