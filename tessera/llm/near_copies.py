"""Link documents whose word n-gram sets are alike, by Jaccard similarity, without comparing all pairs.

1. Every document becomes its set of hashed n-grams. Equal sets collapse to one representative.
2. By the prefix rule, two sets of similarity ``t`` share several n-grams among the first
   ``(1 - t) * size + few`` of each, in any order that all documents agree on; here rare ones come
   first. Sets are grouped by the n-gram among these that most sets share, which near copies have in common.
3. The token-group matrix holds which n-grams each group's union has. A set visits the groups whose
   union covers enough of its own prefix, and no others.
4. Each opened group compares its sets exactly and returns its linked classes as stars, so the
   output grows with the documents and not with the pairs. Large groups are opened in blocks.
5. Connected components of the stars give the final classes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.tables import few, own_columns, saved
from tessera.llm.words import LOWER, NOT_SPACE, mix, pieces, prefix_sums, stretch_hashes, word_spans

#: N-grams that similar sets of ``n`` share among their first ones: this number plus one in ``SHARED_PART``.
SHARED = 3
SHARED_PART = 20
#: Frequent n-grams whose frequency the tasks are told. More or fewer change the speed alone.
FREQUENT = 100_000
#: Sets that one task compares with each other. A larger group is opened by pairs of blocks.
BLOCK = 4096
_ROWS = 256  # a set's number within its piece takes 8 bits, its n-grams the other 56
_GRAM = np.uint64((1 << 56) - 1)


def _gram_sets(column: pa.Array, size: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For runs of rows: the rows' distinct hashed n-grams, each row's ascending, and where each row begins."""
    for k in range(0, len(column), _ROWS):
        for _, _, data, offsets in pieces(column.slice(k, _ROWS)):
            data = LOWER[data]
            begin, end, first = word_spans(data, offsets, NOT_SPACE)
            hashes = stretch_hashes(prefix_sums(data), begin, end)
            words = np.diff(first)
            grams = np.zeros(len(hashes), np.uint64)
            for i in range(size):  # beyond the end of a short row there is nothing to add
                factor = np.uint64(pow(0xD6E8FEB86659FD93, i + 1, 1 << 64))
                grams[: max(0, len(hashes) - i)] += hashes[i:] * factor
            row = np.repeat(np.arange(len(words)), words)
            place = np.arange(len(hashes)) - first[row]
            short = np.flatnonzero((words[row] < size) & (place == 0))
            for at in short:
                grams[at] = sum(int(h) * pow(0xD6E8FEB86659FD93, i + 1, 1 << 64) for i, h in enumerate(hashes[at : first[row[at] + 1]])) + int(words[row[at]]) & (1 << 64) - 1
            keep = (place <= words[row] - size) | (place == 0)
            keys = np.sort(row[keep].astype(np.uint64) << np.uint64(56) | mix(grams[keep]) >> np.uint64(8))
            if len(keys):
                keys = keys[np.append(True, keys[1:] != keys[:-1])]
            starts = np.searchsorted(keys, np.arange(len(words) + 1, dtype=np.uint64) << np.uint64(56)) if len(words) < _ROWS else np.append(np.searchsorted(keys, np.arange(len(words), dtype=np.uint64) << np.uint64(56)), len(keys))
            yield keys & _GRAM, starts


def _frequent_grams(texts: DataFrame, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The most frequent n-grams, ascending, and a class from 1 for each that grows with its frequency."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            grams = [g for g, _ in _gram_sets(batch.column("text"), size)]
            found, n = np.unique(np.concatenate(grams) if grams else np.zeros(0, np.uint64), return_counts=True)
            often = n >= max(4, batch.num_rows // 2048)
            yield pa.RecordBatch.from_arrays([pa.array(found[often].astype(np.int64)), pa.array(n[often])], ["gram", "n"])

    rows = texts.mapInArrow(count, "gram bigint, n bigint").groupBy("gram").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "gram").limit(FREQUENT).toPandas().sort_values("gram")
    return rows["gram"].to_numpy(np.uint64), np.minimum(np.log2(rows["n"].to_numpy(np.float64) + 1).astype(np.uint16), 40) + np.uint16(1)


def gram_signatures(documents: DataFrame, size: int, percent: int) -> DataFrame:
    """Each document's set size ``n``, a 128-bit fingerprint of the set, and its ``prefix`` of n-grams."""
    texts = documents.select("doc_id", F.col("text").cast("string").alias("text"))
    frequent, classes = _frequent_grams(texts, size)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for grams, starts in _gram_sets(batch.column("text"), size):
                n = np.diff(starts)
                row = np.repeat(np.arange(len(n)), n)
                ends = [np.append(np.uint64(0), np.cumsum(mix(grams ^ np.uint64(salt))))[starts] for salt in (0x5BF03635, 0x1F83D9AB)]
                fingerprint = [np.diff(e).astype(np.int64) for e in ends]
                order = np.zeros(len(grams), np.uint16)
                if len(frequent):
                    near = np.minimum(np.searchsorted(frequent, grams), len(frequent) - 1)
                    order = np.where(frequent[near] == grams, classes[near], 0).astype(np.uint16)
                ranked = np.argsort(row.astype(np.uint16) << np.uint16(6) | order, kind="stable")
                few = n - -(-n * percent // 100) + SHARED + n // SHARED_PART
                few[n * 100 < percent * (n + 1)] = 0  # so small a set is like none but its copies
                chosen = np.arange(len(grams)) - starts[row] < few[row]
                lists = pa.ListArray.from_arrays(np.append(0, np.cumsum(np.minimum(few, n))).astype(np.int32), pa.array(grams[ranked][chosen].astype(np.int64)))
                ids = batch.column("doc_id").slice(at, len(n))
                at += len(n)
                yield pa.RecordBatch.from_arrays([ids, pa.array(n.astype(np.int64)), *map(pa.array, fingerprint), lists], ["doc_id", "n", "f1", "f2", "prefix"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return texts.mapInArrow(sign, f"doc_id {kind}, n bigint, f1 bigint, f2 bigint, prefix array<bigint>")


def _classes(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """The first set of each set's class, where sets of a class are linked by similarities of ``percent`` or more."""
    sizes = np.array([len(s) for s in sets])
    label = np.arange(len(sets))
    if len(sets) == 2:
        both = len(np.intersect1d(*sets, assume_unique=True))
        return np.zeros(2, int) if 100 * both >= percent * (sizes.sum() - both) else label
    _, gram = np.unique(np.concatenate(sets), return_inverse=True)
    owner = np.repeat(label, sizes)
    order = np.argsort(gram, kind="stable")
    posting = np.append(0, np.cumsum(np.bincount(gram)))
    holders = owner[order]
    first = np.append(0, np.cumsum(sizes))
    # What a set shares with the union of all others bounds its similarity to each of them.
    shared = np.bincount(owner, weights=np.diff(posting)[gram] > 1, minlength=len(sets))
    open_sets = 100 * shared >= percent * sizes
    for k in np.flatnonzero(open_sets):
        if label[k] != k or not open_sets[k]:
            continue
        open_sets[k] = False
        waiting = [k]
        while waiting and open_sets.any():
            i = waiting.pop()
            own = gram[first[i] : first[i + 1]]
            sizes_own = posting[own + 1] - posting[own]
            at = np.arange(sizes_own.sum()) + np.repeat(posting[own] - (np.cumsum(sizes_own) - sizes_own), sizes_own)
            both = np.bincount(holders[at], minlength=len(sets))
            linked = np.flatnonzero(open_sets & (100 * both >= percent * (sizes[i] + sizes - both)))
            open_sets[linked], label[linked] = False, k
            waiting.extend(linked)
    return label


def _stars(size: int, percent: int):
    """A task's function: rows sorted by group in, an edge from each linked document to the first of its class out."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, ids, sets = None, [], []

        def close() -> Iterator[pa.RecordBatch]:
            if len(sets) > 1:
                label = _classes(sets, percent)
                linked = np.flatnonzero(label != np.arange(len(sets)))
                if len(linked):
                    yield pa.RecordBatch.from_arrays([pa.array([ids[i] for i in linked]), pa.array([ids[i] for i in label[linked]])], ["a", "b"])

        for batch in batches:
            keys = zip(*(batch.column(c).to_pylist() for c in ("group", "low", "high", "doc_id")))
            found = (grams[a:b] for grams, starts in _gram_sets(batch.column("text"), size) for a, b in zip(starts[:-1], starts[1:]))
            for (*key, doc_id), own in zip(keys, found):
                if key != group:
                    yield from close()
                    group, ids, sets = key, [], []
                ids.append(doc_id)
                sets.append(own.copy())
        yield from close()

    return compare


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest node that each node of the edges (``a``, ``b``) is connected with: ``node``, ``component``.

    Alternates the large-star and small-star steps of Kiveris et al. (2014) until nothing changes.
    """
    edges = saved(edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "edges")
    before = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
        before = state
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        large = large.where("a != b").distinct()
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        small = large.join(least, "a").select(F.explode(F.array(F.struct("a", F.col("least").alias("b")), F.struct(F.col("b").alias("a"), F.col("least").alias("b")))).alias("edge"))
        edges = saved(small.select("edge.*").where("a != b").distinct(), "edges")


def near_copy_classes(documents: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """Classes of documents linked by a Jaccard similarity of ``percent`` or more.

    A document's set holds its distinct n-grams of ``size`` words, split at ASCII white space with
    A-Z in lower case; a shorter text's words count as one n-gram. Returns ``doc_id``, ``n`` (the
    set's size) and ``component_id``, the smallest id that is reachable over links. A null, empty or
    blank text is linked with nothing. Rows of equal id count as one document with the links of
    each; a null id is returned as it is, in no class.
    """
    signatures = saved(gram_signatures(documents, size, percent), "signatures")
    named = signatures.where("doc_id is not null and n > 0")
    copies = named.groupBy("n", "f1", "f2").agg(F.min(F.struct("doc_id", "prefix")).alias("first"))
    # A set's partner may be smaller, and then shares as many as that size asks for.
    needed = (F.lit(SHARED) + F.floor(F.ceil(F.col("n") * percent / 100) / SHARED_PART)).alias("needed")
    sets = saved(copies.select("n", "f1", "f2", F.col("first.doc_id").alias("doc_id"), F.when(F.size("first.prefix") > 0, F.col("first.prefix")).alias("prefix")), "sets")

    grams = sets.select("doc_id", needed, F.explode("prefix").alias("gram"))
    shared = grams.withColumn("held", F.count("*").over(Window.partitionBy("gram"))).where("held > 1")
    own = Window.partitionBy("doc_id")
    grouped = shared.select("doc_id", "needed", "gram", F.max(F.struct("held", "gram")).over(own)["gram"].alias("group"), F.count("*").over(own).alias("n_shared")).where("n_shared >= needed")
    grouped = saved(grouped.select("doc_id", "needed", "gram", "group"), "grouped")
    matrix = grouped.select("gram", "group").distinct()
    visits = grouped.select("doc_id", "needed", "gram").join(matrix, "gram").groupBy("group", "doc_id", "needed").agg(F.count("*").alias("covered")).where("covered >= needed")
    visits = saved(visits.select("group", "doc_id"), "visits")
    sizes = visits.groupBy("group").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"), F.count("*").alias("members")).where("members > 1")
    block = F.pmod(F.xxhash64("doc_id"), "blocks").cast("int")
    opened = visits.join(sizes, "group").select("doc_id", "group", block.alias("block"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
    opened = opened.select("doc_id", "group", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))
    opened = saved(opened, "opened")
    texts = documents.select("doc_id", F.col("text").cast("string").alias("text")).join(few(opened), "doc_id")
    kind = documents.schema["doc_id"].dataType.simpleString()
    stars = texts.repartition("group", "low", "high").sortWithinPartitions("group", "low", "high").mapInArrow(_stars(size, percent), f"a {kind}, b {kind}")
    stars = saved(stars, "stars", opened.count())

    # A repeated id joins the classes of its different texts.
    repeated = named.join(sets.select("n", "f1", "f2", F.col("doc_id").alias("first")), ["n", "f1", "f2"])
    linked = stars.union(repeated.where("doc_id != first").select("doc_id", "first"))
    found = connected_components(linked)
    return signatures.select("doc_id", "n").join(found.withColumnRenamed("node", "doc_id"), "doc_id", "left").select("doc_id", "n", F.coalesce("component", "doc_id").alias("component_id"))


def keep_first_copies(documents: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """The documents without those that belong to the class of a document with a smaller id.

    Kept rows pass through unchanged. Documents without an id, or without words, are all kept.
    """
    later = near_copy_classes(documents, size, percent).where("component_id != doc_id").select("doc_id").distinct()
    return documents.join(later, "doc_id", "left_anti").select(own_columns(documents))


def similar_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each document's number of three-word shingles and its class of documents at least 90 % alike."""
    found = near_copy_classes(spark.read.parquet(f"{sf_dir}/documents.parquet"), size=3, percent=90)
    return found.withColumnRenamed("n", "n_shingles")
