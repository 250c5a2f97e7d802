"""A Merkle tree over the rows of a table, and the proof of each row.

The rows of each group (a language, say) are the leaves of a tree, and the groups' roots are the leaves
of the tree above. On every level, runs of ``width`` neighbouring nodes have one parent, the hash of their
digests. A row's proof holds the digests next to its path, so that whoever has the root can check the row
without seeing the others.

A level is built by an equi-join of its nodes with themselves: a node asks for the indices of its siblings,
which follow from its own. The nodes in slot 0 then emit the parents. Runs have a fixed width, so neither a
large group nor repeated rows gather in one task.

Digests are SHA-256. They are hashed and returned as lowercase hex text, and travel as binary.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.tables import saved

WIDTH = 8
_PATH = "array<struct<left:binary,right:binary>>"


def _text(digests: Column) -> Column:
    return F.lower(F.hex(digests))


def row_digest(*columns: Column) -> Column:
    """The digest of a row: each value as its length in UTF-8 bytes, a colon and its text, or ``-`` if null."""
    texts = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def fold(leaf: Column, path: Column) -> Column:
    """The root that follows from a leaf's digest and the digests to its left and right on each level."""
    return F.aggregate(path, leaf, lambda below, level: F.sha2(F.concat(_text(level["left"]), below, _text(level["right"])), 256))


def proof_digest(path: Column) -> Column:
    """The digest of all digests in a path, level by level, left to right."""
    return F.sha2(F.array_join(F.transform(path, lambda level: F.concat(_text(level["left"]), _text(level["right"]))), ""), 256)


def _numbered(rows: DataFrame, *order: str) -> DataFrame:
    """Number the rows of each ``tree`` from 0 in the given order, as ``node``, without a task that sees them all."""
    dealt = rows.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
    dealt = saved(dealt.withColumn("id", F.monotonically_increasing_id()), "merkle-order").withColumn("part", F.shiftright("id", 33))
    # Partitions follow each other in order, and so do the ids in each.
    runs = dealt.groupBy("tree", "part").agg(F.min("id").alias("low"), F.count(F.lit(1)).alias("n"))
    before = F.sum("n").over(Window.partitionBy("tree").orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    zeros = runs.select("tree", "part", (F.col("low") - F.coalesce(before, F.lit(0))).alias("zero"))
    return dealt.join(zeros, ["tree", "part"]).withColumn("node", F.col("id") - F.col("zero")).drop("id", "part", "zero", *order)


def _with_siblings(nodes: DataFrame, width: int) -> DataFrame:
    """Add to each node the digests of its siblings: those to its left and those to its right, each joined. Null if it is a whole tree."""
    slot = F.col("node") % width
    asks = nodes.select("tree", F.col("node").alias("asker"), F.explode(F.transform(F.sequence(F.lit(1), F.lit(width - 1)), lambda shift: F.col("node") - slot + (slot + shift) % width)).alias("node"))
    found = asks.join(nodes.select("tree", "node", "digest"), ["tree", "node"]).groupBy("tree", F.col("asker").alias("node")).agg(F.array_sort(F.collect_list(F.struct("node", "digest"))).alias("others"))

    def joined(side: Column) -> Column:
        return F.unhex(F.array_join(F.transform(F.coalesce(side, F.array()), lambda x: F.hex(x["digest"])), ""))

    return nodes.join(found, ["tree", "node"], "left").withColumns({
        "left": F.when(F.col("others").isNotNull() | (F.col("node") > 0), joined(F.filter("others", lambda x: x["node"] < F.col("node")))),
        "right": F.when(F.col("others").isNotNull() | (F.col("node") > 0), joined(F.filter("others", lambda x: x["node"] > F.col("node")))),
    }).drop("others")


def _trees(leaves: DataFrame, width: int) -> tuple[DataFrame, DataFrame]:
    """Build a tree over the numbered nodes (``tree``, ``node``, ``digest``) of each ``tree``.

    Returns the leaves with their ``path``, and the trees' roots (``tree``, ``digest``).
    """
    nodes, levels = leaves, []
    while not levels or not levels[-1].where("left is not null").isEmpty():
        levels.append(saved(_with_siblings(nodes, width), "merkle-level"))
        parent = F.unhex(F.sha2(F.concat(_text(F.col("digest")), _text(F.col("right"))), 256))
        nodes = levels[-1].where((F.col("node") % width == 0) & F.col("left").isNotNull()).select("tree", F.floor(F.col("node") / width).alias("node"), parent.alias("digest"))
    paths = roots = None
    for level in reversed(levels):
        own = F.when(F.col("left").isNull(), F.array().cast(_PATH)).otherwise(F.array(F.struct("left", "right")).cast(_PATH))
        if paths is None:
            level = level.withColumn("path", own)
        else:
            above = paths.select("tree", F.col("node").alias("parent"), F.col("path").alias("above"))
            level = level.withColumn("parent", F.when(F.col("left").isNotNull(), F.floor(F.col("node") / width))).join(above, ["tree", "parent"], "left")
            level = level.withColumn("path", F.concat(own, F.coalesce("above", F.array().cast(_PATH)))).drop("above", "parent")
        done = level.where("left is null").select("tree", "digest")
        paths, roots = level.drop("left", "right"), done if roots is None else roots.union(done)
    return paths, roots


def merkle_proofs(rows: DataFrame, leaf: Column, group: Column, key: Column, keep: Mapping[str, Column], width: int = WIDTH) -> DataFrame:
    """Build the tree over all rows, and return each one's proof.

    ``leaf`` is a row's digest, see :func:`row_digest`. The leaves of each ``group`` stand in the order of
    ``key``, nulls first; rows of equal key in that of their digests, so that repeated rows may change places
    but not the result. Groups stand in the bytewise order of their names, null first. The last run of a
    level may be shorter, and even a single node there gets a parent, unless it is the whole level.

    Returns the columns named in ``keep``, which must differ from the following, and ``leaf``, ``subroot`` (of
    the group), ``root`` and ``path`` (for :func:`fold`: the binary digests to the left and right, level by
    level). All columns are taken by expression, so no name in ``rows`` can clash. An empty table has no root.
    """
    # A prefix keeps the null group apart from the empty one, and in front.
    tree = F.coalesce(F.concat(F.lit("="), group.cast("string")), F.lit(""))
    leaves = saved(rows.select(F.struct(*[c.alias(n) for n, c in keep.items()]).alias("row"), tree.alias("tree"), key.alias("key"), F.unhex(leaf).alias("digest"), F.monotonically_increasing_id().alias("copy")), "merkle-leaves")
    leaves = leaves.withColumn("order", F.hex("digest"))
    paths, subroots = _trees(saved(_numbered(leaves, "key", "order", "copy"), "merkle-leaves-in-order"), width)

    groups = subroots.select(F.struct(F.col("tree").alias("group"), F.col("digest").alias("subroot")).alias("row"), F.lit("").alias("tree"), "digest", F.col("tree").alias("group"))
    upper, root = _trees(saved(_numbered(groups, "group"), "merkle-groups"), width)
    top = saved(upper.join(root.select("tree", F.col("digest").alias("root")), "tree").select(F.col("row.group").alias("tree"), "row.subroot", F.col("path").alias("upper"), "root"), "merkle-top")
    return paths.join(top, "tree").select("row.*", _text(F.col("digest")).alias("leaf"), _text(F.col("subroot")).alias("subroot"), _text(F.col("root")).alias("root"), F.concat("path", "upper").alias("path"))


def checked_manifest(documents: DataFrame) -> DataFrame:
    """The manifest of documents by language, and whether the text received of each one is the original.

    ``received`` is the text that arrived, beside the original in ``text``. The other columns of a document
    count as intact. Returns ``doc_id``, ``leaf``, ``subroot``, ``root`` and ``proof_sha256`` of the originals,
    ``folded_root``, which follows from the received text and the proof, and ``verified``.
    """

    def digest(text: str) -> Column:
        return row_digest(F.col("doc_id"), F.col("source"), F.col("lang"), F.col("n_chars"), F.col(text))

    received = F.when(F.col("received").eqNullSafe(F.col("text")), None).otherwise(F.unhex(digest("received")))
    proofs = merkle_proofs(documents, digest("text"), F.col("lang"), F.col("doc_id"), {"doc_id": F.col("doc_id"), "received": received})
    folded = fold(F.coalesce(_text(F.col("received")), F.col("leaf")), F.col("path"))
    return proofs.select("doc_id", "leaf", "subroot", "root", proof_digest(F.col("path")).alias("proof_sha256"), folded.alias("folded_root")).withColumn("verified", F.col("folded_root") == F.col("root"))
