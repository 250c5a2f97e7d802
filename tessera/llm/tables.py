"""Intermediate tables in the shared scratch folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.session import scratch_path


#: Makes Spark delete a query's shuffle files when the query ends.
_CLEAN_UP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
#: Spark's Bloom filters, which drop rows without a partner before a join shuffles them.
_FILTERS = "spark.sql.optimizer.runtime.bloomFilter."


def saved(frame: DataFrame, name: str, n_few: int = 0) -> DataFrame:
    """Write a table to the shared scratch folder and read it, which also cuts its lineage.

    Nothing needs the shuffle files of the write afterwards, so they don't stay on the executors' disks.
    If the query joins a large table with :func:`few` others, ``n_few`` is the number of their rows.
    """
    spark = frame.sparkSession
    path, settings = scratch_path(spark, name), {_CLEAN_UP: "true"}
    if n_few:
        sizes = {"applicationSideScanSizeThreshold": "0", "creationSideThreshold": "1t", "expectedNumItems": n_few, "numBits": max(1024, 8 * n_few)}
        settings |= {_FILTERS + k: str(v) for k, v in sizes.items()}
    before = {k: spark.conf.get(k) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        frame.write.parquet(path)
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    return spark.read.schema(frame.schema).parquet(path)


def few(rows: DataFrame) -> DataFrame:
    """A saved table that has only some of the ``doc_id`` of the table it is joined with.

    Spark filters the other side of a join early if this side has a comparison; this one holds for every row.
    """
    return rows.where(F.xxhash64("doc_id") >= -(1 << 63))


def own_columns(frame: DataFrame) -> list[Column]:
    """All columns, whatever characters their names have."""
    return [F.col("`" + name.replace("`", "``") + "`") for name in frame.columns]


def unused_name(frame: DataFrame, name: str) -> str:
    """``name``, with underscores put before it until no column has it."""
    taken = {c.lower() for c in frame.columns}
    while name.lower() in taken:
        name = "_" + name
    return name
