"""Repeatable random inputs for the join and for k-means.

Every value is a fixed function of (seed, kind, column, id): ``xxhash64`` of those four,
reduced to 53 bits and scaled to [0, 1).  So the same parameters give identical rows
for any number of partitions, a larger n only adds rows, and another seed gives
unrelated values.  Rows come from ``spark.range``; nothing passes through the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

EXTENT = 10_000.0
TWO_53 = float(2 ** 53)
ROWS_PER_FILE = 1_000_000


def uniform(seed: int, kind: str, column: str, id_col: str = "id") -> Column:
    """A uniform double in [0, 1) from (seed, kind, column, id)."""
    h = F.xxhash64(F.lit(int(seed)), F.lit(kind), F.lit(column), F.col(id_col))
    return F.pmod(h, F.lit(2 ** 53)).cast("double") / F.lit(TWO_53)


def generate_points(spark: SparkSession, n: int, seed: int, extent: float = EXTENT, kind: str = "point") -> DataFrame:
    """``point_id`` 0..n-1 with ``x`` and ``y`` uniform in [0, extent)."""
    if n < 0:
        raise ValueError("n must be 0 or more")
    return spark.range(int(n)).select(
        F.col("id").alias("point_id"),
        (uniform(seed, kind, "x") * F.lit(float(extent))).alias("x"),
        (uniform(seed, kind, "y") * F.lit(float(extent))).alias("y"),
    )


def generate_rectangles(spark: SparkSession, n: int, seed: int, extent: float = EXTENT,
                        max_width: int = 5, max_height: int = 20) -> DataFrame:
    """``rect_id`` 'r<i>', top-left corner uniform in [0, extent), whole-number sizes 1..max."""
    if n < 0:
        raise ValueError("n must be 0 or more")
    return spark.range(int(n)).select(
        F.concat(F.lit("r"), F.col("id").cast("string")).alias("rect_id"),
        (uniform(seed, "rect", "x") * F.lit(float(extent))).alias("x"),
        (uniform(seed, "rect", "y") * F.lit(float(extent))).alias("y"),
        (F.floor(uniform(seed, "rect", "width") * F.lit(int(max_width))) + 1).cast("double").alias("width"),
        (F.floor(uniform(seed, "rect", "height") * F.lit(int(max_height))) + 1).cast("double").alias("height"),
        F.col("id").alias("_id"),
    )


def write_lines_by_id(df: DataFrame, line: Column, path: str, mode: str = "error",
                      rows_per_file: int = ROWS_PER_FILE) -> None:
    """Write one line per row, ordered by ``_id``, into files of ``rows_per_file`` ids each.

    File k holds ids k*R .. (k+1)*R - 1 in order, under ``chunk=k/``; the bytes of every
    file depend only on the rows, not on how Spark partitioned them.
    """
    chunk = (F.col("_id") / F.lit(int(rows_per_file))).cast("long")
    (df.select(chunk.alias("chunk"), F.col("_id"), line.alias("value"))
     .repartition("chunk").sortWithinPartitions("chunk", "_id")
     .select("chunk", "value")
     .write.mode(mode).partitionBy("chunk").text(path))
