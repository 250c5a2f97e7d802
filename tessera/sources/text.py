"""Text inputs: numbered lines, point tokens, mixed shape tokens and centroid files.

Readers accept either files on disk (``read_text_lines``) or any DataFrame of lines with
``file``, ``line_no`` and ``text``.  Tokens are runs without spaces or tabs; numbers use
decimal float syntax (optional sign, fraction, exponent, ``NaN``, ``Infinity``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# Decimal float syntax accepted in text inputs.
NUMBER_PATTERN = r"^[+-]?(NaN|Infinity|([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)$"
BLOCKS_BROADCAST_ROWS = 1_000_000


def read_text_lines(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Lines of text files with their file path and exact 1-based line number.

    Files are read in parallel splits (``spark.sql.files.maxPartitionBytes``).  A line
    belongs to the split it starts in, and rows of one split arrive in order, so
    ``monotonically_increasing_id`` orders lines inside a split; per-split line counts,
    scanned per file on the small split table, turn that into line numbers.
    """
    raw = spark.read.option("recursiveFileLookup", "true").text(path).select(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("_bs"),
        F.monotonically_increasing_id().alias("_mid"),
        F.col("value").alias("text"),
    )
    return number_lines(raw)


def number_lines(raw: DataFrame) -> DataFrame:
    """Line numbers from (``file``, ``_bs`` split start, ``_mid`` row id in the split)."""
    blocks = raw.groupBy("file", "_bs").agg(F.min("_mid").alias("_first"), F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy("file").orderBy("_bs").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.select("file", "_bs", "_first", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    # One row per input split: bounded by the split count, broadcast below a checked size.
    n_blocks = blocks.count()
    side = F.broadcast(blocks) if n_blocks <= BLOCKS_BROADCAST_ROWS else blocks
    return raw.join(side, ["file", "_bs"]).select(
        "file", (F.col("_off") + F.col("_mid") - F.col("_first") + 1).cast("long").alias("line_no"), "text"
    )


def _tokens(lines: DataFrame, keep: list[str]) -> DataFrame:
    return lines.select(*keep, F.explode(F.split(F.col("text"), r"[ \t]+")).alias("token")).where(F.col("token") != "")


def _is_number(field: Column) -> Column:
    return F.coalesce(field.rlike(NUMBER_PATTERN), F.lit(False))


def _fail_unless(df: DataFrame, ok: Column, message: Column) -> DataFrame:
    """Fail the query on the first row where ``ok`` is false, naming it in the error.

    Kept as a filter of its own, so the check stays in the plan and values elsewhere
    are plain casts (small generated code even when filters are pushed into them).
    """
    return df.where(F.coalesce(F.when(~ok, F.raise_error(message)).cast("boolean"), F.lit(True)))


def parse_points(lines: DataFrame) -> DataFrame:
    """``x``, ``y`` per point token; a token without exactly two numeric fields fails the read."""
    toks = _tokens(lines, []).withColumn("_f", F.split("token", ",", -1))
    x, y = F.get(F.col("_f"), 0), F.get(F.col("_f"), 1)
    ok = (F.size("_f") == 2) & _is_number(x) & _is_number(y)
    checked = _fail_unless(toks, ok, F.concat(F.lit("malformed point token: "), F.col("token")))
    return checked.select(x.try_cast("double").alias("x"), y.try_cast("double").alias("y"))


def parse_shapes(lines: DataFrame) -> DataFrame:
    """Mixed tokens by field count: two fields a point, five a rectangle, others dropped.

    Trailing empty fields are removed first (``50,50,`` is a point).  Columns: ``kind``
    (``point`` or ``rect``), ``rect_id`` (NULL for points), ``x``, ``y``, ``width`` and
    ``height`` (NULL for points).  Non-finite and negative values are kept as read; a
    non-number in a kept token fails the read.
    """
    toks = _tokens(lines, []).withColumn("_f", F.split(F.regexp_replace("token", ",+$", ""), ",", -1))
    n = F.size("_f")
    is_pt = n == 2

    def f(i: int) -> Column:
        return F.get(F.col("_f"), i)

    kept = toks.where(is_pt | (n == 5))
    nums = [f(0), f(1)]
    rect_nums = [f(1), f(2), f(3), f(4)]
    ok = F.when(is_pt, _is_number(nums[0]) & _is_number(nums[1])).otherwise(
        _is_number(rect_nums[0]) & _is_number(rect_nums[1]) & _is_number(rect_nums[2]) & _is_number(rect_nums[3])
    )
    checked = _fail_unless(kept, ok, F.concat(F.lit("not a number in shape token: "), F.col("token")))
    return checked.select(
        F.when(is_pt, F.lit("point")).otherwise(F.lit("rect")).alias("kind"),
        F.when(~is_pt, f(0)).alias("rect_id"),
        F.when(is_pt, f(0)).otherwise(f(1)).try_cast("double").alias("x"),
        F.when(is_pt, f(1)).otherwise(f(2)).try_cast("double").alias("y"),
        F.when(~is_pt, f(3)).try_cast("double").alias("width"),
        F.when(~is_pt, f(4)).try_cast("double").alias("height"),
    )


def parse_centroids(lines: DataFrame) -> DataFrame:
    """Centroids from ``x,y[,...]`` lines: ``cluster_id`` = 0-based line order, ``cx``, ``cy``.

    Further fields (an earlier iteration's moved flag) are ignored; a line with fewer
    than two numeric fields fails the load.  ``lines`` holds one numbered file.
    """
    f = F.split(F.trim(F.col("text")), ",", -1)
    ok = _is_number(F.get(f, 0)) & _is_number(F.get(f, 1))
    checked = _fail_unless(lines, ok, F.concat(F.lit("malformed centroid line: "), F.col("text")))
    return checked.select(
        (F.col("line_no") - 1).cast("int").alias("cluster_id"),
        F.get(f, 0).try_cast("double").alias("cx"),
        F.get(f, 1).try_cast("double").alias("cy"),
    )


def read_points(spark: SparkSession, path: str | list[str]) -> DataFrame:
    return parse_points(spark.read.text(path).withColumnRenamed("value", "text"))


def read_shapes(spark: SparkSession, path: str | list[str]) -> DataFrame:
    return parse_shapes(spark.read.text(path).withColumnRenamed("value", "text"))


def read_centroids(spark: SparkSession, path: str) -> DataFrame:
    """Load a centroid file (the seeds or an earlier iteration's output); an empty file is an error."""
    cents = parse_centroids(read_text_lines(spark, path))
    if cents.isEmpty():
        raise ValueError(f"no centroids in {path}")
    return cents
