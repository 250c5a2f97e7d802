"""Multi-line JSON files split into one row per top-level object, in parallel.

Input is a table of lines, ``file``, ``line_no`` (1-based) and ``text`` (see
``tessera.sources.text.read_text_lines`` for files on disk).  A file may hold objects
wrapped in one array, separated by commas, simply concatenated, or one per line; an
object may span lines, nest, and hold braces, commas or any Unicode inside strings.
Only braces decide where an object begins and ends, so text that is not valid JSON is
split as well.  A closing brace outside any object is ignored.

How it works, all in Spark SQL expressions:

1. each line is summed up by two numbers: its brace balance, and the lowest balance
   reached within it.  A block of ``block_lines`` lines is summed up the same way, so
   only numbers are shuffled, none at all for lines whose braces match;
2. a scan over one such row per block tells how deep each block starts, and in which
   earlier block the object open at its start began;
3. the lines are hash-partitioned by (file, block) and cut behind every brace; running
   sums give each piece its depth, and pieces are joined to objects within the block;
4. the parts of an object that crosses blocks are joined after one more shuffle, which
   moves one row per object and block.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.json_text import OUTSIDE_BRACES_PATTERN

BLOCK_LINES = 8192


def _parallelism(df: DataFrame) -> int:
    """The session's shuffle partition count.

    The reader's shuffles are pinned to it: their bytes are few but the work per line is
    heavy, and adaptive execution, which merges partitions by size alone, would
    otherwise run small inputs in one or two tasks.
    """
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _fold(steps: Column) -> Column:
    """Balance ``d`` and lowest balance ``low`` (at most 0) of a sequence of such pairs."""
    return F.aggregate(
        steps, F.struct(F.lit(0).cast("long").alias("d"), F.lit(0).cast("long").alias("low")),
        lambda acc, s: F.struct((acc["d"] + s["d"]).alias("d"), F.least(acc["low"], acc["d"] + s["low"]).alias("low")),
    )


def _line_summary(text: Column) -> Column:
    """``_fold`` of a line's braces, or NULL when every brace has its partner in the line."""
    braces = F.regexp_replace(text, OUTSIDE_BRACES_PATTERN, "")
    for _ in range(3):  # matching pairs change neither number; this spares most lines the fold
        braces = F.replace(braces, F.lit("{}"), F.lit(""))
    steps = F.transform(F.split(braces, ""), lambda b: F.struct(
        F.when(b == "{", 1).when(b == "}", -1).otherwise(0).cast("long").alias("d"),
        F.when(b == "}", -1).otherwise(0).cast("long").alias("low"),
    ))
    return F.when(braces != "", _fold(steps))


def _block_starts(lines: DataFrame) -> DataFrame:
    """Per (file, block): ``_depth`` at its start, and ``_home``, the block in which the
    object open there began."""
    summary = _line_summary(F.col("text"))
    blocks = lines.select("file", "_block", "line_no", summary.alias("_s")).groupBy("file", "_block").agg(
        _fold(F.array_sort(F.collect_list(F.when(
            F.col("_s").isNotNull(), F.struct("line_no", F.col("_s.d").alias("d"), F.col("_s.low").alias("low"))
        )))).alias("_s")
    )
    earlier = Window.partitionBy("file").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    sums = blocks.withColumn("_sum", F.coalesce(F.sum("_s.d").over(earlier), F.lit(0)))
    # Every closing brace without a partner takes the sum to a new low, but leaves the depth at 0.
    low = F.coalesce(F.min(F.col("_sum") + F.col("_s.low")).over(earlier), F.lit(0))
    depths = sums.withColumn("_depth", F.col("_sum") - F.least(F.lit(0), low))
    outside = F.when(F.col("_depth") + F.col("_s.low") <= 0, F.col("_block"))
    return depths.select("file", "_block", "_depth", F.last(outside, ignorenulls=True).over(earlier).alias("_home"))


def _joined(order: list[str], part: str) -> Column:
    """Concatenate the ``part`` texts of grouped rows in ``order``."""
    return F.array_join(F.transform(F.array_sort(F.collect_list(F.struct(*order, part))), lambda p: p[part]), "")


def _object_parts(placed: DataFrame, key: list[str], keep: list[str]) -> DataFrame:
    """Cut lines behind every brace and join the pieces to objects, within each group of rows of equal ``key``.

    ``_depth`` tells how deep the group starts. Columns: ``key``, ``keep``, ``_object`` (its number in the
    group), ``_text``, ``_start`` (line and position; null if it began before the group) and ``_closed``.

    Written as SQL text, as streams plan this anew for every batch, and building it from column functions takes
    longer than a small batch itself.
    """
    group, kept = [f"`{c}`" for c in key], [f"`{c}`" for c in keep]
    order = f"PARTITION BY {', '.join(group)} ORDER BY line_no, pos"
    so_far = f"OVER ({order} ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"
    cut = F.regexp_extract_all(F.concat("text", F.lit("\n")), F.lit(f"{OUTSIDE_BRACES_PATTERN}[{{}}\n]|[{{}}\n]"), F.lit(0))
    pieces = placed.select(*key, "line_no", *keep, "_depth", F.posexplode(cut).alias("pos", "_text"))
    pieces = pieces.selectExpr("*", "CASE WHEN endswith(_text, '{') THEN 1 WHEN endswith(_text, '}') THEN -1 ELSE 0 END AS _step")
    pieces = pieces.selectExpr("*", f"_depth + sum(_step) {so_far} AS _sum")
    pieces = pieces.selectExpr("*", f"_sum - least(0, min(_sum) {so_far}) AS _after")
    pieces = pieces.selectExpr("*", "_step = 1 AND _after = 1 AS _opens", f"coalesce(lag(_after) OVER ({order}), _depth) AS _before")
    pieces = pieces.selectExpr("*", f"sum(int(_opens)) {so_far} AS _object")
    return pieces.where("_after > 0 or _before > 0").selectExpr(
        *group, *kept, "_object", "line_no", "pos", "if(_opens, '{', _text) AS _text",
        "if(_opens, struct(line_no, pos), NULL) AS _start", "_after = 0 AS _closed",
    ).groupBy(*key, *keep, "_object").agg(
        F.expr("array_join(transform(array_sort(collect_list(struct(line_no, pos, _text))), p -> p._text), '') AS _text"),
        F.expr("min(_start) AS _start"), F.expr("max(_closed) AS _closed"),
    )


def _objects(found: DataFrame, extra: list[str]) -> DataFrame:
    # A cut-off object runs to the end of the file, whose last line has no newline.
    text = r"if(complete, _text, regexp_replace(_text, r'\n\z', '')) AS value"
    return found.selectExpr("file", text, "_start.line_no", "_start.pos", "complete", *[f"`{c}`" for c in extra])


def json_objects(lines: DataFrame, block_lines: int = BLOCK_LINES, extra: list[str] | None = None) -> DataFrame:
    """Every top-level object, complete or not.

    Columns: ``file``, ``value`` (exact text from the opening to the matching closing
    brace, or to the end of the file for a cut-off object), ``line_no`` (line of the
    opening brace), ``pos`` (how many braces stand before it in its line), ``complete``
    (the object is closed), plus any ``extra`` per-file columns of ``lines`` (such as an
    arrival time).  A string without an end runs to the end of its line.
    """
    extra = list(extra or [])
    block = F.floor((F.col("line_no") - 1) / F.lit(block_lines)).cast("long")
    rows = lines.select("file", "line_no", F.coalesce("text", F.lit("")).alias("text"), block.alias("_block"), *extra)
    key = ["file", "_block"]
    placed = rows.repartition(_parallelism(lines), *key).join(_block_starts(rows), key)
    parts = _object_parts(placed, key, [*extra, "_home"])
    # Only a block's last object can be open at its end, so all parts of one share the number -1.
    crosses = F.col("_start").isNull() | ~F.col("_closed")
    parts = parts.select(
        "file", F.when(F.col("_start").isNull(), F.col("_home")).otherwise(F.col("_block")).alias("_home"),
        F.when(crosses, F.lit(-1)).otherwise(F.col("_object")).alias("_object"), "_block", *extra, "_text", "_start", "_closed",
    )
    whole = ["file", "_home", "_object"]
    objects = parts.repartition(_parallelism(lines), *whole).groupBy(*whole, *extra).agg(
        F.min("_start").alias("_start"), _joined(["_block"], "_text").alias("_text"), F.max("_closed").alias("complete"),
    )
    return _objects(objects, extra)


def short_file_objects(lines: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """As :func:`json_objects`, for files of no more than ``BLOCK_LINES`` lines each.

    Such a file is a single block, so nothing has to be found out about blocks before, and lines that are already
    partitioned by ``file`` aren't shuffled again.
    """
    extra = list(extra or [])
    rows = lines.selectExpr("file", "line_no", "coalesce(text, '') AS text", "0L AS _depth", *[f"`{c}`" for c in extra])
    parts = _object_parts(rows, ["file"], extra)
    return _objects(parts.withColumnRenamed("_closed", "complete"), extra)


def read_json_records(lines: DataFrame, block_lines: int = BLOCK_LINES, extra: list[str] | None = None,
                      keep_position: bool = False) -> DataFrame:
    """One row per complete top-level object: ``file``, ``value`` (plus ``extra`` columns).

    Brackets, separating commas, white space and an object the file ends inside give no
    row.  With ``keep_position`` the ``line_no`` and ``pos`` of the opening brace are kept,
    which orders records within a file.
    """
    objs = json_objects(lines, block_lines, extra).where("complete")
    cols = ["file", "value", *(extra or [])] + (["line_no", "pos"] if keep_position else [])
    return objs.select(*cols)
