"""Point-in-box join on a multi-level grid.

Spark has no range join: a bare ``x BETWEEN xmin AND xmax`` condition plans as a nested
loop or a cartesian product.  This module turns it into an equi-join (a partition-based
spatial join): space is cut into square cells, a point is keyed by the one cell holding
it, a box by every cell it covers, and the exact containment test runs only on rows
that share a cell.  Only the box side is replicated, so no pair is produced twice.

Boxes much larger than a cell would be copied into very many cells, so each box gets a
*level*: the cell size grows by ``fanout`` per level and a box sits on the lowest level
where it spans at most ``per_axis`` cells per axis.  Points are keyed once per level in
use (usually one or two).

Physical strategy, decided from the size of the box side (a count, never a guess):

* box cells of every level fit ``broadcast_rows`` -> one broadcast hash join, the point
  side is never shuffled, so no point skew can hurt;
* otherwise the small levels are broadcast and the large ones shuffled; before the
  shuffle, cells with more than ``hot_rows`` points, or ``HOT_PAIRS`` pairs of a point and
  a box, are salted: their points are spread over several sub-keys and their boxes copied
  to each, so one crowded cell (a default location, say) cannot end up in a single task.
  Equal points would get the same sub-key, so they are folded into one row first.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions.geometry import contains

FANOUT = 16
PER_AXIS = 16
BROADCAST_ROWS = 2_000_000
HOT_ROWS = 2_000_000
HOT_PAIRS = 2_000_000_000


@dataclass(frozen=True)
class GridSpec:
    """Base cell size and the levels a box side occupies, with their cell-row counts."""

    cell: float
    level_rows: dict[int, int]

    def cell_size(self, level: int) -> float:
        return self.cell * FANOUT ** level


def default_cell_size(boxes: DataFrame) -> float:
    """Median of the larger side of the boxes, so that a few huge ones don't matter; 1 when that is zero or there are no boxes."""
    row = boxes.agg(F.percentile_approx(F.greatest(F.col("xmax") - F.col("xmin"), F.col("ymax") - F.col("ymin")), 0.5).alias("m")).first()
    m = row["m"] if row else None
    if m is None or not math.isfinite(m) or m <= 0:
        return 1.0
    return float(m)


def box_level(cell: float) -> Column:
    extent = F.greatest(F.col("xmax") - F.col("xmin"), F.col("ymax") - F.col("ymin"))
    ratio = extent / F.lit(cell * PER_AXIS)
    return F.when(ratio <= 1, F.lit(0)).otherwise(F.ceil(F.log(float(FANOUT), ratio))).cast("int")


def box_cells(boxes: DataFrame, cell: float) -> DataFrame:
    """One row per (box, covered cell) with columns ``_lvl``, ``_gx``, ``_gy``."""
    size = F.lit(cell) * F.pow(F.lit(float(FANOUT)), F.col("_lvl"))
    return (
        boxes.withColumn("_lvl", box_level(cell))
        .withColumn("_gx", F.explode(F.sequence(F.floor(F.col("xmin") / size), F.floor(F.col("xmax") / size))))
        .withColumn("_gy", F.explode(F.sequence(F.floor(F.col("ymin") / size), F.floor(F.col("ymax") / size))))
    )


def plan_grid(boxes: DataFrame, cell: float | None = None) -> GridSpec:
    """Pick the cell size and count box cells per level (two small jobs on the box side)."""
    if cell is None:
        cell = default_cell_size(boxes)
    if not (cell > 0 and math.isfinite(cell)):
        raise ValueError(f"cell size must be a positive number, got {cell}")
    rows = box_cells(boxes.select("xmin", "xmax", "ymin", "ymax"), cell).groupBy("_lvl").count().collect()
    return GridSpec(cell, {int(r["_lvl"]): int(r["count"]) for r in rows})


def point_cells(points: DataFrame, spec: GridSpec, levels: list[int], x: str, y: str) -> DataFrame:
    keys = F.array(*[
        F.struct(
            F.lit(lv).alias("_lvl"),
            F.floor(F.col(x) / F.lit(spec.cell_size(lv))).alias("_gx"),
            F.floor(F.col(y) / F.lit(spec.cell_size(lv))).alias("_gy"),
        )
        for lv in levels
    ])
    if len(levels) == 1:
        lv = levels[0]
        return points.withColumns({
            "_lvl": F.lit(lv),
            "_gx": F.floor(F.col(x) / F.lit(spec.cell_size(lv))),
            "_gy": F.floor(F.col(y) / F.lit(spec.cell_size(lv))),
        })
    return points.withColumn("_k", F.explode(keys)).select("*", "_k.*").drop("_k")


def _salted(pc: DataFrame, bc: DataFrame, keys: list[str], hot_rows: int, broadcast_rows: int):
    """Spread crowded cells over several sub-keys; returns the two sides and the key list.

    With crowded cells, the points come folded, with the number of equal ones in ``_copies``.
    """
    held = pc.groupBy(*keys).agg(F.count(F.lit(1)).alias("_np")).join(bc.groupBy(*keys).agg(F.count(F.lit(1)).alias("_nb")), keys, "left")
    salts = F.greatest(F.ceil(F.col("_np") / F.lit(hot_rows)), F.ceil(F.col("_np") * F.coalesce("_nb", F.lit(0)) / F.lit(HOT_PAIRS)))
    hot = held.select(*keys, F.least(salts, F.col("_np")).cast("int").alias("_salts")).where("_salts > 1")
    n_hot = hot.count()
    if n_hot == 0:
        return pc, bc, keys
    if n_hot <= broadcast_rows:
        hot = F.broadcast(hot)
    columns = pc.columns
    pc = pc.groupBy(*columns).agg(F.count(F.lit(1)).alias("_copies")).join(hot, keys, "left").withColumn(
        "_salt", F.when(F.col("_salts").isNull(), F.lit(0)).otherwise(F.pmod(F.xxhash64(*columns), F.col("_salts")))
    ).drop("_salts")
    bc = bc.join(hot, keys, "left").withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), F.coalesce(F.col("_salts"), F.lit(1)) - 1))
    ).drop("_salts")
    return pc, bc, keys + ["_salt"]


def _split_levels(spec: GridSpec, broadcast_rows: int) -> tuple[list[int], list[int]]:
    small, big, total = [], [], 0
    for lv, n in sorted(spec.level_rows.items(), key=lambda kv: kv[1]):
        if total + n <= broadcast_rows:
            small.append(lv)
            total += n
        else:
            big.append(lv)
    return sorted(small), sorted(big)


def grid_join(
    points: DataFrame,
    boxes: DataFrame,
    *,
    how: str = "inner",
    x: str = "x",
    y: str = "y",
    extra_keys: list[str] | None = None,
    cell: float | None = None,
    spec: GridSpec | None = None,
    broadcast_rows: int = BROADCAST_ROWS,
    hot_rows: int = HOT_ROWS,
) -> DataFrame:
    """Join points to the boxes that contain them, edges included.

    ``points`` needs finite ``x``/``y``; ``boxes`` needs finite ``xmin <= xmax`` and
    ``ymin <= ymax``.  Column names of the two sides must not clash except for
    ``extra_keys``, which must also be equal for a match.  ``how`` is ``inner`` (one row
    per containing pair, duplicates kept) or ``left_anti`` (points inside no box).
    """
    if how not in ("inner", "left_anti"):
        raise ValueError("how must be 'inner' or 'left_anti'")
    extra_keys = list(extra_keys or [])
    if spec is None:
        spec = plan_grid(boxes, cell)
    if not spec.level_rows:
        if how == "inner":
            return _empty_inner(points, boxes)
        return points
    listed = box_cells(boxes, spec.cell)
    cond_cols = ["_lvl", "_gx", "_gy"] + extra_keys
    small, big = _split_levels(spec, broadcast_rows)

    def matched(pc: DataFrame, bc: DataFrame, keys: list[str], jtype: str, bcast: bool) -> DataFrame:
        # Aliased sides keep the condition unambiguous when both come from one input.
        p = pc.alias("_p")
        b = (F.broadcast(bc) if bcast else bc).alias("_b")

        def pcol(c: str):
            return F.col(f"_p.`{c}`")

        def bcol(c: str):
            return F.col(f"_b.`{c}`")

        cond = [pcol(k) == bcol(k) for k in keys]
        test = contains(pcol(x), pcol(y), bcol("xmin"), bcol("xmax"), bcol("ymin"), bcol("ymax"))
        j = p.join(b, cond + [test], jtype)
        if jtype == "inner":
            j = j.select(*[pcol(c).alias(c) for c in pc.columns], *[bcol(c).alias(c) for c in bc.columns if c not in keys])
        if "_copies" in pc.columns:
            j = j.withColumn("_copies", F.explode(F.sequence(F.lit(1), "_copies"))).drop("_copies")
        return j

    if how == "inner":
        parts = []
        if small:
            pc = point_cells(points, spec, small, x, y)
            bc = listed.where(F.col("_lvl").isin(small))
            parts.append(matched(pc, bc, cond_cols, "inner", True))
        for lv in big:
            pc = point_cells(points, spec, [lv], x, y)
            bc = listed.where(F.col("_lvl") == lv)
            pc, bc, keys = _salted(pc, bc, cond_cols, hot_rows, broadcast_rows)
            parts.append(matched(pc, bc, keys, "inner", False))
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out.drop("_lvl", "_gx", "_gy", "_salt")

    # left_anti: a point survives only if no level holds a containing box.
    out = points
    for lv in small + big:
        pc = point_cells(out, spec, [lv], x, y)
        bc = listed.where(F.col("_lvl") == lv).drop("_lvl")
        keys = ["_gx", "_gy"] + extra_keys
        if lv in small:
            out = matched(pc, bc, keys, "left_anti", True)
        else:
            pc, bc, keys = _salted(pc.drop("_lvl"), bc, keys, hot_rows, broadcast_rows)
            out = matched(pc, bc, keys, "left_anti", False)
        out = out.drop("_lvl", "_gx", "_gy", "_salt")
    return out


def _empty_inner(points: DataFrame, boxes: DataFrame) -> DataFrame:
    """The inner join of anything with no boxes: no rows, both sides' columns."""
    missing = [F.lit(None).cast(f.dataType).alias(f.name) for f in boxes.schema.fields if f.name not in points.columns]
    return points.where(F.lit(False)).select("*", *missing)
