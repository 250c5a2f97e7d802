"""The nearest box of every point, however far away it is.

The plane is cut into cells, and the cells into a pyramid in which every cell has 4 x 4 children. From the top
down, each cell with points keeps the cells with boxes that may hold the nearest one of any of its points: a
cell whose closest edge is farther than the farthest corner of another one is out, with all that lies below.
Distances are compared in cells, so a point far from all boxes costs as many steps as one among them, and no
step compares it with all boxes. Only boxes of the cells that remain are measured.

These boxes are gathered once for each cell of points, in lists of bounded length, and a point is measured against
a whole list at once. So points move with one row for each list, not for each box near them.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.operators.grid import FANOUT, box_cells, default_cell_size
from tessera.session import stored

_BITS = 2
#: Boxes in one list, at most.
LIST_BOXES = 1000


def _cell_size(boxes: DataFrame) -> float:
    """About one box per cell where most of them lie, but no smaller than a usual box."""
    row = boxes.agg(F.percentile_approx("xmin", [0.05, 0.95]).alias("x"), F.percentile_approx("ymin", [0.05, 0.95]).alias("y"), F.count(F.lit(1)).alias("n")).first()
    spread = math.sqrt(max(row.x[1] - row.x[0], 0.0) * max(row.y[1] - row.y[0], 0.0) / row.n) if row.n else 0.0
    return max(spread if math.isfinite(spread) else 0.0, default_cell_size(boxes))


def _near_cells(points: DataFrame, boxes: DataFrame) -> DataFrame:
    """For each cell of points (``qi``, ``qj``), the cells of boxes (``ci``, ``cj``) that may hold the nearest box of one of them."""
    ends = [F.min(F.least("i", "j")), F.max(F.greatest("i", "j"))]
    low, high = points.select(F.col("qi").alias("i"), F.col("qj").alias("j")).union(boxes.select("ci", "cj")).agg(*ends).first()
    if low is None:
        return points.join(boxes, F.lit(False))
    depth = 0
    while low >> _BITS * depth < -1 or high >> _BITS * depth > 0:
        depth += 1

    def above(cells: DataFrame, a: str, b: str, k: int) -> DataFrame:
        return cells.select(F.shiftright(a, _BITS * k).alias(a), F.shiftright(b, _BITS * k).alias(b)).distinct()

    # The top has a cell for each quarter of the plane.
    top = F.array(*[F.struct(F.lit(r.ci).alias("ci"), F.lit(r.cj).alias("cj")) for r in above(boxes, "ci", "cj", depth).collect()])
    pairs = above(points, "qi", "qj", depth).select("qi", "qj", F.inline(top)) if depth or not boxes.isEmpty() else None
    for k in reversed(range(depth)):
        parents = pairs.select(*[F.col(c).alias(f"p{c}") for c in pairs.columns])
        q = above(points, "qi", "qj", k).withColumns({"pqi": F.shiftright("qi", _BITS), "pqj": F.shiftright("qj", _BITS)})
        c = above(boxes, "ci", "cj", k).withColumns({"pci": F.shiftright("ci", _BITS), "pcj": F.shiftright("cj", _BITS)})
        pairs = parents.join(q, ["pqi", "pqj"]).join(c, ["pci", "pcj"])
        across, along = (F.abs(F.col(a) - F.col(b)).cast("double") for a, b in (("qi", "ci"), ("qj", "cj")))
        least = _square(F.greatest(across - 1, F.lit(0.0))) + _square(F.greatest(along - 1, F.lit(0.0)))
        most = F.min(_square(across + 1) + _square(along + 1)).over(Window.partitionBy("qi", "qj"))
        # One cell more than needed leaves room for rounding.
        pairs = stored(pairs.select("qi", "qj", "ci", "cj", least.alias("least"), most.alias("most")).where("least <= most + 1").drop("least", "most"), "near-cells")
    return pairs


def _box_lists(near: DataFrame, boxes: DataFrame, name: str) -> DataFrame:
    """The boxes near each cell of points (``qi``, ``qj``), each once, in one or more lists ``boxes``."""
    edges = ["xmin", "xmax", "ymin", "ymax"]
    found = near.join(boxes, ["ci", "cj"]).select("qi", "qj", *edges, F.col(name).alias("name"))
    # A box may lie in many of the near cells. One shuffle serves all that follows.
    found = found.repartition("qi", "qj").distinct()
    place = F.row_number().over(Window.partitionBy("qi", "qj").orderBy(*edges))
    listed = found.withColumn("list", F.floor((place - 1) / LIST_BOXES))
    return listed.groupBy("qi", "qj", "list").agg(F.collect_list(F.struct(*edges, "name")).alias("boxes")).drop("list")


def _nearest_listed(name: str) -> Column:
    """The smallest squared distance from ``x``, ``y`` to a box of the list ``boxes``, with that box's name."""
    def measured(box: Column) -> Column:
        dx = F.greatest(box["xmin"] - F.col("x"), F.lit(0.0), F.col("x") - box["xmax"])
        dy = F.greatest(box["ymin"] - F.col("y"), F.lit(0.0), F.col("y") - box["ymax"])
        return F.struct((_square(dx) + _square(dy)).alias("square"), box["name"].alias(name))

    return F.array_min(F.transform("boxes", measured))


def _square(c: Column) -> Column:
    return c * c


def nearest_boxes(points: DataFrame, boxes: DataFrame, name: str, cell: float | None = None) -> DataFrame:
    """Add the column ``name`` of the nearest box, and ``distance`` to it, to every point.

    ``points`` needs finite ``x`` and ``y``; ``boxes`` finite ``xmin <= xmax`` and ``ymin <= ymax``. A point in
    or on a box has distance 0. Of equally near boxes the lowest ``name`` wins. Repeated points stay; without
    boxes both new columns are null. Coordinates may reach 2**50 cells from the origin.
    """
    boxes = stored(boxes.groupBy("xmin", "xmax", "ymin", "ymax").agg(F.min(name).alias(name)), "boxes")
    places = stored(points.select("x", "y").distinct(), "places")
    cell = cell or _cell_size(boxes)
    cells = stored(box_cells(boxes, cell), "box-cells")
    found = []
    # Boxes much larger than a cell lie on levels of larger cells; few levels are in use.
    for level in sorted(r[0] for r in cells.select("_lvl").distinct().collect()):
        size = F.lit(cell * FANOUT**level)
        own = cells.where(F.col("_lvl") == level).drop("_lvl").withColumnsRenamed({"_gx": "ci", "_gy": "cj"})
        at = places.withColumns({"qi": F.floor(F.col("x") / size), "qj": F.floor(F.col("y") / size)})
        near = _near_cells(stored(at.select("qi", "qj").distinct(), "cells"), stored(own.select("ci", "cj").distinct(), "cells"))
        found.append(at.join(_box_lists(near, own, name), ["qi", "qj"]).select("x", "y", _nearest_listed(name).alias("best")))
    if not found:
        return points.withColumns({name: F.lit(None).cast(boxes.schema[name].dataType), "distance": F.lit(None).cast("double")})
    every = found[0]
    for more in found[1:]:
        every = every.union(more)
    best = every.groupBy("x", "y").agg(F.min("best").alias("best"))
    return points.join(best, ["x", "y"], "left").select(*[points[c] for c in points.columns], F.col(f"best.{name}").alias(name), F.sqrt("best.square").alias("distance"))
