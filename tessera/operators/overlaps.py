"""Pairs of boxes that overlap or touch, and the zones they form."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.operators.components import connected_components
from tessera.operators.grid import FANOUT, box_level, default_cell_size, grid_join
from tessera.session import stored


def overlapping_boxes(boxes: DataFrame, name: str, cell: float | None = None) -> DataFrame:
    """Every pair of boxes with at least one position in common: ``a``, ``b`` (``a`` the lower ``name``) and ``shared_area``.

    ``boxes`` needs a unique ``name`` and finite ``xmin <= xmax`` and ``ymin <= ymax``; boxes without width or
    height take part. A box is listed in all grid cells it covers, on a level where these are few, and visits
    the levels of larger boxes. The two boxes of a pair may share several cells; the one that holds the lower left
    corner of their common part reports them, so no pair has to be removed again.
    """
    cell = cell or default_cell_size(boxes)
    placed = boxes.select(name, "xmin", "xmax", "ymin", "ymax", box_level(cell).alias("own"))
    levels = [r[0] for r in placed.select("own").distinct().collect()]
    size = cell * F.pow(F.lit(float(FANOUT)), F.col("level"))
    listed = (
        placed.withColumn("level", F.explode(F.array(*map(F.lit, levels)).cast("array<int>"))).where("level >= own")
        .withColumn("i", F.explode(F.sequence(F.floor(F.col("xmin") / size), F.floor(F.col("xmax") / size))))
        .withColumn("j", F.explode(F.sequence(F.floor(F.col("ymin") / size), F.floor(F.col("ymax") / size))))
    )
    a, b = listed.alias("a"), listed.where("level = own").select(*[F.col(c).alias(f"b_{c}") for c in listed.columns]).alias("b")
    left, right = F.greatest("xmin", "b_xmin"), F.least("xmax", "b_xmax")
    low, high = F.greatest("ymin", "b_ymin"), F.least("ymax", "b_ymax")
    pairs = a.join(b, [F.col("level") == F.col("b_level"), F.col("i") == F.col("b_i"), F.col("j") == F.col("b_j")]).where(
        ((F.col("own") < F.col("level")) | (F.col(name) < F.col(f"b_{name}"))) & (left <= right) & (low <= high)
        & (F.col("i") == F.floor(left / size)) & (F.col("j") == F.floor(low / size))
    )
    return pairs.select(F.least(name, f"b_{name}").alias("a"), F.greatest(name, f"b_{name}").alias("b"), ((right - left) * (high - low)).alias("shared_area"))


def box_zones(points: DataFrame, boxes: DataFrame, name: str) -> DataFrame:
    """Merge boxes that overlap or touch, directly or through others, into zones, and count the points in each.

    ``points`` needs finite ``x`` and ``y``, ``boxes`` what :func:`overlapping_boxes` needs. Returns ``zone``, the
    lowest ``name`` in it, ``n_rects``, ``n_points`` (a point in several boxes counts once, repeated rows each
    time) and the extent ``xmin``, ``xmax``, ``ymin``, ``ymax``. Boxes of equal extent are folded first, so a
    crowd of copies makes no pairs.
    """
    edges = ["xmin", "xmax", "ymin", "ymax"]
    folded = stored(boxes.groupBy(*edges).agg(F.min(name).alias(name), F.count(F.lit(1)).alias("copies")), "boxes")
    linked = connected_components(overlapping_boxes(folded.drop("copies"), name).select("a", "b")).withColumnsRenamed({"node": name, "component": "zone"})
    zoned = stored(folded.join(linked, name, "left").withColumn("zone", F.coalesce("zone", name)), "zones")
    places = points.groupBy("x", "y").agg(F.count(F.lit(1)).alias("n"))
    inside = grid_join(places, zoned.select("zone", *edges)).groupBy("x", "y").agg(F.first("zone").alias("zone"), F.first("n").alias("n"))
    counts = inside.groupBy("zone").agg(F.sum("n").alias("n_points"))
    extent = [f(c).alias(c) for f, c in zip((F.min, F.max, F.min, F.max), edges)]
    zones = zoned.groupBy("zone").agg(F.sum("copies").alias("n_rects"), *extent)
    return zones.join(counts, "zone", "left").select("zone", "n_rects", F.coalesce("n_points", F.lit(0)).alias("n_points"), *edges)
