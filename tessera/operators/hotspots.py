"""Dense areas among points, as regions of grid cells."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions.geometry import usable_point
from tessera.operators.components import connected_components
from tessera.session import stored

CELL = 100.0
#: A cell is dense if it holds at least the total divided by this, so there are no more dense cells than that.
SHARE = 5000


def point_hotspots(points: DataFrame, cell: float = CELL, share: int = SHARE) -> DataFrame:
    """Join neighbouring dense cells into regions of any shape.

    Square cells of side ``cell`` cut the plane; dense ones that share an edge or a corner, directly or through
    a chain of others, are one region. Returns a row per region: ``cell_i`` and ``cell_j`` of its first cell
    (lowest i, then lowest j), ``n_cells``, ``n_points`` and its extent ``xmin``, ``xmax``, ``ymin``, ``ymax``.

    The points are read once and counted before they are shuffled. What follows has ``share`` cells at most.
    """
    cells = (
        points.where(usable_point()).groupBy(F.struct(F.floor(F.col("x") / cell).alias("i"), F.floor(F.col("y") / cell).alias("j")).alias("node"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    cells = stored(cells, "point-cells")
    total = cells.agg(F.sum("n")).first()[0] or 0
    dense = cells.where(F.col("n") * share >= total)
    neighbours = F.array(*[F.struct((F.col("node.i") + di).alias("i"), (F.col("node.j") + dj).alias("j")) for di, dj in ((0, 1), (1, -1), (1, 0), (1, 1))])
    links = dense.select(F.col("node").alias("a"), F.explode(neighbours).alias("b")).join(dense.select(F.col("node").alias("b")), "b", "left_semi").select("a", "b")
    region = dense.join(connected_components(links), "node", "left").groupBy(F.coalesce("component", "node").alias("first")).agg(
        F.count(F.lit(1)).alias("n_cells"), F.sum("n").alias("n_points"),
        (F.min("node.i") * cell).alias("xmin"), ((F.max("node.i") + 1) * cell).alias("xmax"),
        (F.min("node.j") * cell).alias("ymin"), ((F.max("node.j") + 1) * cell).alias("ymax"),
    )
    return region.select(F.col("first.i").alias("cell_i"), F.col("first.j").alias("cell_j"), "n_cells", "n_points", "xmin", "xmax", "ymin", "ymax")
