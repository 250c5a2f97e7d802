"""Column expressions for points, rectangles and query windows.

A rectangle is stored as its top-left corner (x, y) and its size; y grows upward, so it
covers ``x .. x + width`` by ``y - height .. y``, edges included.  A query window is
given by any two opposite corners.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

INF = float("inf")


def finite(*cols: str | Column) -> Column:
    """True when every column is non-null and finite.

    ``abs(v) < inf`` is false for NaN (NaN sorts above every number in Spark), for both
    infinities and, through NULL, for missing values.
    """
    cond = None
    for c in cols:
        c = F.col(c) if isinstance(c, str) else c
        term = F.coalesce(F.abs(c) < F.lit(INF), F.lit(False))
        cond = term if cond is None else cond & term
    return cond


def usable_point(x: str = "x", y: str = "y") -> Column:
    """A point the spatial and clustering jobs can use: both coordinates finite."""
    return finite(x, y)


def usable_rect(x: str = "x", y: str = "y", width: str = "width", height: str = "height") -> Column:
    """A rectangle the join can use: all four values finite and no negative extent."""
    return finite(x, y, width, height) & (F.col(width) >= 0) & (F.col(height) >= 0)


def bounds_columns(x: str = "x", y: str = "y", width: str = "width", height: str = "height") -> dict[str, Column]:
    """Edges of a rectangle from its top-left corner and size, in double arithmetic."""
    return {
        "xmin": F.col(x),
        "xmax": F.col(x) + F.col(width),
        "ymin": F.col(y) - F.col(height),
        "ymax": F.col(y),
    }


@dataclass(frozen=True)
class Window2D:
    """A closed query box, normalised so that ``x1 <= x2`` and ``y1 <= y2``."""

    x1: float
    y1: float
    x2: float
    y2: float

    @classmethod
    def from_corners(cls, x1: float, y1: float, x2: float, y2: float) -> "Window2D":
        return cls(min(x1, x2), min(y1, y2), max(x1, x2), max(y1, y2))

    @classmethod
    def parse(cls, text: str) -> "Window2D":
        """Parse the ``x1,y1,x2,y2`` form used on command lines."""
        parts = [p.strip() for p in text.split(",")]
        if len(parts) != 4:
            raise ValueError(f"a window needs four numbers x1,y1,x2,y2, got {text!r}")
        return cls.from_corners(*(float(p) for p in parts))

    def contains_point(self, x: str | Column = "x", y: str | Column = "y") -> Column:
        """Points inside the window, edges included."""
        x = F.col(x) if isinstance(x, str) else x
        y = F.col(y) if isinstance(y, str) else y
        return x.between(F.lit(self.x1), F.lit(self.x2)) & y.between(F.lit(self.y1), F.lit(self.y2))

    def touches_box(self, xmin: Column, xmax: Column, ymin: Column, ymax: Column) -> Column:
        """Boxes that overlap or touch the window."""
        return (xmin <= F.lit(self.x2)) & (xmax >= F.lit(self.x1)) & (ymin <= F.lit(self.y2)) & (ymax >= F.lit(self.y1))


def window_bounds(x1: str = "x1", y1: str = "y1", x2: str = "x2", y2: str = "y2") -> dict[str, Column]:
    """Normalised bounds of a table of windows, as box columns."""
    return {
        "xmin": F.least(F.col(x1), F.col(x2)),
        "xmax": F.greatest(F.col(x1), F.col(x2)),
        "ymin": F.least(F.col(y1), F.col(y2)),
        "ymax": F.greatest(F.col(y1), F.col(y2)),
    }


def contains(px: Column, py: Column, xmin: Column, xmax: Column, ymin: Column, ymax: Column) -> Column:
    """The closed containment test of a point in a box."""
    return (px >= xmin) & (px <= xmax) & (py >= ymin) & (py <= ymax)
