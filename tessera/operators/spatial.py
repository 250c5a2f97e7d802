"""Spatial operators: rectangle edges, window filters, the point-in-rectangle join and
the counts built on it.

Every operator takes and returns DataFrames.  Points have ``point_id``, ``x``, ``y``;
rectangles ``rect_id``, ``x``, ``y``, ``width``, ``height`` with (x, y) the top-left
corner.  Rows with a NULL or non-finite value, and rectangles with a negative width or
height, are not usable: the joins ignore them (``reject_invalid_geometry`` lists them).
Bags stay bags: repeated rows multiply in joins and count each time.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.geometry import Window2D, bounds_columns, usable_point, usable_rect, window_bounds
from tessera.operators.grid import BROADCAST_ROWS, box_cells, grid_join, plan_grid, point_cells
from tessera.session import stored

WindowLike = Window2D | Sequence[float]


def as_window(window: WindowLike) -> Window2D:
    if isinstance(window, Window2D):
        return window
    return Window2D.from_corners(*[float(v) for v in window])


def rect_bounds(rects: DataFrame) -> DataFrame:
    """Add ``xmin = x``, ``xmax = x + width``, ``ymin = y - height``, ``ymax = y``.

    No row is dropped or repaired: NULL, NaN and negative sizes flow into the bounds.
    """
    return rects.withColumns(bounds_columns())


def usable_points(points: DataFrame) -> DataFrame:
    return points.where(usable_point())


def usable_rects(rects: DataFrame) -> DataFrame:
    return rects.where(usable_rect())


def points_in_window(points: DataFrame, window: WindowLike) -> DataFrame:
    """Usable points inside the window, edges included; corner order does not matter.

    The test is on plain columns, so it reaches the Parquet scan as pushed filters.
    """
    w = as_window(window)
    return points.where(w.contains_point() & usable_point())


def rects_overlapping_window(rects: DataFrame, window: WindowLike) -> DataFrame:
    """Usable rectangles that overlap or touch the window, returned whole."""
    w = as_window(window)
    b = bounds_columns()
    return rects.where(
        (F.col("x") <= F.lit(w.x2)) & (F.col("y") >= F.lit(w.y1))
        & w.touches_box(b["xmin"], b["xmax"], b["ymin"], b["ymax"])
        & usable_rect()
    )


def rect_boxes(rects: DataFrame) -> DataFrame:
    """Usable rectangles as ``rect_id`` plus box columns (the join's box side)."""
    return usable_rects(rects).select("rect_id", *[c.alias(n) for n, c in bounds_columns().items()])


def spatial_join(points: DataFrame, rects: DataFrame, cell_size: float | None = None,
                 broadcast_rows: int = BROADCAST_ROWS) -> DataFrame:
    """Every (rectangle, point) pair with the point inside the rectangle, edges included.

    Columns: ``rect_id`` and the point's columns (``point_id``, ``x``, ``y`` for a point
    table).  A point row present p times and a rectangle row present r times give p * r
    rows.  Equal to the plain range predicate over all pairs for any ``cell_size``.
    """
    pts = usable_points(points)
    pairs = grid_join(pts, rect_boxes(rects), cell=cell_size, broadcast_rows=broadcast_rows)
    return pairs.select("rect_id", *pts.columns)


def spatial_join_window(points: DataFrame, rects: DataFrame, window: WindowLike,
                        cell_size: float | None = None) -> DataFrame:
    """``spatial_join`` restricted to pairs whose point lies in the window.

    Both sides are cut down before the join: points to the window, rectangles to those
    touching it (a rectangle holding a point in the window must touch the window).
    """
    w = as_window(window)
    rects_w = rects_overlapping_window(rects, w).select("rect_id", "x", "y", "width", "height")
    return spatial_join(points_in_window(points, w), rects_w, cell_size)


def _window_boxes(windows: DataFrame) -> DataFrame:
    return windows.select(F.col("window_id").cast("int").alias("window_id"),
                          *[c.alias(n) for n, c in window_bounds().items()])


def spatial_join_all_windows(points: DataFrame, rects: DataFrame, windows: DataFrame,
                             cell_size: float | None = None) -> DataFrame:
    """The windowed join for every window at once: ``window_id``, ``rect_id``, ``point_id``, ``x``, ``y``.

    Points are matched to the windows first, which is itself a point-in-box join (windows are
    boxes), so those outside all windows never meet a rectangle.  A pair inside several windows
    appears once per window.
    """
    inside = grid_join(usable_points(points), _window_boxes(windows)).select("window_id", *points.columns)
    return grid_join(inside, rect_boxes(rects), cell=cell_size).select("window_id", "rect_id", "point_id", "x", "y")


def points_per_rect(points: DataFrame, rects: DataFrame, cell_size: float | None = None) -> DataFrame:
    """Points inside each usable rectangle, 0 when none: ``rect_id``, ``n_points``.

    Rows sharing a rect_id are copies, so each id is counted once as a rectangle; point
    copies count each time.  The count is aggregated map-side before its shuffle.
    """
    rects_u = usable_rects(rects).dropDuplicates(["rect_id"])
    counts = spatial_join(points, rects_u, cell_size).groupBy("rect_id").agg(F.count(F.lit(1)).alias("n_points"))
    return (
        rects_u.select("rect_id")
        .join(counts, "rect_id", "left")
        .select("rect_id", F.coalesce("n_points", F.lit(0)).cast("long").alias("n_points"))
    )


def rects_per_point(points: DataFrame, rects: DataFrame, cell_size: float | None = None) -> DataFrame:
    """Distinct rectangles covering each distinct usable point: ``point_id``, ``x``, ``y``, ``n_rects``."""
    pts = usable_points(points).select("point_id", "x", "y").dropDuplicates(["point_id"])
    rects_u = usable_rects(rects).dropDuplicates(["rect_id"])
    counts = spatial_join(pts, rects_u, cell_size).groupBy("point_id").agg(F.count(F.lit(1)).alias("n_rects"))
    return (
        pts.join(counts, "point_id", "left")
        .select("point_id", "x", "y", F.coalesce("n_rects", F.lit(0)).cast("long").alias("n_rects"))
    )


def points_outside_rects(points: DataFrame, rects: DataFrame, cell_size: float | None = None) -> DataFrame:
    """Usable point rows inside no usable rectangle (repeats kept): ``point_id``, ``x``, ``y``."""
    pts = usable_points(points)
    return grid_join(pts, rect_boxes(rects), how="left_anti", cell=cell_size).select(*pts.columns)


def top_rects_by_points(points: DataFrame, rects: DataFrame, k: int = 20, cell_size: float | None = None) -> DataFrame:
    """The ``k`` rectangles holding the most points: ``rank``, ``rect_id``, ``n_points``.

    Ties are broken by rect_id (byte order).  The top-k is taken per partition first
    (``TakeOrderedAndProject``), so only k rows per task reach the final merge.
    """
    top = points_per_rect(points, rects, cell_size).orderBy(F.col("n_points").desc(), F.col("rect_id").asc()).limit(k)
    ranked = top.withColumn(
        "rank", F.row_number().over(Window.orderBy(F.col("n_points").desc(), F.col("rect_id").asc())).cast("int")
    )
    return ranked.select("rank", "rect_id", "n_points")


def rects_touching_windows(rects: DataFrame, windows: DataFrame) -> DataFrame:
    """(window, rectangle) pairs that overlap or touch: ``window_id`` plus the rectangle's columns.

    Overlap of two boxes is reduced to a point-in-box join: a rectangle of width w and
    height h touches window W exactly when its corner (xmin, ymin) lies in W grown by w
    to the left and h downward, and then passes the exact test.  Rectangles are grouped
    into size classes (powers of two of their larger side) and windows grown by each
    class's largest size, so every pair is found once, through the rectangle's corner.
    """
    b = bounds_columns()
    rect_rows = usable_rects(rects).withColumns({**b, "_cls": _size_class(b)})
    # Size classes are powers of two of the extent, so there are a few dozen at most.
    classes = rect_rows.groupBy("_cls").agg(
        F.max(F.col("xmax") - F.col("xmin")).alias("mw"), F.max(F.col("ymax") - F.col("ymin")).alias("mh")
    ).collect()
    if not classes:
        return rects.limit(0).select(F.lit(None).cast("int").alias("window_id"), *rects.columns)
    per_class = F.array(*[
        F.struct(F.lit(int(r["_cls"])).alias("_cls"), F.lit(float(r["mw"])).alias("mw"), F.lit(float(r["mh"])).alias("mh"))
        for r in classes
    ])
    # Room for rounding: a touching box may seem to lie just outside. The exact test follows.
    margin = 1e-9 * (1 + F.abs("wxmin") + F.abs("wymin") + F.abs("wymax") + F.col("_c.mw") + F.col("_c.mh"))
    grown = (
        _window_boxes(windows)
        .withColumnsRenamed({"xmin": "wxmin", "xmax": "wxmax", "ymin": "wymin", "ymax": "wymax"})
        .withColumn("_c", F.explode(per_class))
        .select(
            "window_id", F.col("_c._cls").alias("_cls"), "wxmin", "wxmax", "wymin", "wymax",
            (F.col("wxmin") - F.col("_c.mw") - margin).alias("xmin"), F.col("wxmax").alias("xmax"),
            (F.col("wymin") - F.col("_c.mh") - margin).alias("ymin"), F.col("wymax").alias("ymax"),
        )
    )
    corners = rect_rows.withColumnsRenamed({"xmin": "_cx", "ymin": "_cy", "xmax": "_rx2", "ymax": "_ry2"})
    hits = grid_join(corners, grown, x="_cx", y="_cy", extra_keys=["_cls"])
    touching = (
        (F.col("_cx") <= F.col("wxmax")) & (F.col("_rx2") >= F.col("wxmin"))
        & (F.col("_cy") <= F.col("wymax")) & (F.col("_ry2") >= F.col("wymin"))
    )
    return hits.where(touching).select("window_id", *rects.columns)


def _size_class(b: dict) -> F.Column:
    extent = F.greatest(b["xmax"] - b["xmin"], b["ymax"] - b["ymin"])
    return F.when(extent <= 1, F.lit(0)).otherwise(F.ceil(F.log2(extent))).cast("int")


def window_summary(points: DataFrame, rects: DataFrame, windows: DataFrame, cell_size: float | None = None) -> DataFrame:
    """Per window: points inside, rectangles touching, joined pairs (zeros, never missing).

    Columns: ``window_id``, ``n_points``, ``n_rects``, ``n_pairs``.  Equal points are folded into one
    row with a count, and only those inside some window are joined to the rectangles.
    """
    wb = _window_boxes(windows)
    places = usable_points(points).groupBy("x", "y").agg(F.count(F.lit(1)).alias("_n"))
    inside = grid_join(places, wb).select("window_id", "x", "y", "_n")
    n_points = inside.groupBy("window_id").agg(F.sum("_n").alias("n_points"))
    n_rects = rects_touching_windows(rects, windows).groupBy("window_id").agg(F.count(F.lit(1)).alias("n_rects"))
    n_pairs = grid_join(inside, rect_boxes(rects), cell=cell_size).groupBy("window_id").agg(F.sum("_n").alias("n_pairs"))
    out = wb.select("window_id")
    for part in (n_points, n_rects, n_pairs):
        out = out.join(part, "window_id", "left")
    return out.select(
        "window_id",
        *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("n_points", "n_rects", "n_pairs")],
    )


def join_pair_count_estimate(points: DataFrame, rects: DataFrame, cell_size: float | None = None,
                             draws: int = 1_000_000, seed: int = 1) -> DataFrame:
    """About how many pairs ``spatial_join`` would return, without producing them: ``pairs_est``.

    Each location's chance to be drawn follows the most pairs it can have: its points times the
    rectangles in its grid cells.  So crowded places are always counted, sparse ones by sample, and about ``draws``
    locations are joined in all.  With C such possible pairs for each real one, the standard deviation is at
    most ``sqrt(C / draws)`` of the result: 0.3 % for C = 10.  With at most ``draws`` possible pairs, the result is exact.
    """
    places = usable_points(points).groupBy("x", "y").agg(F.count(F.lit(1)).alias("_wp"))
    boxes = rect_boxes(rects).groupBy("xmin", "xmax", "ymin", "ymax").agg(F.count(F.lit(1)).alias("_wr"))
    spec = plan_grid(boxes, cell_size)
    cells = box_cells(boxes, spec.cell).groupBy("_lvl", "_gx", "_gy").agg(F.sum("_wr").alias("_near"))
    levels = sorted(spec.level_rows) or [0]
    possible = point_cells(places, spec, levels, "x", "y").join(cells, ["_lvl", "_gx", "_gy"])
    possible = stored(possible.groupBy("x", "y", "_wp").agg((F.col("_wp") * F.sum("_near")).alias("_most")), "possible-pairs")
    step = max(1.0, (possible.agg(F.sum(F.col("_most").cast("double"))).first()[0] or 0.0) / draws)
    chance = F.least(F.lit(1.0), F.col("_most") / F.lit(step))
    luck = F.pmod(F.xxhash64("x", "y", F.lit(seed)), F.lit(1 << 40)) / F.lit(float(1 << 40))
    drawn = possible.where(luck < chance).select("x", "y", (F.col("_wp") / chance).alias("_wp"))
    return grid_join(drawn, boxes, spec=spec).agg(F.coalesce(F.sum(F.col("_wp") * F.col("_wr")), F.lit(0.0)).alias("pairs_est"))


def point_coordinate_deciles_approx(points: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate deciles of x and y over usable points: ``axis``, ``q``, ``value``.

    ``percentile_approx`` keeps a mergeable sketch per task; with the default accuracy
    the rank error is at most 1/10,000 of the rows, and each value is one that occurs.
    """
    qs = [round(0.1 * i, 1) for i in range(1, 10)]
    row = usable_points(points).agg(
        F.percentile_approx("x", qs, accuracy).alias("x"), F.percentile_approx("y", qs, accuracy).alias("y")
    )
    q_arr = F.array(*[F.lit(q) for q in qs])
    return row.select(
        F.explode(F.array(
            *[F.struct(F.lit(axis).alias("axis"), F.arrays_zip(q_arr.alias("q"), F.col(axis).alias("value")).alias("z"))
              for axis in ("x", "y")]
        )).alias("a")
    ).select(F.col("a.axis").alias("axis"), F.explode("a.z").alias("z")).select(
        "axis", F.col("z.q").cast("double").alias("q"), F.col("z.value").cast("double").alias("value")
    )
