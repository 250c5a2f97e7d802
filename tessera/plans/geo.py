"""Spatial jobs over a folder of tables (``geo_points``, ``geo_rects``, ``query_windows``).

Each function takes the session and the folder and returns a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.operators import hotspots, nearest, overlaps, quality, spatial
from tessera.plans.tables import table, window_corners
from tessera.session import stored

DEFAULT_WINDOW_ID = 1


def _points(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "geo_points").select("point_id", "x", "y")


def _rects(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "geo_rects")


def rect_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    return spatial.rect_bounds(_rects(spark, data_dir))


def points_in_window(spark: SparkSession, data_dir: str, window_id: int = DEFAULT_WINDOW_ID) -> DataFrame:
    w = window_corners(spark, data_dir, window_id)
    return spatial.points_in_window(_points(spark, data_dir), w).select("point_id", "x", "y")


def rects_overlapping_window(spark: SparkSession, data_dir: str, window_id: int = DEFAULT_WINDOW_ID) -> DataFrame:
    w = window_corners(spark, data_dir, window_id)
    return spatial.rects_overlapping_window(_rects(spark, data_dir), w).select("rect_id", "x", "y", "width", "height")


def spatial_join(spark: SparkSession, data_dir: str) -> DataFrame:
    return spatial.spatial_join(_points(spark, data_dir), _rects(spark, data_dir))


def spatial_join_window(spark: SparkSession, data_dir: str, window_id: int = DEFAULT_WINDOW_ID) -> DataFrame:
    w = window_corners(spark, data_dir, window_id)
    return spatial.spatial_join_window(_points(spark, data_dir), _rects(spark, data_dir), w)


def spatial_join_all_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    return spatial.spatial_join_all_windows(
        _points(spark, data_dir), _rects(spark, data_dir), table(spark, data_dir, "query_windows")
    )


def points_per_rect(spark: SparkSession, data_dir: str) -> DataFrame:
    return spatial.points_per_rect(_points(spark, data_dir), _rects(spark, data_dir))


def rects_per_point(spark: SparkSession, data_dir: str) -> DataFrame:
    return spatial.rects_per_point(_points(spark, data_dir), _rects(spark, data_dir))


def points_outside_rects(spark: SparkSession, data_dir: str) -> DataFrame:
    return spatial.points_outside_rects(_points(spark, data_dir), _rects(spark, data_dir))


def top_rects_by_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return spatial.top_rects_by_points(_points(spark, data_dir), _rects(spark, data_dir))


def window_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return spatial.window_summary(_points(spark, data_dir), _rects(spark, data_dir), table(spark, data_dir, "query_windows"))


def join_pair_count_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    return spatial.join_pair_count_estimate(_points(spark, data_dir), _rects(spark, data_dir))


def point_coordinate_deciles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return spatial.point_coordinate_deciles_approx(_points(spark, data_dir))


def reject_invalid_geometry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the unusable rows to a quarantine table in the scratch folder and read it."""
    return stored(quality.reject_invalid_geometry(
        {"geo_points": _points(spark, data_dir), "km_points": table(spark, data_dir, "km_points")},
        {"geo_rects": _rects(spark, data_dir)},
    ), "rejected-geometry")


def point_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    return hotspots.point_hotspots(table(spark, data_dir, "km_points"))


def nearest_rect_per_point(spark: SparkSession, data_dir: str) -> DataFrame:
    return nearest.nearest_boxes(spatial.usable_points(_points(spark, data_dir)), spatial.rect_boxes(_rects(spark, data_dir)), "rect_id")


def _single_boxes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The usable rectangles' edges, one row per rectangle."""
    return spatial.rect_boxes(_rects(spark, data_dir)).dropDuplicates(["rect_id"])


def rect_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    return overlaps.overlapping_boxes(_single_boxes(spark, data_dir), "rect_id").withColumnsRenamed({"a": "rect_a", "b": "rect_b"})


def rect_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    zones = overlaps.box_zones(spatial.usable_points(_points(spark, data_dir)), _single_boxes(spark, data_dir), "rect_id")
    return zones.withColumnRenamed("zone", "zone_id")
