"""Loading the input tables of a data folder (one Parquet file or folder per table)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(os.path.join(data_dir, f"{name}.parquet"))


def window_corners(spark: SparkSession, data_dir: str, window_id: int) -> tuple[float, float, float, float]:
    """The corners of one stored query window (a single row is read to the driver)."""
    rows = table(spark, data_dir, "query_windows").where(f"window_id = {int(window_id)}").collect()
    if not rows:
        raise ValueError(f"no query window with id {window_id}")
    r = rows[0]
    return (float(r["x1"]), float(r["y1"]), float(r["x2"]), float(r["y2"]))
