"""Readers, writers and generators over a folder of tables.

``text_lines`` holds the lines of text input files (``file``, ``line_no``, ``text``):
``shapes/...`` files mix points and rectangles, ``kmeans/p...`` files hold points and
``kmeans/seeds.txt`` the seeds.  Writers put their output in a fresh folder under the
session's checkpoint folder and return what they wrote, read back.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import clustering as km
from tessera.operators import records, spatial
from tessera.plans.tables import table
from tessera.session import scratch_path
from tessera.sinks import text as sinks
from tessera.sources import generate as gen
from tessera.sources.json_records import read_json_records as split_records
from tessera.sources.text import parse_centroids, parse_points, parse_shapes

SEEDS_FILE = "kmeans/seeds.txt"
GENERATOR_SEED = 42


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "text_lines")


def read_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_points(_lines(spark, data_dir).where(F.col("file").startswith("kmeans/p")))


def read_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_shapes(_lines(spark, data_dir).where(F.col("file").startswith("shapes/")))


def read_centroids(spark: SparkSession, data_dir: str, file: str = SEEDS_FILE) -> DataFrame:
    lines = _lines(spark, data_dir).where(F.col("file") == file)
    if lines.isEmpty():
        raise ValueError(f"no lines in {file}")
    return parse_centroids(lines)


def write_pairs(spark: SparkSession, data_dir: str, mode: str = "error") -> DataFrame:
    out = scratch_path(spark, "pairs")
    pairs = spatial.spatial_join(table(spark, data_dir, "geo_points"), table(spark, data_dir, "geo_rects"))
    sinks.write_pairs(pairs, out, mode)
    return spark.read.text(out).select(F.col("value").alias("line"))


def write_counts(spark: SparkSession, data_dir: str, mode: str = "error") -> DataFrame:
    out = scratch_path(spark, "counts")
    counts = records.count_by_field(split_records(table(spark, data_dir, "json_lines")))
    sinks.write_counts(counts, out, mode)
    return sinks.read_back_in_order(spark, out)


def write_centroid_history(spark: SparkSession, data_dir: str, mode: str = "error") -> DataFrame:
    out = scratch_path(spark, "centroids")
    history = km.kmeans(table(spark, data_dir, "km_points"), table(spark, data_dir, "km_seeds"))
    iters = sinks.write_centroid_history(history, out, mode)
    return sinks.read_centroid_history(spark, out, iters)


def _count(spark: SparkSession, data_dir: str, name: str) -> int:
    return table(spark, data_dir, name).count()


def generate_points(spark: SparkSession, data_dir: str, n: int | None = None, seed: int = GENERATOR_SEED) -> DataFrame:
    n = _count(spark, data_dir, "geo_points") if n is None else n
    return gen.generate_points(spark, n, seed)


def generate_rectangles(spark: SparkSession, data_dir: str, n: int | None = None, seed: int = GENERATOR_SEED) -> DataFrame:
    n = _count(spark, data_dir, "geo_rects") if n is None else n
    return gen.generate_rectangles(spark, n, seed).drop("_id")


def generate_join_inputs(spark: SparkSession, data_dir: str, n: int | None = None, m: int | None = None,
                         seed: int = GENERATOR_SEED, out: str | None = None) -> DataFrame:
    """Write the join's text input (``points/`` and ``rects/`` under ``out``) and return the rows."""
    n = _count(spark, data_dir, "geo_points") if n is None else n
    m = _count(spark, data_dir, "geo_rects") if m is None else m
    return gen_join_files(spark, n, m, seed, out or scratch_path(spark, "join-input"))


def gen_join_files(spark: SparkSession, n: int, m: int, seed: int, out: str, mode: str = "error") -> DataFrame:
    pts = gen.generate_points(spark, n, seed).withColumn("_id", F.col("point_id"))
    rects = gen.generate_rectangles(spark, m, seed)
    gen.write_lines_by_id(pts, F.concat_ws(",", sinks.num("x"), sinks.num("y")), os.path.join(out, "points"), mode)
    gen.write_lines_by_id(
        rects, F.concat_ws(",", "rect_id", sinks.num("x"), sinks.num("y"), sinks.num("width"), sinks.num("height")),
        os.path.join(out, "rects"), mode,
    )
    point_rows = pts.select(F.lit("point").alias("kind"), F.col("point_id").alias("id"),
                            F.lit(None).cast("string").alias("rect_id"), "x", "y",
                            F.lit(None).cast("double").alias("width"), F.lit(None).cast("double").alias("height"))
    rect_rows = rects.select(F.lit("rect").alias("kind"), F.col("_id").alias("id"), "rect_id", "x", "y", "width", "height")
    return point_rows.unionByName(rect_rows)


def generate_kmeans_inputs(spark: SparkSession, data_dir: str, n: int | None = None, k: int | None = None,
                           seed: int = GENERATOR_SEED, out: str | None = None) -> DataFrame:
    """Write ``points/`` and a one-file ``seeds/`` folder under ``out`` and return the rows."""
    n = _count(spark, data_dir, "km_points") if n is None else n
    k = _count(spark, data_dir, "km_seeds") if k is None else k
    return gen_kmeans_files(spark, n, k, seed, out or scratch_path(spark, "kmeans-input"))


def gen_kmeans_files(spark: SparkSession, n: int, k: int, seed: int, out: str, mode: str = "error") -> DataFrame:
    pts = gen.generate_points(spark, n, seed, kind="point").withColumn("_id", F.col("point_id"))
    seeds = gen.generate_points(spark, k, seed, kind="seed")
    gen.write_lines_by_id(pts, F.concat_ws(",", sinks.num("x"), sinks.num("y")), os.path.join(out, "points"), mode)
    # k seed lines (a parameter-sized table) go to a single file, in id order.
    (seeds.orderBy("point_id").coalesce(1).select(F.concat_ws(",", sinks.num("x"), sinks.num("y")).alias("value"))
     .write.mode(mode).text(os.path.join(out, "seeds")))
    return pts.select(F.lit("point").alias("kind"), F.col("point_id").alias("id"), "x", "y").unionByName(
        seeds.select(F.lit("seed").alias("kind"), F.col("point_id").alias("id"), "x", "y"))
