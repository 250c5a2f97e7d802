"""Streams of arriving points against fixed rectangles or fixed centroids.

Points arrive as Parquet files in a source folder, in any order and batch sizes.  The
rectangle table is static and may have any size: each micro-batch of points is joined to it
with the grid join, which broadcasts or shuffles by size.  Every output is exactly-once across
restarts from the checkpoint (see ``tessera.streaming.batches``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType

from tessera.functions.geometry import usable_point
from tessera.operators import clustering as km
from tessera.operators.grid import grid_join, plan_grid
from tessera.operators.spatial import rect_boxes, usable_points
from tessera.streaming.batches import Snapshots, read_table, run_available, write_batch

FAR_POINTS = StructType([StructField("arrived_at", TimestampType()), StructField("n_points", LongType()),
                         StructField("n_far", LongType())])
POINT_COUNTS = StructType([StructField("rect_id", StringType()), StructField("n_points", LongType())])


def _points_stream(spark: SparkSession, source: str, schema: StructType | str,
                   max_files_per_trigger: int | None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(source)


def spatial_join_stream(spark: SparkSession, source: str, schema: StructType | str, rects: DataFrame,
                        output: str, checkpoint: str, cell_size: float | None = None,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Append every (rectangle, arriving point) pair with the point inside to ``output``.

    Returns the pairs written so far: ``rect_id``, ``point_id``, ``x``, ``y``.
    """
    boxes = rect_boxes(rects)
    grid = plan_grid(boxes, cell_size)
    points = _points_stream(spark, source, schema, max_files_per_trigger).select("point_id", "x", "y")
    columns = StructType([boxes.schema["rect_id"], *points.schema.fields])

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(grid_join(usable_points(batch), boxes, spec=grid).select(*columns.names), output, batch_id)

    run_available(points.writeStream.foreachBatch(handle), checkpoint)
    return read_table(spark, output, columns).drop("batch")


def points_per_rect_stream(spark: SparkSession, source: str, schema: StructType | str, rects: DataFrame,
                           table: str, checkpoint: str, cell_size: float | None = None,
                           max_files_per_trigger: int | None = None) -> DataFrame:
    """Running count of points per rectangle as points arrive.

    After each batch ``table`` holds the counts so far, one row per rectangle with at least one
    point: ``rect_id``, ``n_points``.  Returns it.
    """
    boxes = rect_boxes(rects.dropDuplicates(["rect_id"]))
    grid = plan_grid(boxes, cell_size)
    counts = Snapshots(spark, table, POINT_COUNTS)

    def handle(batch: DataFrame, batch_id: int) -> None:
        places = usable_points(batch).groupBy("x", "y").agg(F.count(F.lit(1)).alias("n_points"))
        arrived = grid_join(places, boxes, spec=grid).groupBy("rect_id").agg(F.sum("n_points").alias("n_points"))
        both = counts.read(before=batch_id).unionByName(arrived)
        counts.write(both.groupBy("rect_id").agg(F.sum("n_points").alias("n_points")), batch_id)

    points = _points_stream(spark, source, schema, max_files_per_trigger).select("x", "y")
    run_available(points.writeStream.foreachBatch(handle), checkpoint)
    return counts.read()


def assign_nearest_stream(spark: SparkSession, source: str, schema: StructType | str,
                          centroids: list[km.Centroid], output: str, checkpoint: str,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Label arriving points with the nearest fixed centroid and append them to ``output``.

    The centroids are literals in the projection, so each micro-batch is a map-only
    step.  Returns the labels written so far: ``point_id``, ``cluster_id``, ``distance``.
    """
    pts = _points_stream(spark, source, schema, max_files_per_trigger)
    labels = km.assign_nearest(pts, centroids).select("point_id", "cluster_id", "distance")
    run_available(labels.writeStream.format("parquet").outputMode("append").option("path", output), checkpoint)
    return spark.read.parquet(output)


def far_points_stream(spark: SparkSession, source: str, schema: StructType | str, model: str, table: str,
                      checkpoint: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Per arrival, the share of points farther from every trained centroid than any training point was.

    A growing share tells that the clusters are out of date.  ``model`` is what ``clustering.save_model`` wrote; it
    stays as it is.  ``source`` holds ``arrived_at``, ``x`` and ``y``; all rows with one ``arrived_at`` are one
    arrival, whatever files they stand in.  Returns the table so far, one row per arrival: ``arrived_at``,
    ``n_points``, ``n_far`` and ``share_far``, null without a usable point.
    """
    centroids, reach = km.load_model(spark, model)
    far = F.sqrt(km.nearest(centroids)["d2"]) > F.lit(reach)
    arrivals = Snapshots(spark, table, FAR_POINTS)

    def handle(batch: DataFrame, batch_id: int) -> None:
        counts = batch.groupBy("arrived_at").agg(
            F.count_if(usable_point()).alias("n_points"), F.count_if(usable_point() & far).alias("n_far")
        )
        every = arrivals.read(before=batch_id).unionByName(counts).groupBy("arrived_at")
        arrivals.write(every.agg(F.sum("n_points").alias("n_points"), F.sum("n_far").alias("n_far")), batch_id)

    points = _points_stream(spark, source, schema, max_files_per_trigger)
    run_available(points.writeStream.foreachBatch(handle), checkpoint)
    return arrivals.read().withColumn("share_far", F.try_divide("n_far", "n_points"))
