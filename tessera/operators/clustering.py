"""K-means from given seeds (Lloyd's algorithm) with per-iteration history.

Points have ``x``, ``y`` (other columns pass through); centroids ``cluster_id``, ``cx``,
``cy``.  A point row is usable when both coordinates are finite; repeats count each
time.  Assignment goes to the nearest centroid by Euclidean distance, ties to the
lowest cluster_id, so equal centroids never split points.  A centroid that gets no
points disappears.  A centroid has *moved* unless both axes changed by less than the
tolerance (strict, per axis).

Centroids are few (k rows).  Each pass is a projection that compares every point with
the k centroids held as literals, and one aggregation with k groups combined map-side;
only the k new centroids come back to the driver.  Lineage never grows: each pass is
planned afresh from the source and the collected centroids.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, IntegerType, LongType, StructField, StructType

from tessera.functions.geometry import usable_point

MAX_ITER = 5
TOL = 0.001
UNROLL_LIMIT = 32
#: Points that one task may hold before they are dealt out to idle cores.
POINTS_PER_TASK = 500_000

HISTORY_SCHEMA = StructType([
    StructField("iteration", IntegerType(), False),
    StructField("cluster_id", IntegerType(), False),
    StructField("cx", DoubleType(), False),
    StructField("cy", DoubleType(), False),
    StructField("n", LongType(), False),
    StructField("moved", BooleanType(), False),
])


@dataclass(frozen=True)
class Centroid:
    cluster_id: int
    cx: float
    cy: float


def collect_centroids(centroids: DataFrame) -> list[Centroid]:
    """Bring a centroid table (k rows) to the driver, in cluster_id order."""
    rows = centroids.select("cluster_id", "cx", "cy").orderBy("cluster_id").collect()
    return [Centroid(int(r["cluster_id"]), float(r["cx"]), float(r["cy"])) for r in rows]


def _candidates(cents: list[Centroid]) -> list[Centroid]:
    """Centroids that can be chosen: a non-finite coordinate never wins."""
    return [c for c in cents if math.isfinite(c.cx) and math.isfinite(c.cy)]


def nearest(cents: list[Centroid], x: str = "x", y: str = "y") -> Column:
    """Struct (d2, cluster_id) of the nearest centroid; ties go to the lowest id.

    For up to ``UNROLL_LIMIT`` centroids the comparison is unrolled into ``least`` over
    structs (compiled into the stage); for more, one literal array is folded with
    ``aggregate``.  Both compare squared distance first, then cluster_id.
    """
    cands = _candidates(cents)
    if not cands:
        return F.lit(None).cast("struct<d2:double,cluster_id:int>")
    px, py = F.col(x), F.col(y)

    def d2(cx: Column, cy: Column) -> Column:
        dx, dy = px - cx, py - cy
        return dx * dx + dy * dy

    if len(cands) <= UNROLL_LIMIT:
        items = [F.struct(d2(F.lit(c.cx), F.lit(c.cy)).alias("d2"), F.lit(c.cluster_id).alias("cluster_id"))
                 for c in cands]
        return items[0] if len(items) == 1 else F.least(*items)
    arr = F.array(*[F.struct(F.lit(c.cluster_id).alias("id"), F.lit(c.cx).alias("cx"), F.lit(c.cy).alias("cy"))
                    for c in cands])
    # Starting from a centroid, not from infinity, gives every point a cluster, even where the square overflows.
    init = F.struct(d2(F.lit(cands[0].cx), F.lit(cands[0].cy)).alias("d2"), F.lit(cands[0].cluster_id).alias("cluster_id"))

    def step(acc: Column, c: Column) -> Column:
        cand = F.struct(d2(c["cx"], c["cy"]).alias("d2"), c["id"].alias("cluster_id"))
        return F.when(cand < acc, cand).otherwise(acc)

    return F.aggregate(arr, init, step)


def usable(points: DataFrame) -> DataFrame:
    return points.where(usable_point())


def assign_nearest(points: DataFrame, centroids: DataFrame | list[Centroid]) -> DataFrame:
    """Usable points with ``cluster_id`` and ``distance`` of their nearest centroid.

    No join and no shuffle: the centroids ride along in the projection.
    """
    cents = centroids if isinstance(centroids, list) else collect_centroids(centroids)
    near = nearest(cents)
    return (
        usable(points)
        .withColumn("_near", near)
        .withColumns({"cluster_id": F.col("_near.cluster_id"), "distance": F.sqrt(F.col("_near.d2"))})
        .drop("_near")
    )


def update_centroids(assigned: DataFrame) -> DataFrame:
    """Mean of each cluster's points: ``cluster_id``, ``cx``, ``cy``, ``n`` (empty clusters vanish)."""
    return assigned.groupBy("cluster_id").agg(
        F.avg("x").alias("cx"), F.avg("y").alias("cy"), F.count(F.lit(1)).alias("n")
    )


def moved_flag(old_cx: Column, old_cy: Column, cx: Column, cy: Column, tol: float = TOL) -> Column:
    settled = (F.abs(cx - old_cx) < F.lit(tol)) & (F.abs(cy - old_cy) < F.lit(tol))
    return ~F.coalesce(settled, F.lit(False))


def flag_moved(new: DataFrame, old: DataFrame, tol: float = TOL) -> DataFrame:
    """New centroids with ``moved``: false exactly when both axes moved less than ``tol``.

    ``old`` is a centroid table of k rows, broadcast into the join.
    """
    prev = old.select("cluster_id", F.col("cx").alias("_ox"), F.col("cy").alias("_oy"))
    return (
        new.join(F.broadcast(prev), "cluster_id", "left")
        .withColumn("moved", moved_flag(F.col("_ox"), F.col("_oy"), F.col("cx"), F.col("cy"), tol))
        .select("cluster_id", "cx", "cy", "n", "moved")
    )


def has_converged(flagged: DataFrame) -> DataFrame:
    """One row, ``converged``: true when no row has ``moved`` (also for no rows)."""
    return flagged.agg((~F.coalesce(F.bool_or("moved"), F.lit(False))).alias("converged"))


@dataclass
class KMeansRun:
    """Result of a driver-side Lloyd loop: history rows and per-iteration cost."""

    history: list[tuple[int, int, float, float, int, bool]]
    costs: dict[int, tuple[int, float]]  # iteration -> (clusters, cost of its centroids)
    final: list[Centroid]

    def history_df(self, spark: SparkSession) -> DataFrame:
        return spark.createDataFrame(self.history, HISTORY_SCHEMA)


def _spread(points: DataFrame, n: int) -> DataFrame:
    """``points``, dealt out to all cores if few partitions hold many of them.

    Points are small, so a few input splits hold millions, and every pass would leave the other cores idle.
    """
    cores, partitions = points.sparkSession.sparkContext.defaultParallelism, points.rdd.getNumPartitions()
    return points.repartition(cores) if partitions < cores and n > partitions * POINTS_PER_TASK else points


def lloyd(points: DataFrame, seeds: list[Centroid], max_iter: int = MAX_ITER, tol: float = TOL,
          start_iteration: int = 1, with_final_cost: bool = False, cache: bool = True,
          on_iteration: Callable[[int, DataFrame], None] | None = None) -> KMeansRun:
    """Run up to ``max_iter`` iterations from ``seeds``; stop after the first with no move.

    ``on_iteration`` gets each iteration's number and history rows before the next one starts.

    Each pass computes, in one aggregation, the new means and counts per cluster and the
    cost (sum of squared distances) of the centroids it assigned with.
    """
    if not seeds:
        raise ValueError("k-means needs at least one seed")
    pts = usable(points).select("x", "y")
    cached = [pts.persist(StorageLevel.MEMORY_AND_DISK)] if cache else []
    try:
        cents = list(seeds)
        history: list[tuple[int, int, float, float, int, bool]] = []
        costs: dict[int, tuple[int, float]] = {}
        it = start_iteration
        while it < start_iteration + max_iter:
            near = nearest(cents)
            rows = (
                pts.withColumn("_near", near)
                .groupBy(F.col("_near.cluster_id").alias("cluster_id"))
                .agg(F.avg("x").alias("cx"), F.avg("y").alias("cy"), F.count(F.lit(1)).alias("n"),
                     F.sum("_near.d2").alias("cost"))
                .collect()
            )
            if cache and it == start_iteration and max_iter > 1:
                pts = _spread(pts, sum(r["n"] for r in rows))
                if pts is not cached[0]:
                    cached.append(pts.persist(StorageLevel.MEMORY_AND_DISK))
            rows = [r for r in rows if r["cluster_id"] is not None]
            costs[it - 1] = (len(cents), float(sum(r["cost"] for r in rows)))
            old = {c.cluster_id: c for c in cents}
            new = []
            any_moved = False
            for r in sorted(rows, key=lambda r: r["cluster_id"]):
                o = old[int(r["cluster_id"])]
                settled = abs(r["cx"] - o.cx) < tol and abs(r["cy"] - o.cy) < tol
                any_moved |= not settled
                history.append((it, int(r["cluster_id"]), float(r["cx"]), float(r["cy"]), int(r["n"]), not settled))
                new.append(Centroid(int(r["cluster_id"]), float(r["cx"]), float(r["cy"])))
            cents = new
            if on_iteration:
                on_iteration(it, points.sparkSession.createDataFrame([h for h in history if h[0] == it], HISTORY_SCHEMA))
            it += 1
            if not any_moved:
                break
        if with_final_cost:
            c = pts.select(nearest(cents)["d2"].alias("d2")).agg(F.sum("d2")).first()[0]
            costs[it - 1] = (len(cents), float(c or 0.0))
        return KMeansRun(history, costs, cents)
    finally:
        for kept in reversed(cached):
            kept.unpersist()


def kmeans(points: DataFrame, seeds: DataFrame | list[Centroid], max_iter: int = MAX_ITER, tol: float = TOL) -> DataFrame:
    """Every iteration's centroids: ``iteration``, ``cluster_id``, ``cx``, ``cy``, ``n``, ``moved``."""
    cents = seeds if isinstance(seeds, list) else collect_centroids(seeds)
    run = lloyd(points, cents, max_iter, tol)
    return run.history_df(points.sparkSession)


def labels(points: DataFrame, run: KMeansRun) -> DataFrame:
    """``point_id``, ``cluster_id``, ``distance`` under the run's final centroids."""
    return assign_nearest(points, run.final).select("point_id", "cluster_id", "distance")


def save_model(points: DataFrame, run: KMeansRun, path: str, mode: str = "error") -> None:
    """Write a run's final centroids and, in ``reach``, how far a training point lies from its nearest one at most."""
    reach = assign_nearest(points, run.final).agg(F.max("distance")).first()[0]
    rows = [(c.cluster_id, c.cx, c.cy, reach) for c in run.final]
    points.sparkSession.createDataFrame(rows, "cluster_id int, cx double, cy double, reach double").write.mode(mode).parquet(path)


def load_model(spark: SparkSession, path: str) -> tuple[list[Centroid], float | None]:
    """The centroids and the reach that :func:`save_model` wrote."""
    model = spark.read.parquet(path)
    return collect_centroids(model), model.agg(F.max("reach")).first()[0]


def cost_history(points: DataFrame, seeds: list[Centroid], max_iter: int = MAX_ITER, tol: float = TOL) -> DataFrame:
    """Cost of the seeds (iteration 0) and of each iteration's centroids: ``iteration``, ``clusters``, ``cost``.

    The cost of iteration i's centroids falls out of pass i + 1's aggregation; only the
    last iteration needs one extra pass.
    """
    run = lloyd(points, seeds, max_iter, tol, with_final_cost=True)
    rows = [(i, c, cost) for i, (c, cost) in sorted(run.costs.items())]
    schema = "iteration int, clusters bigint, cost double"
    return points.sparkSession.createDataFrame(rows, schema)


def cluster_profile(points: DataFrame, run: KMeansRun) -> DataFrame:
    """Per final centroid: ``cluster_id``, ``cx``, ``cy``, ``n``, ``mean_dist``, ``max_dist``.

    Clusters without points keep a row with n = 0 and NULL distances.
    """
    spark = points.sparkSession
    stats = labels(points, run).groupBy("cluster_id").agg(
        F.count(F.lit(1)).alias("n"), F.avg("distance").alias("mean_dist"), F.max("distance").alias("max_dist")
    )
    cents = spark.createDataFrame([(c.cluster_id, c.cx, c.cy) for c in run.final], "cluster_id int, cx double, cy double")
    return cents.join(stats, "cluster_id", "left").select(
        "cluster_id", "cx", "cy", F.coalesce("n", F.lit(0)).cast("long").alias("n"), "mean_dist", "max_dist"
    )


def kmeans_sampled(points: DataFrame, seeds: list[Centroid], fraction: float = 0.1, seed: int = 7,
                   max_iter: int = MAX_ITER, tol: float = TOL) -> DataFrame:
    """K-means history computed on a Bernoulli sample of the points (quick centroids).

    ``sample`` draws per partition from a seeded generator, so a rerun over the same
    input splits draws the same rows.
    """
    sample = usable(points).sample(withReplacement=False, fraction=fraction, seed=seed)
    return lloyd(sample, seeds, max_iter, tol).history_df(points.sparkSession)


def auto_seeds(points: DataFrame, k: int, seed: int = 1, init_steps: int = 2) -> list[Centroid]:
    """k starting centres chosen by k-means|| (Spark ML's scalable k-means++), ids 0..k-1.

    Only the initialisation of ``pyspark.ml.clustering.KMeans`` is used (no Lloyd
    iterations), so the loop and its stopping rule stay those of ``lloyd``.
    """
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import VectorAssembler

    feats = VectorAssembler(inputCols=["x", "y"], outputCol="features").transform(usable(points).select("x", "y"))
    model = KMeans(k=k, seed=seed, initMode="k-means||", initSteps=init_steps, maxIter=0).fit(feats)
    centres = sorted((float(c[0]), float(c[1])) for c in model.clusterCenters())
    return [Centroid(i, cx, cy) for i, (cx, cy) in enumerate(centres)]


def kmeans_auto_init(points: DataFrame, k: int = 16, seed: int = 1, max_iter: int = 20, tol: float = TOL) -> DataFrame:
    """K-means from k-means|| starting centres instead of given seeds; returns the history."""
    return lloyd(points, auto_seeds(points, k, seed), max_iter, tol).history_df(points.sparkSession)


def choose_k(points: DataFrame, ks: list[int] | tuple[int, ...] = (2, 4, 6, 8, 10, 12, 14, 16, 20, 24),
             seed: int = 1, max_iter: int = 10, tol: float = TOL, gain: float = 0.1) -> DataFrame:
    """Cost of k-means for several k, and the chosen k: ``k``, ``clusters``, ``cost``, ``chosen``.

    For each k the run starts from k-means|| centres; its cost is the sum of squared
    distances under the final centroids.  The chosen k is the elbow: the smallest k
    after which the next k in the list lowers the cost by less than ``gain`` (10 %) of
    the cost at the smallest k tried.  The points are cached once for all runs.
    """
    pts = usable(points).select("x", "y").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        results = []
        for k in sorted(set(int(v) for v in ks)):
            run = lloyd(pts, auto_seeds(pts, k, seed), max_iter, tol, with_final_cost=True, cache=False)
            clusters, cost = run.costs[max(run.costs)]
            results.append((k, clusters, cost))
    finally:
        pts.unpersist()
    chosen = results[-1][0] if results else None
    first_cost = results[0][2] if results else 0.0
    for (k, _, c), (_, _, c_next) in zip(results, results[1:]):
        if first_cost <= 0 or (c - c_next) < gain * first_cost:
            chosen = k
            break
    rows = [(k, int(cl), float(c), k == chosen) for k, cl, c in results]
    return points.sparkSession.createDataFrame(rows, "k int, clusters bigint, cost double, chosen boolean")
