import collections
import datetime as dt
import json
import os

from pyspark.sql import functions as F

from tessera.operators import clustering as km
from tessera.operators import spatial
from tessera.streaming import geo
from tests import json_brute

BASE = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)


def _file_set(seed: int = 1):
    """Made-up device reports in several files, each with an arrival time.

    Some records repeat an earlier ID, one file arrives late, one ends inside a record.
    """
    files = []
    rid = 0
    for f in range(10):
        arrived = BASE + dt.timedelta(hours=f + 1, minutes=5)
        recs = []
        for j in range(6):
            hour = f if not (f == 7 and j < 3) else 1  # file 7 carries records from hour 1: late
            ts = (BASE + dt.timedelta(hours=hour, minutes=7 * j)).strftime("%Y-%m-%dT%H:%M:%S.123Z")
            ident = rid if (f + j) % 4 else max(rid - 9, 0)
            recs.append({"ID": ident, "Flags": (f * j) % 3 if j != 5 else None, "ts": ts if j != 4 else "n/a"})
            rid += 1
        text = "[\n" + ",\n".join(json.dumps(r, indent=2) for r in recs) + "\n]"
        if f == 9:
            text += '\n{"ID": 999, "Flags": 1,'
        files.append((f"day/f{f:02d}.json", text, arrived))
    return files


def _write(root, items):
    for name, text, arrived in items:
        path = os.path.join(root, name)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w", encoding="utf-8") as fh:
            fh.write(text)
        os.utime(path, (arrived.timestamp(), arrived.timestamp()))


def _records(items):
    return json_brute.complete_records({n: t.split("\n") for n, t, _ in items})


def _hourly_reference(items, delay=dt.timedelta(hours=2)):
    out = collections.Counter()
    arrivals = sorted({a for _, _, a in items})
    latest = {}
    for name, text, arrived in items:
        for _, v in _records([(name, text, arrived)]):
            o = json.loads(v)
            ts = o.get("ts")
            if isinstance(ts, str) and ts != "n/a":
                t = dt.datetime.strptime(ts, "%Y-%m-%dT%H:%M:%S.%fZ").replace(tzinfo=dt.timezone.utc)
                latest[arrived] = max(latest.get(arrived, t), t)
    for name, text, arrived in items:
        earlier = [latest[a] for a in arrivals if a < arrived and a in latest]
        wm = max(earlier) - delay if earlier else None
        for _, v in _records([(name, text, arrived)]):
            o = json.loads(v)
            ts, val = o.get("ts"), json_brute.field_text(v)
            if not isinstance(ts, str) or ts == "n/a" or val is None:
                continue
            t = dt.datetime.strptime(ts, "%Y-%m-%dT%H:%M:%S.%fZ").replace(tzinfo=dt.timezone.utc)
            start = t.replace(minute=0, second=0, microsecond=0)
            if wm is None or start + dt.timedelta(hours=1) > wm:
                out[(start.replace(tzinfo=None), val)] += 1
    return out


def test_point_streams(spark, tmp_path, sf001):
    points = spark.read.parquet(f"{sf001}/geo_points.parquet")
    rects = spark.read.parquet(f"{sf001}/geo_rects.parquet")
    src = str(tmp_path / "src")
    parts = points.randomSplit([0.5, 0.5], seed=4)
    parts[0].write.parquet(src + "/a")
    out, ck = str(tmp_path / "pairs"), str(tmp_path / "ck")
    geo.spatial_join_stream(spark, src + "/*", points.schema, rects, out, ck)
    parts[1].write.parquet(src + "/b")
    got = geo.spatial_join_stream(spark, src + "/*", points.schema, rects, out, ck, max_files_per_trigger=1)
    expected = spatial.spatial_join(points, rects)
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, expected.collect()))
    counts = geo.points_per_rect_stream(spark, src + "/*", points.schema, rects, str(tmp_path / "cnt"),
                                        str(tmp_path / "ck2"), max_files_per_trigger=1)
    ref = spatial.points_per_rect(points, rects).where("n_points > 0")
    assert sorted(map(tuple, counts.collect())) == sorted(map(tuple, ref.collect()))


def test_label_stream(spark, tmp_path, sf001):
    points = spark.read.parquet(f"{sf001}/km_points.parquet")
    cents = [km.Centroid(0, 1000.0, 1000.0), km.Centroid(1, 8000.0, 8000.0)]
    src = str(tmp_path / "src")
    points.repartition(3).write.parquet(src)
    got = geo.assign_nearest_stream(spark, src, points.schema, cents, str(tmp_path / "o"), str(tmp_path / "ck"),
                                    max_files_per_trigger=1)
    ref = km.assign_nearest(points, cents).select("point_id", "cluster_id", "distance")
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, ref.collect()))
    assert got.where(F.col("cluster_id").isNull()).count() == 0


def test_far_points_by_arrival_survive_a_restart(spark, tmp_path):
    trained = spark.createDataFrame([(0.0, 0.0), (2.0, 0.0), (10.0, 10.0)], "x double, y double")
    run = km.lloyd(trained, [km.Centroid(0, 0.0, 0.0), km.Centroid(1, 9.0, 9.0)])
    model, src = str(tmp_path / "model"), str(tmp_path / "src")
    km.save_model(trained, run, model)
    first, second = dt.datetime(2026, 3, 1), dt.datetime(2026, 3, 2)
    rows = [(first, 0.0, 0.0), (first, 2.0, 0.0), (first, 1.0, 1.5), (first, None, 0.0), (second, float("nan"), 1.0)]
    arrivals = spark.createDataFrame(rows, "arrived_at timestamp, x double, y double")
    args = (spark, src, arrivals.schema, model, str(tmp_path / "out"), str(tmp_path / "ck"))
    arrivals.repartition(3).write.parquet(src)
    geo.far_points_stream(*args, max_files_per_trigger=1)
    arrivals.where("x = 1").write.mode("append").parquet(src)
    for _ in range(2):
        got = sorted(map(tuple, geo.far_points_stream(*args).collect()))
        assert got == [(first, 4, 2, 0.5), (second, 0, 0, None)]


def test_point_streams_without_rectangles(spark, tmp_path):
    points = spark.createDataFrame([(1, 0.0, 0.0)], "point_id long, x double, y double")
    rects = spark.createDataFrame([], "rect_id string, x double, y double, width double, height double")
    points.write.parquet(str(tmp_path / "src"))
    for i, stream in enumerate([geo.spatial_join_stream, geo.points_per_rect_stream]):
        assert stream(spark, str(tmp_path / "src"), points.schema, rects, str(tmp_path / f"o{i}"), str(tmp_path / f"c{i}")).count() == 0
