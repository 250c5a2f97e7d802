import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tessera.functions.geometry import Window2D
from tessera.operators import grid, spatial
from tessera.plans import geo, geo_sql
from tessera.sources.text import parse_shapes
from tests.conftest import same_rows

# Mixed shape input: points and rectangles, with a duplicate point, a trailing comma,
# a token of three fields (dropped) and a rectangle at negative coordinates.
SHAPES = """r0,10,20,4,6
r1,12,18,5,1
r2,100,100,2,2
r3,-3,1,2,3
10,20 14,14
12.5,17.5
12.5,17.5
16,17.5
14.25,15
-2.5,0
50,50,
1,2,3"""


@pytest.fixture(scope="module")
def shapes(spark):
    lines = spark.createDataFrame([(t,) for t in SHAPES.split("\n")], "text string")
    return parse_shapes(lines).cache()


def _split(shapes):
    points = shapes.where("kind = 'point'").select(F.monotonically_increasing_id().alias("point_id"), "x", "y")
    rects = shapes.where("kind = 'rect'").select("rect_id", "x", "y", "width", "height")
    return points, rects


def test_hand_case_join(shapes):
    points, rects = _split(shapes)
    assert points.count() == 8 and rects.count() == 4
    pairs = sorted((r.rect_id, r.x, r.y) for r in spatial.spatial_join(points, rects).collect())
    assert pairs == sorted([
        ("r0", 10.0, 20.0), ("r0", 14.0, 14.0), ("r0", 12.5, 17.5), ("r0", 12.5, 17.5),
        ("r1", 12.5, 17.5), ("r1", 12.5, 17.5), ("r1", 16.0, 17.5), ("r3", -2.5, 0.0),
    ])


def test_hand_case_window(shapes):
    points, rects = _split(shapes)
    w = (13, 21, 9, 16)  # corners given in reverse order
    assert spatial.points_in_window(points, w).count() == 3
    assert sorted(r.rect_id for r in spatial.rects_overlapping_window(rects, w).collect()) == ["r0", "r1"]
    assert spatial.spatial_join_window(points, rects, w).count() == 5


def test_window_parse_orders_corners():
    assert Window2D.parse("13,21,9,16") == Window2D(9.0, 16.0, 13.0, 21.0)
    with pytest.raises(ValueError):
        Window2D.parse("1,2,3")


def _brute(points, rects):
    out = []
    for pid, x, y in points:
        for rid, rx, ry, w, h in rects:
            if rx <= x <= rx + w and ry - h <= y <= ry:
                out.append((rid, pid, x, y))
    return out


coord = st.integers(-40, 40).map(lambda v: v / 4)


@settings(max_examples=15, deadline=None)
@given(
    pts=st.lists(st.tuples(coord, coord), min_size=0, max_size=40),
    rects=st.lists(st.tuples(coord, coord, st.integers(0, 12).map(float), st.integers(0, 12).map(float)), max_size=12),
    cell=st.sampled_from([0.25, 1.0, 3.0, 50.0]),
)
def test_grid_join_equals_plain_predicate(spark, pts, rects, cell):
    prow = [(i, x, y) for i, (x, y) in enumerate(pts)]
    rrow = [(f"r{i}", x, y, w, h) for i, (x, y, w, h) in enumerate(rects)]
    pdf = spark.createDataFrame(prow, "point_id long, x double, y double")
    rdf = spark.createDataFrame(rrow, "rect_id string, x double, y double, width double, height double")
    got = spatial.spatial_join(pdf, rdf, cell_size=cell).collect()
    assert same_rows(got, _brute(prow, rrow))


def test_shuffle_and_salted_paths_match_broadcast(spark):
    rng = random.Random(5)
    # A third of the points sit on one spot covered by one rectangle: a crowded cell.
    prow = [(i, 0.0, 0.0) for i in range(300)] + [(300 + i, rng.uniform(0, 100), rng.uniform(0, 100)) for i in range(600)]
    rrow = [("big", -1.0, 1.0, 2.0, 2.0), ("huge", -500.0, 500.0, 1000.0, 1000.0)] + [
        (f"r{i}", rng.uniform(0, 100), rng.uniform(0, 100), float(rng.randint(0, 5)), float(rng.randint(0, 20)))
        for i in range(80)
    ]
    pdf = spark.createDataFrame(prow, "point_id long, x double, y double")
    rdf = spark.createDataFrame(rrow, "rect_id string, x double, y double, width double, height double")
    boxes = spatial.rect_boxes(rdf)
    expected = _brute(prow, rrow)
    bcast = grid.grid_join(pdf, boxes).select("rect_id", "point_id", "x", "y").collect()
    shuffled = grid.grid_join(pdf, boxes, broadcast_rows=0, hot_rows=50).select("rect_id", "point_id", "x", "y").collect()
    assert same_rows(bcast, expected)
    assert same_rows(shuffled, expected)
    outside = grid.grid_join(pdf, boxes, how="left_anti", broadcast_rows=0, hot_rows=50).count()
    inside_ids = {pid for _, pid, _, _ in expected}
    assert outside == len(prow) - len(inside_ids)


def test_equal_points_without_ids_are_spread_out(spark):
    points = spark.createDataFrame([(0.0, 0.0)] * 300 + [(50.0, 50.0)] * 3, "x double, y double")
    boxes = spark.createDataFrame([("a", -1.0, 1.0, -1.0, 1.0), ("b", 0.0, 1.0, 0.0, 1.0)], "rect_id string, xmin double, xmax double, ymin double, ymax double")
    joined = grid.grid_join(points, boxes, broadcast_rows=0, hot_rows=50)
    assert sorted(map(tuple, joined.groupBy("rect_id").count().collect())) == [("a", 300), ("b", 300)]
    assert joined.columns == ["x", "y", "rect_id", "xmin", "xmax", "ymin", "ymax"]
    assert grid.grid_join(points, boxes, how="left_anti", broadcast_rows=0, hot_rows=50).count() == 3


def test_touching_window_edge_survives_rounding(spark):
    rects = spark.createDataFrame([("a", 0.0, 8.135, 1.0, 24.135)], "rect_id string, x double, y double, width double, height double")
    windows = spark.createDataFrame([(1, 0.0, 8.135, 5.0, 20.0)], "window_id int, x1 double, y1 double, x2 double, y2 double")
    points = spark.createDataFrame([(1, 0.5, 8.135)] * 2, "point_id long, x double, y double")
    assert [tuple(r) for r in spatial.window_summary(points, rects, windows).collect()] == [(1, 2, 1, 2)]


def test_pair_estimate_comes_close_on_skewed_points(spark):
    rng = random.Random(3)
    rects = [(f"r{i}", rng.uniform(0, 1000), rng.uniform(0, 1000), rng.uniform(1, 60), rng.uniform(1, 60)) for i in range(400)]
    rects += [(f"c{i}", 500 - rng.random(), 501 + rng.random(), 5.0, 5.0) for i in range(200)]
    rdf = spark.createDataFrame(rects, "rect_id string, x double, y double, width double, height double")
    spread = spark.range(40_000).select((F.rand(1) * 1000).alias("x"), (F.rand(2) * 1000).alias("y"))
    crowd = spark.range(4_000).select((F.rand(3) + 500).alias("x"), (F.rand(4) + 500).alias("y"))
    points = spread.unionByName(crowd).unionByName(spark.range(5_000).select(F.lit(500.5).alias("x"), F.lit(500.5).alias("y")))
    exact = spatial.spatial_join(points, rdf).count()
    for seed in (1, 2):
        assert abs(spatial.join_pair_count_estimate(points, rdf, draws=20_000, seed=seed).first().pairs_est - exact) <= 0.02 * exact
    assert spatial.join_pair_count_estimate(points, rdf, draws=10**9).first().pairs_est == exact
    assert spatial.join_pair_count_estimate(points, rdf.limit(0)).first().pairs_est == 0


def test_unusable_rows_are_ignored(spark):
    pdf = spark.createDataFrame([(1, 1.0, 1.0), (2, float("nan"), 1.0), (3, None, 1.0), (4, float("inf"), 1.0)],
                                "point_id long, x double, y double")
    rdf = spark.createDataFrame([("a", 0.0, 2.0, 2.0, 2.0), ("neg", 0.0, 2.0, -1.0, 2.0), ("nan", float("nan"), 2.0, 2.0, 2.0),
                                 ("seg", 1.0, 2.0, 0.0, 2.0)], "rect_id string, x double, y double, width double, height double")
    got = sorted((r.rect_id, r.point_id) for r in spatial.spatial_join(pdf, rdf).collect())
    assert got == [("a", 1), ("seg", 1)]


def test_join_plan_is_an_equi_join(spark, sf001):
    plan = geo.spatial_join(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan and "NestedLoopJoin" not in plan
    assert "HashJoin" in plan or "SortMergeJoin" in plan
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan


def test_window_filter_reaches_the_scan(spark, sf001):
    plan = geo.points_in_window(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(x), IsNotNull(y), GreaterThanOrEqual(x" in plan


ORACLES = [
    (geo.rect_bounds, geo_sql.RECT_BOUNDS_SQL),
    (geo.points_in_window, geo_sql.POINTS_IN_WINDOW_SQL),
    (geo.rects_overlapping_window, geo_sql.RECTS_OVERLAPPING_WINDOW_SQL),
    (geo.spatial_join, geo_sql.SPATIAL_JOIN_SQL),
    (geo.spatial_join_window, geo_sql.SPATIAL_JOIN_WINDOW_SQL),
    (geo.spatial_join_all_windows, geo_sql.SPATIAL_JOIN_ALL_WINDOWS_SQL),
    (geo.points_per_rect, geo_sql.POINTS_PER_RECT_SQL),
    (geo.rects_per_point, geo_sql.RECTS_PER_POINT_SQL),
    (geo.points_outside_rects, geo_sql.POINTS_OUTSIDE_RECTS_SQL),
    (geo.top_rects_by_points, geo_sql.TOP_RECTS_BY_POINTS_SQL),
    (geo.window_summary, geo_sql.WINDOW_SUMMARY_SQL),
    (geo.join_pair_count_estimate, geo_sql.JOIN_PAIR_COUNT_SQL),
    (geo.point_hotspots, geo_sql.POINT_HOTSPOTS_SQL),
    (geo.nearest_rect_per_point, geo_sql.NEAREST_RECT_PER_POINT_SQL),
    (geo.rect_overlaps, geo_sql.RECT_OVERLAPS_SQL),
    (geo.reject_invalid_geometry, geo_sql.REJECT_INVALID_GEOMETRY_SQL),
]


@pytest.mark.parametrize("query,sql", ORACLES, ids=[q.__name__ for q, _ in ORACLES])
def test_matches_reference_sql(spark, sf001, duck, query, sql):
    assert same_rows(query(spark, sf001).collect(), duck.execute(sql).fetchall())


def test_every_window_alone_equals_the_all_windows_rows(spark, sf001):
    every = geo.spatial_join_all_windows(spark, sf001)
    for wid in (1, 7, 8, 11):
        one = geo.spatial_join_window(spark, sf001, window_id=wid)
        assert same_rows(one.collect(), every.where(F.col("window_id") == wid).drop("window_id").collect())


def test_deciles_are_within_rank_error(spark, sf001):
    pts = spatial.usable_points(spark.read.parquet(f"{sf001}/geo_points.parquet"))
    n = pts.count()
    for r in geo.point_coordinate_deciles_approx(spark, sf001).collect():
        below = pts.where(F.col(r.axis) < r.value).count()
        at_or_below = pts.where(F.col(r.axis) <= r.value).count()
        assert below <= r.q * n + 0.01 * n and at_or_below >= r.q * n - 0.01 * n
        assert pts.where(F.col(r.axis) == r.value).count() > 0
