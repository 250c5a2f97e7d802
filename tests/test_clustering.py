import pytest

from tessera.operators import clustering as km
from tests.conftest import same_rows

# Five points and four seeds: seed 2 attracts nothing, seed 3 repeats seed 0, and the
# point (5, 1) is equally far from seeds 0, 1 and 3.
POINTS = [(1, 0.0, 0.0), (2, 0.0, 2.0), (3, 10.0, 0.0), (4, 10.0, 2.0), (5, 5.0, 1.0)]
SEEDS = [km.Centroid(0, 0.0, 1.0), km.Centroid(1, 10.0, 1.0), km.Centroid(2, 100.0, 100.0), km.Centroid(3, 0.0, 1.0)]


@pytest.fixture(scope="module")
def points(spark):
    return spark.createDataFrame(POINTS, "point_id long, x double, y double")


def test_hand_case_history(points):
    got = [tuple(r) for r in km.kmeans(points, SEEDS).orderBy("iteration", "cluster_id").collect()]
    assert got == [
        (1, 0, 5 / 3, 1.0, 3, True), (1, 1, 10.0, 1.0, 2, False),
        (2, 0, 5 / 3, 1.0, 3, False), (2, 1, 10.0, 1.0, 2, False),
    ]


def test_ties_go_to_lowest_id(points):
    labels = {r.point_id: r.cluster_id for r in km.assign_nearest(points, SEEDS).collect()}
    assert labels == {1: 0, 2: 0, 3: 1, 4: 1, 5: 0}


def test_many_centroids_use_the_folded_form(spark, points):
    many = SEEDS + [km.Centroid(10 + i, 1000.0 + i, 1000.0) for i in range(40)]
    assert len(km._candidates(many)) > km.UNROLL_LIMIT
    labels = {r.point_id: r.cluster_id for r in km.assign_nearest(points, many).collect()}
    assert labels == {1: 0, 2: 0, 3: 1, 4: 1, 5: 0}


def test_far_points_get_the_same_cluster_for_few_and_many_centroids(spark):
    far = spark.createDataFrame([(1, 1e200, 0.0)], "point_id int, x double, y double")
    for n in (2, km.UNROLL_LIMIT + 1):
        cents = [km.Centroid(i, float(i), 0.0) for i in range(n)]
        assert [(r.cluster_id, r.distance) for r in km.assign_nearest(far, cents).collect()] == [(0, float("inf"))]


def test_non_finite_centroid_never_wins(points):
    cents = [km.Centroid(0, float("nan"), 0.0), km.Centroid(1, 50.0, 50.0)]
    assert {r.cluster_id for r in km.assign_nearest(points, cents).collect()} == {1}


def test_strict_per_axis_tolerance(spark):
    old = spark.createDataFrame([(0, 0.0, 0.0), (1, 0.0, 0.0)], "cluster_id int, cx double, cy double")
    new = spark.createDataFrame([(0, 0.001, 0.0, 1), (1, 0.0009, 0.0009, 1)], "cluster_id int, cx double, cy double, n long")
    got = {r.cluster_id: r.moved for r in km.flag_moved(new, old).collect()}
    assert got == {0: True, 1: False}
    assert km.has_converged(km.flag_moved(new, old)).first().converged is False
    assert km.has_converged(km.flag_moved(new, old).limit(0)).first().converged is True


def test_no_seeds_is_an_error(points):
    with pytest.raises(ValueError):
        km.kmeans(points, [])


def test_choose_k_prefers_the_elbow(spark):
    # Made-up data: four tight groups far apart, so the cost drops sharply up to k = 4.
    rows = [(i, float(cx + (i % 7) * 0.01), float(cy + (i % 5) * 0.01))
            for i, (cx, cy) in enumerate([(0, 0), (100, 0), (0, 100), (100, 100)] * 50)]
    pts = spark.createDataFrame(rows, "point_id long, x double, y double")
    got = {r.k: r.chosen for r in km.choose_k(pts, ks=(2, 3, 4, 5, 6)).collect()}
    assert got[4] is True and sum(got.values()) == 1


def test_many_points_in_one_partition_are_dealt_out(spark, monkeypatch):
    points = spark.range(40).selectExpr("double(id % 7) AS x", "double(id % 5) AS y").coalesce(1)
    seeds = [km.Centroid(0, 0.0, 0.0), km.Centroid(1, 6.0, 4.0)]
    before = km.lloyd(points, seeds)
    monkeypatch.setattr(km, "POINTS_PER_TASK", 10)
    sizes = []
    monkeypatch.setattr(km, "_spread", lambda pts, n, spread=km._spread: sizes.append(n) or spread(pts, n))
    after = km.lloyd(points, seeds)
    assert sizes == [40] and km._spread(points, 40).rdd.getNumPartitions() == spark.sparkContext.defaultParallelism
    assert same_rows(after.history, before.history)
