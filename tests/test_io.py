import os

import pytest
import xxhash
from pyspark.sql import functions as F

from tessera.plans import io as plans
from tessera.plans import io_sql
from tessera.sources import generate as gen
from tessera.sources.text import parse_centroids, parse_points, parse_shapes, read_text_lines
from tests.conftest import same_rows


def _lines(spark, texts):
    return spark.createDataFrame([(t,) for t in texts], "text string")


def test_points_tokens(spark):
    got = parse_points(_lines(spark, ["1,2  3.0,+4", "", "\t9.5E-4,1e-05 NaN,Infinity"])).collect()
    assert [(r.x, r.y) for r in got[:3]] == [(1.0, 2.0), (3.0, 4.0), (0.00095, 1e-05)]
    assert len(got) == 4 and got[3].x != got[3].x and got[3].y == float("inf")


@pytest.mark.parametrize("bad", ["1,2,3", "1", "a,2", "1,2d"])
def test_points_fail_on_malformed_token(spark, bad):
    with pytest.raises(Exception):
        parse_points(_lines(spark, [bad])).collect()


def test_shapes_drop_other_field_counts(spark):
    got = parse_shapes(_lines(spark, ["r1,1,2,3,4 5,6, 7 8,9,10 a,b,c,d", " r2,-1,2,-3,4\t"])).collect()
    assert [tuple(r) for r in got] == [
        ("rect", "r1", 1.0, 2.0, 3.0, 4.0), ("point", None, 5.0, 6.0, None, None), ("rect", "r2", -1.0, 2.0, -3.0, 4.0)
    ]
    with pytest.raises(Exception):
        parse_shapes(_lines(spark, ["1,x"])).collect()


def test_centroids_read_first_two_fields(spark):
    lines = spark.createDataFrame([(1, "1.5,2.5,1"), (2, " 3,4 ")], "line_no long, text string")
    assert [tuple(r) for r in parse_centroids(lines).collect()] == [(0, 1.5, 2.5), (1, 3.0, 4.0)]
    with pytest.raises(Exception):
        parse_centroids(spark.createDataFrame([(1, "7")], "line_no long, text string")).collect()


def test_line_numbers_survive_tiny_splits(spark, tmp_path):
    path = tmp_path / "many.txt"
    texts = [f"line {i} " + "x" * (i % 37) for i in range(3000)]
    path.write_text("\n".join(texts), encoding="utf-8")
    (tmp_path / "other.txt").write_text("a\nb", encoding="utf-8")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        lines = read_text_lines(spark, str(tmp_path))
        assert lines.rdd.getNumPartitions() > 5
        got = {(os.path.basename(r.file), r.line_no): r.text for r in lines.collect()}
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert got == {**{("many.txt", i + 1): t for i, t in enumerate(texts)}, ("other.txt", 1): "a", ("other.txt", 2): "b"}


def _entries(path):
    return sorted(n for n in os.listdir(path) if not n.startswith(".") and not n.startswith("part-"))


def _spark_xxhash64(seed, kind, column, i):
    h = 42
    for data in (int(seed).to_bytes(4, "little", signed=True), kind.encode(), column.encode(),
                 int(i).to_bytes(8, "little", signed=True)):
        h = xxhash.xxh64_intdigest(data, seed=h)
    return h - (1 << 64) if h >= (1 << 63) else h


def test_generators_are_a_fixed_function_of_seed_column_and_id(spark):
    a = gen.generate_points(spark.createDataFrame([], "x int").sparkSession, 50, seed=11)
    rows = {r.point_id: (r.x, r.y) for r in a.collect()}
    for i in (0, 7, 49):
        ux = (_spark_xxhash64(11, "point", "x", i) % (1 << 53)) / float(1 << 53)
        assert rows[i][0] == ux * 10_000.0
    b = gen.generate_points(spark, 80, seed=11).repartition(7)
    assert {r.point_id: (r.x, r.y) for r in b.where("point_id < 50").collect()} == rows
    assert gen.generate_points(spark, 50, seed=12).collect() != a.collect()
    assert gen.generate_points(spark, 0, seed=1).count() == 0


def test_rectangles_sizes(spark):
    rows = gen.generate_rectangles(spark, 2000, seed=5).collect()
    assert {r.width for r in rows} == {1.0, 2.0, 3.0, 4.0, 5.0}
    assert {r.height for r in rows} == {float(v) for v in range(1, 21)}
    assert all(0 <= r.x < 10_000 and 0 <= r.y < 10_000 and r.rect_id == f"r{r._id}" for r in rows)


def test_generated_files_do_not_depend_on_partitioning(spark, tmp_path):
    def files(out):
        res = {}
        for root, _, names in os.walk(out):
            for n in names:
                if n.endswith(".txt"):
                    res[os.path.relpath(root, out)] = open(os.path.join(root, n), encoding="utf-8").read()
        return res

    a = str(tmp_path / "a")
    b = str(tmp_path / "b")
    plans.gen_join_files(spark, 120, 30, 3, a)
    spark.conf.set("spark.default.parallelism", "3")
    try:
        plans.gen_join_files(spark, 120, 30, 3, b)
    finally:
        spark.conf.unset("spark.default.parallelism")
    assert files(a) == files(b) and files(a)
    lines = spark.read.option("recursiveFileLookup", "true").text(os.path.join(a, "rects")).collect()
    assert len(lines) == 30


ORACLES = [
    (plans.read_points, io_sql.READ_POINTS_SQL),
    (plans.read_shapes, io_sql.READ_SHAPES_SQL),
    (plans.read_centroids, io_sql.READ_CENTROIDS_SQL),
]


@pytest.mark.parametrize("query,sql", ORACLES, ids=[q.__name__ for q, _ in ORACLES])
def test_matches_reference_sql(spark, sf001, duck, query, sql):
    assert same_rows(query(spark, sf001).collect(), duck.execute(sql).fetchall())
