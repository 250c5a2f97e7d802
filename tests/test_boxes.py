"""Nearest boxes, overlapping boxes and zones against plain loops over all pairs."""

import math
import random

import pytest

from tessera.operators import nearest
from tessera.operators.nearest import nearest_boxes
from tessera.operators.overlaps import box_zones, overlapping_boxes
from tests.conftest import same_rows

BOXES = "name string, xmin double, xmax double, ymin double, ymax double"


def _boxes(rng, n, span):
    """Whole numbers, so that edges and corners often touch; some boxes have no width or height, one is very large."""
    out = [("large", -span * 3.0, span * 2.0, 0.0, span * 2.0)]
    for i in range(n):
        x, y = rng.randrange(-span, span), rng.randrange(-span, span)
        out.append((f"r{i}", float(x), float(x + rng.choice([0, 1, 2, 3, 9])), float(y), float(y + rng.choice([0, 1, 2, 8]))))
    return out + [("copy", *out[1][1:])]


def _gap(x, y, box):
    dx, dy = max(box[1] - x, 0, x - box[2]), max(box[3] - y, 0, y - box[4])
    return dx * dx + dy * dy


@pytest.mark.parametrize("cell,large", [(None, False), (None, True), (1.0, False), (0.3, True), (500.0, False)])
def test_nearest_box_near_and_far(spark, cell, large):
    rng = random.Random(7)
    boxes = _boxes(rng, 40, 60)[0 if large else 1:]
    points = [(i, rng.uniform(-90, 90), rng.uniform(-90, 90)) for i in range(80)]
    points += [(100 + i, float(rng.randrange(-60, 60)), float(rng.randrange(-60, 60))) for i in range(60)]
    points += [(200, 1e6, -3e5), (201, -2e6, 0.0), (202, 0.5, 1e5)] + [(300, 5.0, 5.0)] * 3
    expected = []
    for i, x, y in points:
        square, name = min((_gap(x, y, b), b[0]) for b in boxes)
        expected.append((i, x, y, name, math.sqrt(square)))
    p, b = spark.createDataFrame(points, "id long, x double, y double").repartition(3), spark.createDataFrame(boxes, BOXES)
    assert same_rows(nearest_boxes(p, b, "name", cell).collect(), expected)


def test_nearest_without_boxes_or_points(spark):
    p, b = spark.createDataFrame([(1, 2.0, 3.0)], "id long, x double, y double"), spark.createDataFrame([("a", 1.0, 1.0, 1.0, 1.0)], BOXES)
    assert [tuple(r) for r in nearest_boxes(p, b.limit(0), "name").collect()] == [(1, 2.0, 3.0, None, None)]
    assert nearest_boxes(p.limit(0), b, "name").collect() == []
    assert [r.distance for r in nearest_boxes(p, b, "name").collect()] == [math.sqrt(5)]


def test_points_meet_near_boxes_as_bounded_lists(spark, monkeypatch):
    monkeypatch.setattr(nearest, "LIST_BOXES", 4)
    boxes = [(f"r{i:02d}", i / 10, i / 10, 0.0, 0.0) for i in range(10)] + [("copy", 0.3, 0.3, 0.0, 0.0)]
    b = spark.createDataFrame(boxes, BOXES)
    near = spark.createDataFrame([(0, 0, 0, 0), (0, 0, 1, 0)], "qi long, qj long, ci long, cj long")
    twice = b.selectExpr("*", "0L AS ci", "0L AS cj").union(b.selectExpr("*", "1L AS ci", "0L AS cj"))
    assert sorted(len(r.boxes) for r in nearest._box_lists(near, twice, "name").collect()) == [3, 4, 4]
    p = spark.createDataFrame([(i, i / 10, 1.0) for i in range(10)], "id long, x double, y double")
    expected = [(i, i / 10, 1.0, "copy" if i == 3 else f"r{i:02d}", 1.0) for i in range(10)]
    assert same_rows(nearest_boxes(p, b, "name", 5.0).collect(), expected)


def _touch(a, b):
    return a[1] <= b[2] and b[1] <= a[2] and a[3] <= b[4] and b[3] <= a[4]


@pytest.mark.parametrize("cell", [None, 0.5, 400.0])
def test_overlaps_report_each_pair_once(spark, cell):
    boxes = _boxes(random.Random(4), 70, 30)
    expected = []
    for a in boxes:
        for b in boxes:
            if a[0] < b[0] and _touch(a, b):
                expected.append((a[0], b[0], (min(a[2], b[2]) - max(a[1], b[1])) * (min(a[4], b[4]) - max(a[3], b[3]))))
    assert sum(area == 0 for *_, area in expected) > 5
    assert same_rows(overlapping_boxes(spark.createDataFrame(boxes, BOXES), "name", cell).collect(), expected)


def test_zones_join_chains_and_count_points_once(spark):
    rng = random.Random(9)
    boxes = _boxes(rng, 60, 30)[1:]
    boxes += [(f"stair{i:02}", 100.0 + 3 * i, 103.0 + 3 * i, 100.0 + i, 101.0 + i) for i in range(40)]
    points = [(i, float(rng.randrange(-30, 30)), float(rng.randrange(-30, 30))) for i in range(400)] + [(900, 103.0, 101.0)] * 3
    zone = {b[0]: b[0] for b in boxes}
    for _ in boxes:
        for a in boxes:
            for b in boxes:
                if _touch(a, b):
                    zone[a[0]] = zone[b[0]] = min(zone[a[0]], zone[b[0]])
    expected = []
    for z in sorted(set(zone.values())):
        own = [b for b in boxes if zone[b[0]] == z]
        inside = sum(any(_gap(x, y, b) == 0 for b in own) for _, x, y in points)
        expected.append((z, len(own), inside, min(b[1] for b in own), max(b[2] for b in own), min(b[3] for b in own), max(b[4] for b in own)))
    p = spark.createDataFrame(points, "id long, x double, y double")
    assert same_rows(box_zones(p, spark.createDataFrame(boxes, BOXES), "name").collect(), expected)
