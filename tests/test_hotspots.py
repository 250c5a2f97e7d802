import math
import random
from collections import Counter

import pytest

from tessera.operators.components import connected_components
from tessera.operators.hotspots import point_hotspots


@pytest.mark.parametrize("few_links", [0, 1000])
def test_components_of_chains_stars_and_loops(spark, few_links):
    rng = random.Random(2)
    names = [f"n{i:03}" for i in range(300)]
    rng.shuffle(names)
    groups = [names[:150], names[150:200], names[200:203]]
    links = [*zip(groups[0], groups[0][1:]), *((groups[1][0], x) for x in groups[1][1:]), *zip(groups[2], groups[2][1:] + groups[2][:1])]
    links += [(b, a) for a, b in links[:20]] + links[:5] + [("alone", "alone")]
    found = connected_components(spark.createDataFrame(links, "a string, b string").repartition(3), few_links)
    assert {r.node: r.component for r in found.collect()} == {x: min(g) for g in groups for x in g}
    assert found.count() == 203


def _regions(points, cell, share):
    cells = Counter((math.floor(x / cell), math.floor(y / cell)) for x, y in points)
    left, out = {c for c, n in cells.items() if n * share >= len(points)}, []
    while left:
        region, open_ = set(), [min(left)]
        while open_:
            i, j = c = open_.pop()
            if c in left:
                left.remove(c)
                region.add(c)
                open_ += [(i + a, j + b) for a in (-1, 0, 1) for b in (-1, 0, 1)]
        i, j = zip(*region)
        out.append((*min(region), len(region), sum(cells[c] for c in region), min(i) * cell, (max(i) + 1) * cell, min(j) * cell, (max(j) + 1) * cell))
    return sorted(out)


def test_long_winding_chain_is_one_region(spark):
    """A snake of cells through negative and positive coordinates, a ring around a lone cell, and thin ground."""
    snake = [(i, 4 * k) for k in range(-6, 6) for i in range(-40, 40)] + [(39 if k % 2 else -40, 4 * k + s) for k in range(-6, 5) for s in (1, 2, 3)]
    ring = [(100 + a, 100 + b) for a in range(-2, 3) for b in range(-2, 3) if max(abs(a), abs(b)) == 2] + [(100, 100)]
    points = [(10 * i + 0.0, 10 * j + 9.5) for i, j in snake + ring for _ in range(3)] + [(5000.0 + 10 * i, 0.0) for i in range(50)]
    rows = [(k, x, y) for k, (x, y) in enumerate(points)] + [(-1, None, 1.0), (-2, float("nan"), 1.0), (-3, 1.0, float("inf"))]
    frame = spark.createDataFrame(rows, "point_id long, x double, y double")
    share = len(points) // 2
    expected = _regions(points, 10.0, share)
    assert len(expected) == 3 and expected[0][2] == len(set(snake))
    assert sorted(tuple(r) for r in point_hotspots(frame, 10.0, share).collect()) == expected
    twice = point_hotspots(frame.union(frame), 10.0, share).collect()
    assert sorted(tuple(r) for r in twice) == [(*r[:3], 2 * r[3], *r[4:]) for r in expected]
    assert point_hotspots(frame.limit(0)).collect() == []
