"""Reference SQL for the k-means jobs, for DuckDB over ``km_points`` and ``km_seeds``.

Nearest centroid = ``row_number()`` by (squared distance, cluster_id) over all
(point, centroid) pairs; ``kmeans`` is five such steps unrolled, each iteration kept
only while every earlier one had a moved centroid."""

POINTS = "SELECT row_number() OVER () AS rid, point_id, x, y FROM km_points WHERE isfinite(x) AND isfinite(y)"


def _assign(cents: str) -> str:
    return f"""SELECT p.rid, p.point_id, p.x, p.y, c.cluster_id,
        (p.x - c.cx) * (p.x - c.cx) + (p.y - c.cy) * (p.y - c.cy) AS d2,
        row_number() OVER (PARTITION BY p.rid ORDER BY (p.x - c.cx) * (p.x - c.cx) + (p.y - c.cy) * (p.y - c.cy),
                           c.cluster_id) AS rn
      FROM pts p, ({cents}) c WHERE isfinite(c.cx) AND isfinite(c.cy)"""


SEEDS = "SELECT cluster_id, cx, cy FROM km_seeds"

ASSIGN_NEAREST_SQL = f"""
WITH pts AS ({POINTS}), a AS ({_assign(SEEDS)})
SELECT point_id, x, y, cluster_id, sqrt(d2) AS distance FROM a WHERE rn = 1
"""

UPDATE_CENTROIDS_SQL = f"""
WITH pts AS ({POINTS}), a AS ({_assign(SEEDS)})
SELECT cluster_id, avg(x) AS cx, avg(y) AS cy, count(*) AS n FROM a WHERE rn = 1 GROUP BY cluster_id
"""

FLAG_MOVED_SQL = f"""
WITH new AS ({UPDATE_CENTROIDS_SQL})
SELECT n.cluster_id, n.cx, n.cy, n.n,
       NOT (abs(n.cx - s.cx) < 0.001 AND abs(n.cy - s.cy) < 0.001) AS moved
FROM new n JOIN km_seeds s USING (cluster_id)
"""

HAS_CONVERGED_SQL = f"""
SELECT NOT coalesce(bool_or(moved), false) AS converged FROM ({FLAG_MOVED_SQL})
"""


def _kmeans_ctes(iterations: int) -> str:
    parts = [f"pts AS ({POINTS})", f"c0 AS ({SEEDS})"]
    for i in range(1, iterations + 1):
        parts.append(f"a{i} AS ({_assign(f'SELECT * FROM c{i - 1}')})")
        parts.append(f"c{i} AS (SELECT cluster_id, avg(x) AS cx, avg(y) AS cy, count(*) AS n "
                     f"FROM a{i} WHERE rn = 1 GROUP BY cluster_id)")
        parts.append(f"h{i} AS (SELECT CAST({i} AS INTEGER) AS iteration, c.cluster_id, c.cx, c.cy, c.n, "
                     f"NOT (abs(c.cx - o.cx) < 0.001 AND abs(c.cy - o.cy) < 0.001) AS moved "
                     f"FROM c{i} c JOIN c{i - 1} o USING (cluster_id))")
    kept = []
    for i in range(1, iterations + 1):
        cond = " AND ".join(f"(SELECT bool_or(moved) FROM h{j})" for j in range(1, i)) or "TRUE"
        kept.append(f"SELECT * FROM h{i} WHERE {cond}")
    parts.append("hist AS (" + " UNION ALL ".join(kept) + ")")
    return "WITH " + ",\n".join(parts)


KMEANS_SQL = _kmeans_ctes(5) + "\nSELECT iteration, cluster_id, cx, cy, n, moved FROM hist"

_FINAL = "SELECT cluster_id, cx, cy FROM hist WHERE iteration = (SELECT max(iteration) FROM hist)"

KMEANS_LABELS_SQL = (_kmeans_ctes(5) + f", fin AS ({_FINAL}), lab AS ({_assign('SELECT * FROM fin')})"
                     "\nSELECT point_id, cluster_id, sqrt(d2) AS distance FROM lab WHERE rn = 1")

KMEANS_COST_HISTORY_SQL = (
    _kmeans_ctes(5)
    + ", cents AS (SELECT 0 AS iteration, cluster_id, cx, cy FROM km_seeds"
      " UNION ALL SELECT iteration, cluster_id, cx, cy FROM hist),"
      " d AS (SELECT c.iteration, p.rid, min((p.x - c.cx) * (p.x - c.cx) + (p.y - c.cy) * (p.y - c.cy)) AS d2"
      " FROM pts p, cents c WHERE isfinite(c.cx) AND isfinite(c.cy) GROUP BY c.iteration, p.rid)"
      "\nSELECT CAST(c.iteration AS INTEGER) AS iteration, c.clusters, s.cost FROM"
      " (SELECT iteration, count(*) AS clusters FROM cents GROUP BY iteration) c"
      " JOIN (SELECT iteration, sum(d2) AS cost FROM d GROUP BY iteration) s USING (iteration)"
)

KMEANS_CLUSTER_PROFILE_SQL = (
    _kmeans_ctes(5) + f", fin AS ({_FINAL}), lab AS ({_assign('SELECT * FROM fin')})"
    "\nSELECT f.cluster_id, f.cx, f.cy, count(l.rid) AS n, avg(sqrt(l.d2)) AS mean_dist, max(sqrt(l.d2)) AS max_dist"
    " FROM fin f LEFT JOIN (SELECT * FROM lab WHERE rn = 1) l USING (cluster_id)"
    " GROUP BY f.cluster_id, f.cx, f.cy"
)
