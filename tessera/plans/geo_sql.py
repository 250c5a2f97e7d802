"""Reference SQL for the spatial jobs: the plain definitions (range predicates over all
pairs), written for DuckDB over the tables as views.  Tests compare the Spark plans in
``tessera.plans.geo`` with these; the grid join must give exactly the same rows."""

USABLE_POINT = "isfinite(p.x) AND isfinite(p.y)"
USABLE_RECT = "isfinite(r.x) AND isfinite(r.y) AND isfinite(r.width) AND isfinite(r.height) AND r.width >= 0 AND r.height >= 0"
INSIDE = "p.x BETWEEN r.x AND r.x + r.width AND p.y BETWEEN r.y - r.height AND r.y"
IN_WINDOW = ("p.x BETWEEN least(w.x1, w.x2) AND greatest(w.x1, w.x2) "
             "AND p.y BETWEEN least(w.y1, w.y2) AND greatest(w.y1, w.y2)")
TOUCHES_WINDOW = ("r.x <= greatest(w.x1, w.x2) AND r.x + r.width >= least(w.x1, w.x2) "
                  "AND r.y - r.height <= greatest(w.y1, w.y2) AND r.y >= least(w.y1, w.y2)")

RECT_BOUNDS_SQL = """
SELECT rect_id, x, y, width, height, x AS xmin, x + width AS xmax, y - height AS ymin, y AS ymax
FROM geo_rects
"""

POINTS_IN_WINDOW_SQL = f"""
SELECT p.point_id, p.x, p.y FROM geo_points p, query_windows w
WHERE w.window_id = 1 AND {USABLE_POINT} AND {IN_WINDOW}
"""

RECTS_OVERLAPPING_WINDOW_SQL = f"""
SELECT r.rect_id, r.x, r.y, r.width, r.height FROM geo_rects r, query_windows w
WHERE w.window_id = 1 AND {USABLE_RECT} AND {TOUCHES_WINDOW}
"""

SPATIAL_JOIN_SQL = f"""
SELECT r.rect_id, p.point_id, p.x, p.y
FROM geo_points p JOIN geo_rects r ON {INSIDE}
WHERE {USABLE_POINT} AND {USABLE_RECT}
"""

SPATIAL_JOIN_WINDOW_SQL = f"""
SELECT r.rect_id, p.point_id, p.x, p.y
FROM geo_points p JOIN geo_rects r ON {INSIDE} JOIN query_windows w ON w.window_id = 1 AND {IN_WINDOW}
WHERE {USABLE_POINT} AND {USABLE_RECT}
"""

SPATIAL_JOIN_ALL_WINDOWS_SQL = f"""
SELECT w.window_id, r.rect_id, p.point_id, p.x, p.y
FROM geo_points p JOIN geo_rects r ON {INSIDE} JOIN query_windows w ON {IN_WINDOW}
WHERE {USABLE_POINT} AND {USABLE_RECT}
"""

POINTS_PER_RECT_SQL = f"""
WITH rects AS (SELECT DISTINCT ON (rect_id) * FROM geo_rects r WHERE {USABLE_RECT})
SELECT r.rect_id, count(p.point_id) AS n_points
FROM rects r LEFT JOIN geo_points p ON {INSIDE} AND {USABLE_POINT}
GROUP BY r.rect_id
"""

RECTS_PER_POINT_SQL = f"""
WITH pts AS (SELECT DISTINCT ON (point_id) * FROM geo_points p WHERE {USABLE_POINT}),
     rects AS (SELECT DISTINCT ON (rect_id) * FROM geo_rects r WHERE {USABLE_RECT})
SELECT p.point_id, p.x, p.y, count(DISTINCT r.rect_id) AS n_rects
FROM pts p LEFT JOIN rects r ON {INSIDE}
GROUP BY p.point_id, p.x, p.y
"""

POINTS_OUTSIDE_RECTS_SQL = f"""
SELECT p.point_id, p.x, p.y FROM geo_points p
WHERE {USABLE_POINT}
  AND NOT EXISTS (SELECT 1 FROM geo_rects r WHERE {USABLE_RECT} AND {INSIDE})
"""

TOP_RECTS_BY_POINTS_SQL = f"""
WITH counts AS ({POINTS_PER_RECT_SQL})
SELECT CAST(row_number() OVER (ORDER BY n_points DESC, rect_id) AS INTEGER) AS rank, rect_id, n_points
FROM counts ORDER BY n_points DESC, rect_id LIMIT 20
"""

WINDOW_SUMMARY_SQL = f"""
SELECT w.window_id,
  (SELECT count(*) FROM geo_points p WHERE {USABLE_POINT} AND {IN_WINDOW}) AS n_points,
  (SELECT count(*) FROM geo_rects r WHERE {USABLE_RECT} AND {TOUCHES_WINDOW}) AS n_rects,
  (SELECT count(*) FROM geo_points p JOIN geo_rects r ON {INSIDE}
    WHERE {USABLE_POINT} AND {USABLE_RECT} AND {IN_WINDOW}) AS n_pairs
FROM query_windows w
"""

JOIN_PAIR_COUNT_SQL = f"""
SELECT CAST(count(*) AS DOUBLE) AS pairs_est
FROM geo_points p JOIN geo_rects r ON {INSIDE}
WHERE {USABLE_POINT} AND {USABLE_RECT}
"""

REJECT_INVALID_GEOMETRY_SQL = """
SELECT source, row_id, reason FROM (
  SELECT 'geo_points' AS source, CAST(point_id AS VARCHAR) AS row_id,
         CASE WHEN x IS NULL OR y IS NULL THEN 'null'
              WHEN NOT (isfinite(x) AND isfinite(y)) THEN 'not_finite' END AS reason
  FROM geo_points
  UNION ALL
  SELECT 'km_points', CAST(point_id AS VARCHAR),
         CASE WHEN x IS NULL OR y IS NULL THEN 'null'
              WHEN NOT (isfinite(x) AND isfinite(y)) THEN 'not_finite' END
  FROM km_points
  UNION ALL
  SELECT 'geo_rects', rect_id,
         CASE WHEN x IS NULL OR y IS NULL OR width IS NULL OR height IS NULL THEN 'null'
              WHEN NOT (isfinite(x) AND isfinite(y) AND isfinite(width) AND isfinite(height)) THEN 'not_finite'
              WHEN width < 0 OR height < 0 THEN 'negative_extent' END
  FROM geo_rects
) WHERE reason IS NOT NULL
"""

POINT_HOTSPOTS_SQL = """
WITH RECURSIVE cells AS (
  SELECT CAST(floor(x / 100) AS BIGINT) AS i, CAST(floor(y / 100) AS BIGINT) AS j, count(*) AS n
  FROM km_points WHERE isfinite(x) AND isfinite(y) GROUP BY 1, 2
), dense AS (SELECT * FROM cells WHERE n * 5000 >= (SELECT sum(n) FROM cells)),
reach(i, j, ci, cj) AS (
  SELECT i, j, i, j FROM dense
  UNION
  SELECT r.i, r.j, d.i, d.j FROM reach r JOIN dense d ON abs(d.i - r.ci) <= 1 AND abs(d.j - r.cj) <= 1
), first AS (SELECT i, j, min((ci, cj)) AS c FROM reach GROUP BY i, j)
SELECT c[1] AS cell_i, c[2] AS cell_j, count(*) AS n_cells, CAST(sum(n) AS BIGINT) AS n_points,
  min(i) * 100e0 AS xmin, (max(i) + 1) * 100e0 AS xmax, min(j) * 100e0 AS ymin, (max(j) + 1) * 100e0 AS ymax
FROM first JOIN dense USING (i, j) GROUP BY c
"""

NEAREST_RECT_PER_POINT_SQL = f"""
WITH pts AS (SELECT DISTINCT x, y FROM geo_points p WHERE {USABLE_POINT}),
     gaps AS (
       SELECT p.x, p.y, r.rect_id, greatest(r.x - p.x, 0, p.x - (r.x + r.width)) AS dx, greatest(r.y - r.height - p.y, 0, p.y - r.y) AS dy
       FROM pts p, geo_rects r WHERE {USABLE_RECT}
     ),
     best AS (SELECT x, y, min((dx * dx + dy * dy, rect_id)) AS b FROM gaps GROUP BY x, y)
SELECT p.point_id, p.x, p.y, b[2] AS rect_id, sqrt(b[1]) AS distance
FROM geo_points p LEFT JOIN best USING (x, y) WHERE {USABLE_POINT}
"""

RECT_OVERLAPS_SQL = f"""
WITH rects AS (SELECT DISTINCT ON (rect_id) rect_id, x, x + width AS x2, y - height AS y1, y FROM geo_rects r WHERE {USABLE_RECT})
SELECT a.rect_id AS rect_a, b.rect_id AS rect_b,
  (least(a.x2, b.x2) - greatest(a.x, b.x)) * (least(a.y, b.y) - greatest(a.y1, b.y1)) AS shared_area
FROM rects a JOIN rects b ON a.rect_id < b.rect_id AND a.x <= b.x2 AND b.x <= a.x2 AND a.y1 <= b.y AND b.y1 <= a.y
"""
