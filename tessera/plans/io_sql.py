"""Reference SQL for the text readers, for DuckDB over ``text_lines``."""

TOKENS = """SELECT file, line_no, unnest(regexp_split_to_array(text, '[ \\t]+')) AS token FROM text_lines"""

READ_POINTS_SQL = f"""
WITH t AS ({TOKENS}) SELECT CAST(split_part(token, ',', 1) AS DOUBLE) AS x, CAST(split_part(token, ',', 2) AS DOUBLE) AS y
FROM t WHERE file LIKE 'kmeans/p%' AND token <> ''
"""

READ_SHAPES_SQL = f"""
WITH t AS ({TOKENS}),
f AS (SELECT string_split(regexp_replace(token, ',+$', ''), ',') AS a FROM t WHERE file LIKE 'shapes/%' AND token <> '')
SELECT CASE WHEN len(a) = 2 THEN 'point' ELSE 'rect' END AS kind,
       CASE WHEN len(a) = 5 THEN a[1] END AS rect_id,
       CAST(CASE WHEN len(a) = 2 THEN a[1] ELSE a[2] END AS DOUBLE) AS x,
       CAST(CASE WHEN len(a) = 2 THEN a[2] ELSE a[3] END AS DOUBLE) AS y,
       CAST(CASE WHEN len(a) = 5 THEN a[4] END AS DOUBLE) AS width,
       CAST(CASE WHEN len(a) = 5 THEN a[5] END AS DOUBLE) AS height
FROM f WHERE len(a) IN (2, 5)
"""

READ_CENTROIDS_SQL = """
SELECT CAST(line_no - 1 AS INTEGER) AS cluster_id,
       CAST(split_part(trim(text), ',', 1) AS DOUBLE) AS cx, CAST(split_part(trim(text), ',', 2) AS DOUBLE) AS cy
FROM text_lines WHERE file = 'kmeans/seeds.txt'
"""
