-- Whole-row duplicates of the four growing tables.
WITH t AS (
  SELECT 'samples' AS table_name, (SELECT count(*) FROM samples) AS n_rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM samples)) AS n_distinct_rows
  UNION ALL SELECT 'requests', (SELECT count(*) FROM requests), (SELECT count(*) FROM (SELECT DISTINCT * FROM requests))
  UNION ALL SELECT 'request_log', (SELECT count(*) FROM request_log), (SELECT count(*) FROM (SELECT DISTINCT * FROM request_log))
  UNION ALL SELECT 'outcomes', (SELECT count(*) FROM outcomes), (SELECT count(*) FROM (SELECT DISTINCT * FROM outcomes))
)
SELECT table_name, n_rows, n_distinct_rows, n_rows - n_distinct_rows AS n_duplicates FROM t
