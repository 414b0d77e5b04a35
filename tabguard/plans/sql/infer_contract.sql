-- One rule per column of the samples, from the batches before 2026061500.
WITH history AS (SELECT * FROM samples WHERE batch_id < 2026061500),
types AS (
  SELECT column_name, CASE data_type WHEN 'DOUBLE' THEN 'float64' WHEN 'BIGINT' THEN 'int64' ELSE 'timestamp' END AS expected_dtype
  FROM duckdb_columns() WHERE table_name = 'samples'
),
cells AS (
  SELECT name, CASE WHEN NOT isnan(value) THEN value END AS value
  FROM (SELECT COLUMNS(* EXCLUDE (event_time, loaded_at))::DOUBLE, epoch(event_time) AS event_time, epoch(loaded_at) AS loaded_at FROM history)
  UNPIVOT INCLUDE NULLS (value FOR name IN (COLUMNS(*)))
),
stats AS (
  SELECT name, count(*) = count(value) AS required, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.75) AS q3, min(value) AS low, max(value) AS high
  FROM cells GROUP BY name
)
SELECT column_name, expected_dtype, coalesce(required, false) AS required,
       CASE WHEN column_name = 'target' THEN low WHEN column_name LIKE 'feature_%' THEN q1 - 3 * (q3 - q1) END AS min_value,
       CASE WHEN column_name = 'target' THEN high WHEN column_name LIKE 'feature_%' THEN q3 + 3 * (q3 - q1) END AS max_value
FROM types LEFT JOIN stats ON name = column_name
