-- Samples that break a column rule of contract samples_v2; row_id is never missing and has no bounds.
WITH rows AS (SELECT DISTINCT ON (row_id) * EXCLUDE (event_time, loaded_at) REPLACE (target::DOUBLE AS target) FROM samples),
cells AS (
  SELECT row_id, batch_id, name, CASE WHEN NOT isnan(value) THEN value END AS value
  FROM rows UNPIVOT INCLUDE NULLS (value FOR name IN (COLUMNS(* EXCLUDE (row_id, batch_id))))
),
rules AS (SELECT * FROM schema_rules WHERE contract = 'samples_v2' AND enabled AND check_name = 'column'),
broken AS (
  SELECT row_id, batch_id, unnest([
    CASE WHEN required AND value IS NULL THEN 'missing:' || name END,
    CASE WHEN value < min_value THEN 'below_min:' || name END,
    CASE WHEN value > max_value THEN 'above_max:' || name END]) AS violation
  FROM cells JOIN rules ON column_name = name
)
SELECT row_id, any_value(batch_id) AS batch_id, list(DISTINCT violation ORDER BY violation) AS violations
FROM broken WHERE violation IS NOT NULL GROUP BY row_id
