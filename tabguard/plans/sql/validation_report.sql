-- Every samples_v1 finding in report order with schema validity.
WITH rules AS (SELECT * FROM schema_rules WHERE contract = 'samples_v1' AND enabled AND check_name = 'column' AND column_name IS NOT NULL), wide AS (SELECT batch_id AS _batch, coalesce(COLUMNS('^(row_id|batch_id|feature_[0-9]+|target)$')::DOUBLE, 'NaN'::DOUBLE) FROM samples),
unpivoted AS (UNPIVOT wide ON COLUMNS('^(row_id|batch_id|feature_[0-9]+|target)$') INTO NAME column_name VALUE v),
long AS (SELECT _batch AS batch_id, column_name, CASE WHEN isnan(v) THEN NULL ELSE v END AS v FROM unpivoted),
ordered AS (SELECT *, row_number() OVER (ORDER BY rule_id) - 1 AS ord FROM rules),
cols AS (
  SELECT column_name, ordinal_position - 1 AS ord,
         CASE data_type WHEN 'DOUBLE' THEN 'double' WHEN 'BIGINT' THEN 'bigint' WHEN 'INTEGER' THEN 'int'
                        WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean'
                        WHEN 'TIMESTAMP WITH TIME ZONE' THEN 'timestamp' ELSE lower(data_type) END AS actual
  FROM information_schema.columns WHERE table_name = 'samples'
),
stats AS (
  SELECT r.column_name, r.ord, r.required, r.min_value, r.max_value,
         count(*) FILTER (WHERE l.v IS NULL) AS nulls,
         count(*) FILTER (WHERE l.v < r.min_value) AS below,
         count(*) FILTER (WHERE l.v > r.max_value) AS above
  FROM ordered r JOIN long l USING (column_name) GROUP BY ALL
),
f AS (
  SELECT 0 AS grp, ord, 0 AS side, 'missing' AS "check", column_name, NULL AS expected, NULL AS actual, NULL::BIGINT AS n_violations, 'error' AS severity
  FROM ordered WHERE column_name NOT IN (SELECT column_name FROM cols)
  UNION ALL
  SELECT 1, ord, 0, 'extra', column_name, NULL, NULL, NULL, 'warning' FROM cols WHERE column_name NOT IN (SELECT column_name FROM rules)
  UNION ALL
  SELECT 2, r.ord, 0, 'dtype', r.column_name, r.expected_dtype, c.actual, NULL, 'warning'
  FROM ordered r JOIN cols c USING (column_name)
  WHERE r.expected_dtype IS NOT NULL
    AND CASE r.expected_dtype WHEN 'float64' THEN 'double' WHEN 'float32' THEN 'float' WHEN 'int64' THEN 'bigint'
                              WHEN 'int32' THEN 'int' WHEN 'object' THEN 'string' WHEN 'bool' THEN 'boolean'
                              ELSE r.expected_dtype END <> c.actual
  UNION ALL
  SELECT 3, ord, 0, 'required', column_name, NULL, NULL, nulls, 'warning' FROM stats WHERE required AND nulls > 0
  UNION ALL
  SELECT 4, ord, 0, 'below_min', column_name, min_value::VARCHAR, NULL, below, 'warning' FROM stats WHERE NOT isnan(min_value) AND below > 0
  UNION ALL
  SELECT 4, ord, 1, 'above_max', column_name, max_value::VARCHAR, NULL, above, 'warning' FROM stats WHERE NOT isnan(max_value) AND above > 0
)
SELECT row_number() OVER (ORDER BY grp, ord, side)::INTEGER AS seq, "check", column_name, expected, actual, n_violations, severity,
       count(*) FILTER (WHERE severity = 'error') OVER () = 0 AS schema_valid
FROM f
