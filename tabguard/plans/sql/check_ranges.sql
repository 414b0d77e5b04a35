-- Values outside the inclusive samples_v1 bounds, per column and side.
WITH rules AS (SELECT * FROM schema_rules WHERE contract = 'samples_v1' AND enabled AND check_name = 'column' AND column_name IS NOT NULL), wide AS (SELECT batch_id AS _batch, coalesce(COLUMNS('^(row_id|batch_id|feature_[0-9]+|target)$')::DOUBLE, 'NaN'::DOUBLE) FROM samples),
unpivoted AS (UNPIVOT wide ON COLUMNS('^(row_id|batch_id|feature_[0-9]+|target)$') INTO NAME column_name VALUE v),
long AS (SELECT _batch AS batch_id, column_name, CASE WHEN isnan(v) THEN NULL ELSE v END AS v FROM unpivoted),
c AS (
  SELECT r.column_name, r.min_value, r.max_value,
         count(*) FILTER (WHERE l.v < r.min_value) AS below,
         count(*) FILTER (WHERE l.v > r.max_value) AS above
  FROM rules r JOIN long l USING (column_name)
  GROUP BY ALL
)
SELECT 'below_min' AS "check", column_name, min_value AS bound, below AS n_violations, 'warning' AS severity
FROM c WHERE min_value IS NOT NULL AND NOT isnan(min_value) AND below > 0
UNION ALL
SELECT 'above_max', column_name, max_value, above, 'warning'
FROM c WHERE max_value IS NOT NULL AND NOT isnan(max_value) AND above > 0
