-- Missing values in each required samples_v1 column.
WITH rules AS (SELECT * FROM schema_rules WHERE contract = 'samples_v1' AND enabled AND check_name = 'column' AND column_name IS NOT NULL), wide AS (SELECT batch_id AS _batch, coalesce(COLUMNS('^(row_id|batch_id|feature_[0-9]+|target)$')::DOUBLE, 'NaN'::DOUBLE) FROM samples),
unpivoted AS (UNPIVOT wide ON COLUMNS('^(row_id|batch_id|feature_[0-9]+|target)$') INTO NAME column_name VALUE v),
long AS (SELECT _batch AS batch_id, column_name, CASE WHEN isnan(v) THEN NULL ELSE v END AS v FROM unpivoted)
SELECT column_name, count(*) FILTER (WHERE v IS NULL) AS n_violations, 'warning' AS severity
FROM long WHERE column_name IN (SELECT column_name FROM rules WHERE required)
GROUP BY column_name HAVING count(*) FILTER (WHERE v IS NULL) > 0
