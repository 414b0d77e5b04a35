-- Missing share per batch and column against the samples_v1 missing-rate threshold.
WITH wide AS (SELECT batch_id, coalesce(COLUMNS('^(feature_[0-9]+|target)$')::DOUBLE, 'NaN'::DOUBLE) FROM samples),
unpivoted AS (UNPIVOT wide ON COLUMNS('^(feature_[0-9]+|target)$') INTO NAME column_name VALUE v),
long AS (SELECT batch_id, column_name, CASE WHEN isnan(v) THEN NULL ELSE v END AS v FROM unpivoted),
t AS (SELECT threshold FROM schema_rules WHERE contract = 'samples_v1' AND check_name = 'missing_rate' AND enabled)
SELECT batch_id, column_name, count(*) AS n_rows, count(*) FILTER (WHERE v IS NULL) AS n_missing,
       count(*) FILTER (WHERE v IS NULL) / count(*) AS missing_rate,
       count(*) FILTER (WHERE v IS NULL) / count(*) > (SELECT threshold FROM t) AS flagged
FROM long GROUP BY batch_id, column_name
