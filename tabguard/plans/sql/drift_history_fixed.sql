-- Each batch's column means against the first batch.
WITH wide AS (SELECT batch_id, coalesce(COLUMNS('^(feature_[0-9]+|target)$')::DOUBLE, 'NaN'::DOUBLE) FROM samples),
unpivoted AS (UNPIVOT wide ON COLUMNS('^(feature_[0-9]+|target)$') INTO NAME column_name VALUE v),
long AS (SELECT batch_id, column_name, CASE WHEN isnan(v) THEN NULL ELSE v END AS v FROM unpivoted),
m AS (SELECT batch_id, column_name, avg(v) AS batch_mean FROM long GROUP BY batch_id, column_name),
b AS (SELECT column_name, batch_mean AS baseline_mean FROM m WHERE batch_id = (SELECT min(batch_id) FROM samples)),
s AS (
  SELECT m.batch_id, m.column_name, m.batch_mean, b.baseline_mean,
         CASE WHEN b.baseline_mean IS NULL OR m.batch_mean IS NULL THEN NULL
              WHEN b.baseline_mean = 0 THEN 0.0
              ELSE abs(m.batch_mean - b.baseline_mean) / b.baseline_mean END AS drift_score
  FROM m LEFT JOIN b USING (column_name)
)
SELECT batch_id, column_name, batch_mean, baseline_mean, drift_score, coalesce(drift_score > 0.1, false) AS drifted FROM s
