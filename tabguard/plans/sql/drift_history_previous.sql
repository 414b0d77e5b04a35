-- Each batch's column means against the nearest earlier batch.
WITH wide AS (SELECT batch_id, coalesce(COLUMNS('^(feature_[0-9]+|target)$')::DOUBLE, 'NaN'::DOUBLE) FROM samples),
unpivoted AS (UNPIVOT wide ON COLUMNS('^(feature_[0-9]+|target)$') INTO NAME column_name VALUE v),
long AS (SELECT batch_id, column_name, CASE WHEN isnan(v) THEN NULL ELSE v END AS v FROM unpivoted),
m AS (SELECT batch_id, column_name, avg(v) AS batch_mean FROM long GROUP BY batch_id, column_name),
p AS (
  SELECT batch_id, column_name, batch_mean,
         lag(batch_id) OVER (PARTITION BY column_name ORDER BY batch_id) AS previous_batch_id,
         lag(batch_mean) OVER (PARTITION BY column_name ORDER BY batch_id) AS previous_mean
  FROM m
),
s AS (
  SELECT *, CASE WHEN previous_mean IS NULL OR batch_mean IS NULL THEN NULL
                 WHEN previous_mean = 0 THEN 0.0
                 ELSE abs(batch_mean - previous_mean) / previous_mean END AS drift_score
  FROM p
)
SELECT batch_id, column_name, batch_mean, previous_batch_id, previous_mean, drift_score,
       coalesce(drift_score > 0.1, false) AS drifted
FROM s
