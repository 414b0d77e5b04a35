-- Mean shift of each column from batches before 2026061500 to the rest, signed denominator.
WITH wide AS (SELECT batch_id, coalesce(COLUMNS('^(feature_[0-9]+|target)$')::DOUBLE, 'NaN'::DOUBLE) FROM samples),
unpivoted AS (UNPIVOT wide ON COLUMNS('^(feature_[0-9]+|target)$') INTO NAME column_name VALUE v),
long AS (SELECT batch_id, column_name, CASE WHEN isnan(v) THEN NULL ELSE v END AS v FROM unpivoted),
m AS (
  SELECT column_name,
         avg(v) FILTER (WHERE batch_id < 2026061500) AS baseline_mean,
         avg(v) FILTER (WHERE batch_id >= 2026061500) AS current_mean
  FROM long GROUP BY column_name
),
s AS (
  SELECT *, CASE WHEN baseline_mean IS NULL OR current_mean IS NULL THEN NULL
                 WHEN baseline_mean = 0 THEN 0.0
                 ELSE abs(current_mean - baseline_mean) / baseline_mean END AS drift_score
  FROM m
)
SELECT column_name, baseline_mean, current_mean, drift_score, coalesce(drift_score > 0.1, false) AS drifted FROM s
