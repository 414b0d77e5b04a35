-- Any drifted column and the mean non-NULL score of the signed column drift.
WITH wide AS (SELECT batch_id, coalesce(COLUMNS('^(feature_[0-9]+|target)$')::DOUBLE, 'NaN'::DOUBLE) FROM samples),
unpivoted AS (UNPIVOT wide ON COLUMNS('^(feature_[0-9]+|target)$') INTO NAME column_name VALUE v),
long AS (SELECT batch_id, column_name, CASE WHEN isnan(v) THEN NULL ELSE v END AS v FROM unpivoted),
m AS (
  SELECT column_name,
         avg(v) FILTER (WHERE batch_id < 2026061500) AS b,
         avg(v) FILTER (WHERE batch_id >= 2026061500) AS c
  FROM long GROUP BY column_name
),
s AS (
  SELECT CASE WHEN b IS NULL OR c IS NULL THEN NULL WHEN b = 0 THEN 0.0 ELSE abs(c - b) / b END AS score FROM m
)
SELECT coalesce(bool_or(coalesce(score > 0.1, false)), false) AS drift_detected,
       coalesce(avg(score), 0.0) AS drift_score,
       count(score) AS n_scored
FROM s
