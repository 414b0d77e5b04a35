-- Daily means of valid request vectors against the samples' feature means.
WITH wide AS (SELECT coalesce(COLUMNS('^feature_[0-9]+$')::DOUBLE, 'NaN'::DOUBLE) FROM samples),
unpivoted AS (UNPIVOT wide ON COLUMNS('^feature_[0-9]+$') INTO NAME column_name VALUE v),
base AS (
  SELECT column_name, avg(CASE WHEN isnan(v) THEN NULL ELSE v END) AS baseline_mean
  FROM unpivoted GROUP BY column_name
),
valid AS (
  SELECT DISTINCT ON (request_id) request_id, received_at, features FROM requests
  WHERE len(features) = 20 AND NOT list_bool_or([x IS NULL OR isnan(x) for x in features])
),
e AS (
  SELECT (received_at AT TIME ZONE 'UTC')::DATE AS day, 'feature_' || (i - 1)::VARCHAR AS column_name, features[i] AS x
  FROM valid, range(1, 21) t(i)
),
c AS (SELECT day, column_name, count(*) AS n_requests, avg(x) AS current_mean FROM e GROUP BY ALL),
s AS (
  SELECT c.*, base.baseline_mean,
         CASE WHEN base.baseline_mean IS NULL OR current_mean IS NULL THEN NULL
              WHEN base.baseline_mean = 0 THEN 0.0
              ELSE abs(current_mean - base.baseline_mean) / base.baseline_mean END AS drift_score
  FROM c JOIN base USING (column_name)
)
SELECT day, column_name, n_requests, current_mean, baseline_mean, drift_score, coalesce(drift_score > 0.1, false) AS drifted FROM s
