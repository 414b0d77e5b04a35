-- Share of current values beyond three baseline standard deviations, per column.
WITH wide AS (SELECT batch_id AS _batch, coalesce(COLUMNS('^(row_id|batch_id|feature_[0-9]+|target)$')::DOUBLE, 'NaN'::DOUBLE) FROM samples),
unpivoted AS (UNPIVOT wide ON COLUMNS('^(row_id|batch_id|feature_[0-9]+|target)$') INTO NAME column_name VALUE v),
long AS (SELECT _batch AS batch_id, column_name, CASE WHEN isnan(v) THEN NULL ELSE v END AS v FROM unpivoted),
b AS (SELECT column_name, avg(v) AS m, stddev_samp(v) AS s FROM long WHERE batch_id < 2026061500 GROUP BY column_name),
c AS (
  SELECT l.column_name, count(l.v) AS n_values,
         CASE WHEN any_value(b.s) IS NULL THEN NULL ELSE count(*) FILTER (WHERE abs(l.v - b.m) > 3 * b.s) END AS n_outliers
  FROM long l JOIN b USING (column_name) WHERE l.batch_id >= 2026061500 GROUP BY l.column_name
)
SELECT column_name, n_values, n_outliers::BIGINT AS n_outliers,
       CASE WHEN n_values > 0 THEN n_outliers / n_values END AS outlier_share,
       coalesce(CASE WHEN n_values > 0 THEN n_outliers / n_values END > 0.05, false) AS flagged
FROM c WHERE column_name NOT IN ('row_id', 'batch_id')
