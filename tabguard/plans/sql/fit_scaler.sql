-- Train-only mean and population std per feature of the preprocessing stage.
WITH d AS (SELECT DISTINCT ON (row_id) * FROM samples),
kept AS (
  SELECT row_id, target, COLUMNS('^feature_[0-9]+$') FROM d
  WHERE target IS NOT NULL AND NOT isnan(coalesce(COLUMNS('^feature_[0-9]+$'), 'NaN'::DOUBLE))
),
quotas AS (
  SELECT target, n_c, floor(n_c * n_test / n) + CASE WHEN row_number() OVER (ORDER BY n_c * n_test / n - floor(n_c * n_test / n) DESC, target)
         <= n_test - sum(floor(n_c * n_test / n)) OVER () THEN 1 ELSE 0 END AS quota
  FROM (SELECT target, count(*) AS n_c FROM kept GROUP BY target) c,
       (SELECT count(*) AS n, ceil(0.2 * count(*)::DOUBLE) AS n_test FROM kept) t
),
ranked AS (
  SELECT k.*, row_number() OVER (PARTITION BY target ORDER BY md5('42:' || row_id::VARCHAR), row_id) AS rk FROM kept k
),
split AS (
  SELECT r.*, CASE WHEN r.rk <= q.quota THEN 'test' ELSE 'train' END AS split FROM ranked r JOIN quotas q USING (target)
),
labels AS (SELECT target, (row_number() OVER (ORDER BY target) - 1)::BIGINT AS label_index FROM (SELECT DISTINCT target FROM samples WHERE target IS NOT NULL)),
tl AS (UNPIVOT (SELECT row_id, split, COLUMNS('^feature_[0-9]+$') FROM split) ON COLUMNS('^feature_[0-9]+$') INTO NAME feature VALUE x),
scaler AS (
  SELECT feature, count(x) FILTER (WHERE split = 'train') AS n_values, avg(x) FILTER (WHERE split = 'train') AS mean,
         CASE WHEN coalesce(stddev_pop(x) FILTER (WHERE split = 'train'), 0) = 0 THEN 1.0 ELSE stddev_pop(x) FILTER (WHERE split = 'train') END AS scale
  FROM tl GROUP BY feature
)
SELECT feature, n_values, mean, scale FROM scaler
