-- Scaled, stratified rows of the preprocessing stage.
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
),
z AS (SELECT tl.row_id, tl.split, tl.feature, (tl.x - s.mean) / s.scale AS z FROM tl JOIN scaler s USING (feature)),
w AS (
  SELECT row_id, split,
       max(z) FILTER (WHERE feature = 'feature_0') AS feature_0,
       max(z) FILTER (WHERE feature = 'feature_1') AS feature_1,
       max(z) FILTER (WHERE feature = 'feature_2') AS feature_2,
       max(z) FILTER (WHERE feature = 'feature_3') AS feature_3,
       max(z) FILTER (WHERE feature = 'feature_4') AS feature_4,
       max(z) FILTER (WHERE feature = 'feature_5') AS feature_5,
       max(z) FILTER (WHERE feature = 'feature_6') AS feature_6,
       max(z) FILTER (WHERE feature = 'feature_7') AS feature_7,
       max(z) FILTER (WHERE feature = 'feature_8') AS feature_8,
       max(z) FILTER (WHERE feature = 'feature_9') AS feature_9,
       max(z) FILTER (WHERE feature = 'feature_10') AS feature_10,
       max(z) FILTER (WHERE feature = 'feature_11') AS feature_11,
       max(z) FILTER (WHERE feature = 'feature_12') AS feature_12,
       max(z) FILTER (WHERE feature = 'feature_13') AS feature_13,
       max(z) FILTER (WHERE feature = 'feature_14') AS feature_14,
       max(z) FILTER (WHERE feature = 'feature_15') AS feature_15,
       max(z) FILTER (WHERE feature = 'feature_16') AS feature_16,
       max(z) FILTER (WHERE feature = 'feature_17') AS feature_17,
       max(z) FILTER (WHERE feature = 'feature_18') AS feature_18,
       max(z) FILTER (WHERE feature = 'feature_19') AS feature_19
  FROM z GROUP BY row_id, split
)
SELECT w.row_id, w.split, l.label_index,
       feature_0, feature_1, feature_2, feature_3, feature_4, feature_5, feature_6, feature_7, feature_8, feature_9,
       feature_10, feature_11, feature_12, feature_13, feature_14, feature_15, feature_16, feature_17, feature_18, feature_19
FROM w JOIN (SELECT row_id, target FROM kept) k USING (row_id) JOIN labels l ON l.target = k.target
