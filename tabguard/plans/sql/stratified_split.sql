-- Exact per-class test quotas over distinct labelled rows, ordered by md5('42:' || row_id).
WITH kept AS (SELECT DISTINCT ON (row_id) row_id, target FROM samples WHERE target IS NOT NULL),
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
)
SELECT row_id, target, split FROM split
