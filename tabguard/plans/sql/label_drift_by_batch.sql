-- Class shares per batch over all labels, and their change from the previous batch.
WITH batches AS (SELECT DISTINCT batch_id FROM samples),
labels AS (SELECT DISTINCT target FROM samples WHERE target IS NOT NULL),
c AS (SELECT batch_id, target, count(*) AS n FROM samples WHERE target IS NOT NULL GROUP BY ALL),
g AS (
  SELECT b.batch_id, l.target, coalesce(c.n, 0)::BIGINT AS n_rows
  FROM batches b CROSS JOIN labels l LEFT JOIN c ON c.batch_id = b.batch_id AND c.target = l.target
),
s AS (
  SELECT *, CASE WHEN sum(n_rows) OVER (PARTITION BY batch_id) > 0
                 THEN n_rows / sum(n_rows) OVER (PARTITION BY batch_id) END AS share
  FROM g
)
SELECT batch_id, target, n_rows, share,
       lag(share) OVER (PARTITION BY target ORDER BY batch_id) AS previous_share,
       share - lag(share) OVER (PARTITION BY target ORDER BY batch_id) AS share_change
FROM s
