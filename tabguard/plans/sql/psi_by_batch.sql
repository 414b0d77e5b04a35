-- Population stability index of each batch over the quartile bins of the batch before it.
WITH v AS (
  UNPIVOT (SELECT batch_id, COLUMNS('feature_.*'), target::DOUBLE AS target FROM samples) ON COLUMNS(* EXCLUDE batch_id) INTO NAME column_name VALUE value
),
clean AS (SELECT * FROM v WHERE NOT isnan(value)),
q AS (SELECT batch_id, column_name, quantile_cont(value, [0.25, 0.5, 0.75]) AS q FROM clean GROUP BY ALL),
batches AS (SELECT batch_id, lag(batch_id) OVER (ORDER BY batch_id) AS previous FROM (SELECT DISTINCT batch_id FROM samples)),
names AS (SELECT column_name FROM (DESCRIBE samples) WHERE column_name LIKE 'feature_%' OR column_name = 'target'),
bins AS (
  SELECT c.batch_id, c.column_name, count(*) AS n, q.q,
         [count_if(value <= q.q[1]), count_if(value > q.q[1] AND value <= q.q[2]), count_if(value > q.q[2] AND value <= q.q[3]), count_if(value > q.q[3])] AS k
  FROM clean c JOIN batches b USING (batch_id) JOIN q ON q.batch_id = b.previous AND q.column_name = c.column_name
  GROUP BY ALL
),
psi AS (
  SELECT batch_id, column_name,
         CASE WHEN q[1] <> q[2] AND q[2] <> q[3]
              THEN list_sum(list_transform(k, lambda x: (greatest(x / n, 1e-6) - 0.25) * ln(greatest(x / n, 1e-6) / 0.25))) END AS psi
  FROM bins
)
SELECT batch_id, column_name, previous AS previous_batch_id, psi, coalesce(psi > 0.1, false) AS flagged
FROM batches CROSS JOIN names LEFT JOIN psi USING (batch_id, column_name)
