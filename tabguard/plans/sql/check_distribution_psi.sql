-- Population stability index of current values over the baseline quartile bins.
WITH wide AS (SELECT batch_id AS _batch, coalesce(COLUMNS('^(row_id|batch_id|feature_[0-9]+|target)$')::DOUBLE, 'NaN'::DOUBLE) FROM samples),
unpivoted AS (UNPIVOT wide ON COLUMNS('^(row_id|batch_id|feature_[0-9]+|target)$') INTO NAME column_name VALUE v),
long AS (SELECT _batch AS batch_id, column_name, CASE WHEN isnan(v) THEN NULL ELSE v END AS v FROM unpivoted),
q AS (
  SELECT column_name, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS q2, quantile_cont(v, 0.75) AS q3
  FROM long WHERE batch_id < 2026061500 AND column_name NOT IN ('row_id', 'batch_id') GROUP BY column_name
),
k AS (SELECT * FROM q WHERE q1 <> q2 AND q2 <> q3),
c AS (
  SELECT k.column_name, count(*) AS n,
         count(*) FILTER (WHERE v <= q1) AS c0, count(*) FILTER (WHERE v > q1 AND v <= q2) AS c1,
         count(*) FILTER (WHERE v > q2 AND v <= q3) AS c2, count(*) FILTER (WHERE v > q3) AS c3
  FROM long l JOIN k USING (column_name) WHERE l.batch_id >= 2026061500 AND l.v IS NOT NULL GROUP BY k.column_name
),
p AS (SELECT column_name, greatest(c0 / n, 1e-6) AS p0, greatest(c1 / n, 1e-6) AS p1, greatest(c2 / n, 1e-6) AS p2, greatest(c3 / n, 1e-6) AS p3 FROM c),
s AS (
  SELECT column_name, (p0 - 0.25) * ln(p0 / 0.25) + (p1 - 0.25) * ln(p1 / 0.25) + (p2 - 0.25) * ln(p2 / 0.25) + (p3 - 0.25) * ln(p3 / 0.25) AS psi FROM p
)
SELECT k.column_name, s.psi, coalesce(s.psi > 0.1, false) AS flagged FROM k LEFT JOIN s USING (column_name)
