-- Request ids that requests, log or labels lost, or that the service judged wrongly.
WITH r AS (
  SELECT request_id, bool_or(features IS NULL OR len(features) <> 20 OR coalesce(list_bool_or([x IS NULL OR isnan(x) for x in features]), false)) AS invalid
  FROM requests GROUP BY request_id
),
c AS (
  SELECT request_id, count(DISTINCT log_id) AS n_calls, bool_or(status_code = 200) AS served, bool_or(status_code IN (400, 422)) AS rejected
  FROM request_log WHERE endpoint = '/predict' AND request_id IS NOT NULL GROUP BY request_id
),
o AS (SELECT DISTINCT request_id, true AS labelled FROM outcomes),
issues AS (
  SELECT request_id,
         CASE WHEN invalid IS NULL THEN 'not_stored' WHEN n_calls IS NULL THEN 'not_logged'
              WHEN invalid AND served THEN 'served_invalid' WHEN NOT invalid AND rejected THEN 'rejected_valid' END AS issue,
         coalesce(n_calls, 0) AS n_calls, coalesce(labelled, false) AS labelled
  FROM r FULL JOIN c USING (request_id) FULL JOIN o USING (request_id)
)
SELECT * FROM issues WHERE issue IS NOT NULL
