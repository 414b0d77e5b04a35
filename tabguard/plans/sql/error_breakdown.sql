-- Failed calls per day, endpoint, status and first line of the error, with their share of all calls.
WITH l AS (
  SELECT DISTINCT ON (log_id) CAST(started_at AS DATE) AS day, endpoint, status_code,
         trim(split_part(error, chr(10), 1), ' ' || chr(9) || chr(13)) AS error_head
  FROM request_log
),
t AS (SELECT day, endpoint, count(*) AS n FROM l GROUP BY ALL)
SELECT day, endpoint, status_code, error_head, count(*) AS n_failed, count(*) / any_value(t.n) AS share
FROM l JOIN t USING (day, endpoint) WHERE status_code <> 200
GROUP BY day, endpoint, status_code, error_head
