-- Requests, matched calls, failures and exact p95 latency of every client.
WITH r AS (SELECT DISTINCT ON (request_id) request_id, client_id, received_at FROM requests),
l AS (SELECT DISTINCT ON (log_id) request_id, status_code, latency_s FROM request_log WHERE endpoint = '/predict'),
c AS (
  SELECT client_id, count(*) AS n_calls, count(*) FILTER (status_code <> 200) AS n_failed,
         quantile_cont(latency_s, 0.95) FILTER (status_code = 200) AS p95_latency
  FROM r JOIN l USING (request_id) GROUP BY client_id
),
q AS (SELECT client_id, count(*) AS n_requests, min(received_at) AS first_seen, max(received_at) AS last_seen FROM r GROUP BY client_id)
SELECT client_id, n_requests, coalesce(n_calls, 0) AS n_calls, coalesce(n_failed, 0) AS n_failed,
       n_failed / n_calls AS failure_rate, p95_latency, first_seen, last_seen
FROM q LEFT JOIN c USING (client_id)
