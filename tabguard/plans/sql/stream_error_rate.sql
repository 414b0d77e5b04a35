-- Five-minute failure rates of prediction calls with the spike alert.
WITH l AS (SELECT DISTINCT ON (log_id) * FROM request_log),
c AS (
  SELECT time_bucket(INTERVAL 5 MINUTE, started_at AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' AS window_start,
         count(*) AS n_calls, count(*) FILTER (WHERE status_code <> 200) AS n_failed
  FROM l WHERE endpoint = '/predict' GROUP BY 1
)
SELECT window_start, n_calls, n_failed, n_failed / n_calls AS error_rate, n_failed / n_calls > 0.05 AND n_calls >= 20 AS alert FROM c
