-- Prediction calls and failures per hour of started_at, one line per log_id.
WITH l AS (SELECT DISTINCT ON (log_id) * FROM request_log)
SELECT time_bucket(INTERVAL 1 HOUR, started_at AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' AS window_start,
       count(*) AS n_requests, count(*) FILTER (WHERE status_code <> 200) AS n_failed
FROM l WHERE endpoint = '/predict' GROUP BY 1
