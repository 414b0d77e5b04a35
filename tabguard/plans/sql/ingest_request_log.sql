-- One row per log line with the UTC day of its start.
SELECT log_id, request_id, instance, endpoint, started_at, logged_at, status_code, latency_s, model_version, error,
       (started_at AT TIME ZONE 'UTC')::DATE AS day
FROM (SELECT *, row_number() OVER (PARTITION BY log_id ORDER BY logged_at) AS rn FROM request_log)
WHERE rn = 1
