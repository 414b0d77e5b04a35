-- One row per request, earliest received_at winning.
SELECT request_id, received_at, client_id, model_version, features, raw_body
FROM (SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY received_at) AS rn FROM requests)
WHERE rn = 1
