-- Cumulative latency buckets of successful prediction calls.
WITH l AS (SELECT DISTINCT ON (log_id) * FROM request_log),
ok AS (SELECT latency_s FROM l WHERE endpoint = '/predict' AND status_code = 200),
b AS (SELECT unnest([0.005, 0.01, 0.025, 0.05, 0.075, 0.1, 0.25, 0.5, 0.75, 1.0, 2.5, 5.0, 7.5, 10.0, 'inf'::DOUBLE]) AS le)
SELECT b.le, (SELECT count(*) FROM ok WHERE latency_s <= b.le) AS cumulative_count,
       (SELECT count(*) FROM ok) AS latency_count, (SELECT coalesce(sum(latency_s), 0.0) FROM ok) AS latency_sum
FROM b
