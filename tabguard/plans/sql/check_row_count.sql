-- Rows per batch within the samples_v1 inclusive bounds.
WITH r AS (SELECT min_value, max_value FROM schema_rules WHERE contract = 'samples_v1' AND check_name = 'row_count' AND enabled)
SELECT batch_id, count(*) AS n_rows,
       count(*) >= coalesce((SELECT min_value FROM r), -1e300) AND count(*) <= coalesce((SELECT max_value FROM r), 1e300) AS within_bounds
FROM samples GROUP BY batch_id
