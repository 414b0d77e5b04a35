-- Per distinct request: expected and received vector lengths and the first error.
WITH r AS (SELECT DISTINCT ON (request_id) * FROM requests)
SELECT request_id, 20::INTEGER AS expected_length, len(features)::INTEGER AS received_length,
       CASE WHEN features IS NULL THEN 'undecodable'
            WHEN len(features) <> 20 THEN 'wrong_length'
            WHEN list_bool_or([x IS NULL OR isnan(x) for x in features]) THEN 'null_value' END AS error
FROM r
