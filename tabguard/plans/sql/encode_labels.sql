-- Distinct non-NULL labels ranked in ascending order.
SELECT target AS label, (row_number() OVER (ORDER BY target) - 1)::BIGINT AS label_index
FROM (SELECT DISTINCT target FROM samples WHERE target IS NOT NULL)
