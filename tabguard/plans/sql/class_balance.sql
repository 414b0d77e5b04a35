-- Smallest class over largest, rated.
WITH c AS (SELECT target, count(*) AS n FROM samples WHERE target IS NOT NULL GROUP BY target),
a AS (SELECT count(*) AS n_classes, coalesce(min(n), 0)::BIGINT AS min_count, coalesce(max(n), 0)::BIGINT AS max_count FROM c)
SELECT n_classes, min_count, max_count,
       CASE WHEN max_count > 0 THEN min_count / max_count END AS balance_ratio,
       CASE WHEN max_count = 0 THEN NULL
            WHEN min_count / max_count < 0.1 THEN 'highly_imbalanced'
            WHEN min_count / max_count < 0.5 THEN 'moderately_imbalanced'
            ELSE 'balanced' END AS status
FROM a
