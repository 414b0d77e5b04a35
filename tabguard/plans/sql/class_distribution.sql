-- Rows per non-NULL label and the number of labels.
SELECT target, count(*) AS n_rows, count(*) OVER () AS n_classes
FROM samples WHERE target IS NOT NULL GROUP BY target
