-- Latest label row per request and its number of distinct label versions.
WITH v AS (SELECT DISTINCT request_id, true_label, labelled_at, label_source FROM outcomes),
r AS (
  SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY labelled_at DESC, true_label DESC NULLS LAST, label_source DESC) AS rn,
         count(*) OVER (PARTITION BY request_id) AS n_versions
  FROM v
)
SELECT request_id, true_label, labelled_at, label_source, n_versions FROM r WHERE rn = 1
