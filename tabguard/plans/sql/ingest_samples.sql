-- One clean row per row_id (latest load wins), NaN as NULL, rows with a NULL or unknown label left out.
WITH d AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY row_id ORDER BY loaded_at DESC, batch_id DESC) AS rn FROM samples)
  WHERE rn = 1
)
SELECT row_id, batch_id, event_time, loaded_at,
       CASE WHEN isnan(COLUMNS('^feature_[0-9]+$')) THEN NULL ELSE COLUMNS('^feature_[0-9]+$') END,
       target
FROM d WHERE target IN (0, 1, 2)
