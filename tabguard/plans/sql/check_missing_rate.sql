-- Missing share of every samples column against the samples_v1 threshold.
WITH wide AS (SELECT coalesce(COLUMNS(*)::VARCHAR, '<missing>') FROM samples),
unpivoted AS (UNPIVOT wide ON COLUMNS(*) INTO NAME column_name VALUE v),
t AS (SELECT threshold FROM schema_rules WHERE contract = 'samples_v1' AND check_name = 'missing_rate' AND enabled),
c AS (SELECT column_name, count(*) FILTER (WHERE v IN ('<missing>', 'nan', 'NaN')) AS n_missing, count(*) AS n FROM unpivoted GROUP BY column_name)
SELECT column_name, n_missing, n_missing / n AS missing_rate, n_missing / n > (SELECT threshold FROM t) AS flagged FROM c
