-- Age of each registered model and the drift of the samples loaded after its training.
WITH now AS (SELECT max(loaded_at) AS as_of FROM samples),
later AS (SELECT model_id, s.* FROM models m LEFT JOIN samples s ON s.loaded_at > m.trained_at),
v AS (
  UNPIVOT (SELECT model_id, COLUMNS('feature_.*') FROM later) ON COLUMNS(* EXCLUDE model_id) INTO NAME feature VALUE value
),
means AS (SELECT model_id, feature, avg(value) AS now_mean FROM v WHERE NOT isnan(value) GROUP BY ALL),
trained AS (SELECT model_id, unnest(feature_names) AS feature, unnest(scaler_mean[:len(feature_names)]) AS mean FROM models),
scores AS (SELECT model_id, CASE WHEN mean = 0 THEN 0 ELSE abs(now_mean - mean) / mean END AS score FROM trained JOIN means USING (model_id, feature))
SELECT m.model_id, m.model_version, m.status, epoch_us(now.as_of) / 86400e6 - epoch_us(m.trained_at) / 86400e6 AS days_since_trained,
       (SELECT count(*) FROM samples s WHERE s.loaded_at > m.trained_at) AS n_samples,
       (SELECT count(*) FROM scores s WHERE s.model_id = m.model_id AND score > 0.1) AS n_drifted,
       coalesce((SELECT avg(score) FROM scores s WHERE s.model_id = m.model_id), 0.0) AS drift_score
FROM models m, now
