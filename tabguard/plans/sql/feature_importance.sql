-- Correct predictions of model 103 with all features, and with each one at its training mean.
WITH r AS (SELECT DISTINCT ON (request_id) request_id, features FROM requests),
latest AS (
  SELECT DISTINCT ON (request_id) request_id, true_label AS actual FROM outcomes
  ORDER BY request_id, labelled_at DESC, true_label DESC NULLS LAST
),
valid AS (
  SELECT request_id, actual, features FROM r JOIN latest USING (request_id)
  WHERE actual IS NOT NULL AND len(features) = 20 AND NOT list_bool_or([x IS NULL OR isnan(x) for x in features])
),
logit AS (
  SELECT v.request_id, v.actual, w.class_label, k.i AS without,
         w.intercept + list_sum([CASE WHEN j = k.i THEN 0 ELSE w.weights[j] * (v.features[j] - m.scaler_mean[j]) / m.scaler_scale[j] END for j in range(1, 21)]) AS l
  FROM valid v, models m JOIN model_weights w USING (model_id), range(0, 21) k(i) WHERE m.model_id = 103
),
best AS (SELECT request_id, without, any_value(actual) = arg_max(class_label, l) AS correct FROM logit GROUP BY request_id, without),
n AS (SELECT without, count_if(correct) AS correct, count(*) AS rows FROM best GROUP BY without)
SELECT 'feature_' || (n.without - 1) AS feature, b.correct AS n_correct, n.correct AS n_correct_without,
       (b.correct - n.correct) / n.rows AS importance,
       (row_number() OVER (ORDER BY (b.correct - n.correct) DESC, n.without))::INTEGER AS rank
FROM n, n b WHERE b.without = 0 AND n.without > 0
