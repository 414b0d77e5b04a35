-- Accuracy of model 103 per tenth of its confidence.
WITH r AS (SELECT DISTINCT ON (request_id) request_id, features FROM requests),
latest AS (
  SELECT DISTINCT ON (request_id) request_id, true_label AS actual FROM outcomes
  ORDER BY request_id, labelled_at DESC, true_label DESC NULLS LAST
),
logit AS (
  SELECT r.request_id, l.actual, w.class_label,
         w.intercept + list_sum([w.weights[j] * (r.features[j] - m.scaler_mean[j]) / m.scaler_scale[j] for j in range(1, 21)]) AS l
  FROM r JOIN latest l USING (request_id), models m JOIN model_weights w USING (model_id)
  WHERE m.model_id = 103 AND l.actual IS NOT NULL AND len(r.features) = 20 AND NOT list_bool_or([x IS NULL OR isnan(x) for x in r.features])
),
top AS (SELECT *, max(l) OVER (PARTITION BY request_id) AS most FROM logit),
scored AS (SELECT request_id, any_value(actual) = arg_max(class_label, l) AS correct, 1 / sum(exp(l - most)) AS confidence FROM top GROUP BY request_id),
levels AS (
  SELECT least(floor(confidence * 10), 9)::INTEGER AS level, count(*) AS n_rows, avg(confidence) AS mean_confidence, avg(correct::INTEGER) AS accuracy
  FROM scored GROUP BY 1
)
SELECT *, mean_confidence - accuracy AS gap, sum(abs(mean_confidence - accuracy) * n_rows) OVER () / sum(n_rows) OVER () AS calibration_error FROM levels
