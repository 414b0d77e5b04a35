-- Labelled requests per actual and predicted class of model 103, empty cells included.
WITH r AS (SELECT DISTINCT ON (request_id) request_id, received_at, features FROM requests),
valid AS (
  SELECT * FROM r WHERE len(features) = 20 AND NOT list_bool_or([x IS NULL OR isnan(x) for x in features])
),
logit AS (
  SELECT v.request_id, v.received_at, w.class_label,
         w.intercept + list_sum(list_transform(range(1, 21), lambda i: w.weights[i] * (v.features[i] - m.scaler_mean[i]) / m.scaler_scale[i])) AS l
  FROM valid v, models m JOIN model_weights w USING (model_id) WHERE m.model_id = 103
),
scored AS (SELECT request_id, any_value(received_at) AS received_at, arg_max(class_label, l) AS predicted FROM logit GROUP BY request_id),
latest AS (
  SELECT DISTINCT ON (request_id) request_id, true_label AS actual FROM outcomes
  ORDER BY request_id, labelled_at DESC, true_label DESC NULLS LAST
),
classes AS (SELECT unnest(class_labels) AS c FROM models WHERE model_id = 103)
SELECT a.c AS actual, p.c AS predicted, count(s.request_id) AS n_rows
FROM classes a CROSS JOIN classes p
LEFT JOIN (scored JOIN latest USING (request_id)) s ON s.actual = a.c AND s.predicted = p.c
GROUP BY a.c, p.c
