-- Every distinct request scored with linear model 103: softmax over scaled features.
WITH r AS (SELECT DISTINCT ON (request_id) * FROM requests),
m AS (SELECT * FROM models WHERE model_id = 103),
w AS (SELECT class_label, intercept, weights FROM model_weights WHERE model_id = 103),
checked AS (
  SELECT request_id, features,
         CASE WHEN features IS NULL THEN 'undecodable'
              WHEN len(features) <> 20 THEN 'wrong_length'
              WHEN list_bool_or([x IS NULL OR isnan(x) for x in features]) THEN 'null_value' END AS error
  FROM r
),
z AS (
  SELECT c.request_id, list_transform(range(1, 21), lambda i: (c.features[i] - m.scaler_mean[i]) / m.scaler_scale[i]) AS z
  FROM checked c, m WHERE c.error IS NULL
),
logit AS (
  SELECT z.request_id, w.class_label,
         w.intercept + list_sum(list_transform(range(1, 21), lambda i: w.weights[i] * z.z[i])) AS l
  FROM z, w
),
p AS (
  SELECT request_id, class_label, exp(l - max(l) OVER (PARTITION BY request_id)) AS e FROM logit
),
probs AS (
  SELECT request_id, list(e / s ORDER BY class_label) AS probability,
         max(e / s) AS confidence, arg_max(class_label, e / s) AS best
  FROM (SELECT *, sum(e) OVER (PARTITION BY request_id) AS s FROM p) GROUP BY request_id
)
SELECT c.request_id,
       list_position(pr.probability, pr.confidence) - 1 + 0 AS prediction,
       pr.probability, pr.confidence, c.error
FROM checked c LEFT JOIN probs pr USING (request_id)
