-- Error rates of model 103 by the quarters of every two features.
WITH latest AS (
  SELECT DISTINCT ON (request_id) request_id, true_label AS actual FROM outcomes
  ORDER BY request_id, labelled_at DESC, true_label DESC NULLS LAST
),
valid AS (
  SELECT request_id, actual, features FROM (SELECT DISTINCT ON (request_id) * FROM requests) JOIN latest USING (request_id)
  WHERE actual IS NOT NULL AND len(features) = 20 AND NOT list_bool_or([x IS NULL OR isnan(x) for x in features])
),
logit AS (
  SELECT request_id, actual, class_label,
         intercept + list_sum([weights[j] * (features[j] - scaler_mean[j]) / scaler_scale[j] for j in range(1, 21)]) AS l
  FROM valid, models JOIN model_weights USING (model_id) WHERE model_id = 103
),
judged AS (SELECT request_id, any_value(actual) <> arg_max(class_label, l) AS wrong FROM logit GROUP BY request_id),
cells AS (SELECT request_id, i, features[i + 1] AS x FROM valid, range(0, 20) k(i)),
cuts AS (SELECT i, quantile_cont(x, [0.25, 0.5, 0.75]) AS q FROM cells GROUP BY i),
bins AS (SELECT request_id, i, 1 + (x > q[1])::INTEGER + (x > q[2])::INTEGER + (x > q[3])::INTEGER AS bin FROM cells JOIN cuts USING (i)),
slices AS (
  SELECT a.i AS a, a.bin AS bin_a, b.i AS b, b.bin AS bin_b, count(*) AS n_rows, count_if(wrong)::BIGINT AS n_wrong
  FROM bins a JOIN bins b ON a.request_id = b.request_id AND a.i < b.i JOIN judged j ON j.request_id = a.request_id GROUP BY ALL
),
e AS (SELECT count_if(wrong) / count(*) AS e FROM judged)
SELECT 'feature_' || a AS feature_a, bin_a::INTEGER AS bin_a, 'feature_' || b AS feature_b, bin_b::INTEGER AS bin_b, n_rows, n_wrong,
       n_wrong / n_rows AS error_rate, n_wrong / n_rows - e > 4 * sqrt(e * (1 - e) / n_rows) AS weak
FROM slices, e
