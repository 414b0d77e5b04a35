-- Request vectors spread into columns; what is absent is NULL.
SELECT DISTINCT ON (request_id) request_id, client_id, received_at,
       features[1] AS feature_0, features[2] AS feature_1, features[3] AS feature_2, features[4] AS feature_3, features[5] AS feature_4,
       features[6] AS feature_5, features[7] AS feature_6, features[8] AS feature_7, features[9] AS feature_8, features[10] AS feature_9,
       features[11] AS feature_10, features[12] AS feature_11, features[13] AS feature_12, features[14] AS feature_13, features[15] AS feature_14,
       features[16] AS feature_15, features[17] AS feature_16, features[18] AS feature_17, features[19] AS feature_18, features[20] AS feature_19
FROM requests
