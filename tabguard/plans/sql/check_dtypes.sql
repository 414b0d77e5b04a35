-- Present columns whose Spark type differs from the samples_v1 expected type name.
WITH rules AS (SELECT * FROM schema_rules WHERE contract = 'samples_v1' AND enabled AND check_name = 'column' AND column_name IS NOT NULL),
cols AS (
  SELECT column_name,
         CASE data_type WHEN 'DOUBLE' THEN 'double' WHEN 'BIGINT' THEN 'bigint' WHEN 'INTEGER' THEN 'int'
                        WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'FLOAT' THEN 'float'
                        WHEN 'TIMESTAMP WITH TIME ZONE' THEN 'timestamp' ELSE lower(data_type) END AS actual
  FROM information_schema.columns WHERE table_name = 'samples'
)
SELECT r.column_name, r.expected_dtype AS expected, c.actual, 'warning' AS severity
FROM rules r JOIN cols c USING (column_name)
WHERE r.expected_dtype IS NOT NULL
  AND CASE r.expected_dtype WHEN 'float64' THEN 'double' WHEN 'float32' THEN 'float' WHEN 'int64' THEN 'bigint'
                            WHEN 'int32' THEN 'int' WHEN 'object' THEN 'string' WHEN 'bool' THEN 'boolean'
                            ELSE r.expected_dtype END <> c.actual
