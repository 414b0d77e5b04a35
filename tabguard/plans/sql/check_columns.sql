-- Expected columns of samples_v1 that samples lacks, and samples columns it does not expect.
WITH rules AS (SELECT * FROM schema_rules WHERE contract = 'samples_v1' AND enabled AND check_name = 'column' AND column_name IS NOT NULL),
cols AS (SELECT column_name, ordinal_position FROM information_schema.columns WHERE table_name = 'samples')
SELECT 'missing' AS "check", column_name, 'error' AS severity FROM rules WHERE column_name NOT IN (SELECT column_name FROM cols)
UNION ALL
SELECT 'extra', column_name, 'warning' FROM cols WHERE column_name NOT IN (SELECT column_name FROM rules)
