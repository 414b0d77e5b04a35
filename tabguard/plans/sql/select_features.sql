-- Feature columns of samples in stored order: all but target and the keys.
SELECT (row_number() OVER (ORDER BY ordinal_position) - 1)::INTEGER AS position, column_name AS feature_name
FROM information_schema.columns
WHERE table_name = 'samples' AND column_name NOT IN ('target', 'row_id', 'batch_id', 'event_time', 'loaded_at')
