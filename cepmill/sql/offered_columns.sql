-- The text and integer columns of the three sources.
SELECT table_name, column_name AS code_column
FROM (
    SELECT 'deliveries' AS table_name, * FROM (DESCRIBE deliveries)
    UNION ALL SELECT 'accounts', * FROM (DESCRIBE accounts)
    UNION ALL SELECT 'pickup_points', * FROM (DESCRIBE pickup_points)
)
WHERE column_type IN ('VARCHAR', 'INTEGER', 'BIGINT')
