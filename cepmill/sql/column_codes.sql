-- The distinct codes of every column that may be named as a code column.
WITH cells AS (
    SELECT 'deliveries' AS table_name, *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM deliveries) UNPIVOT (cell FOR code_column IN (*))
    UNION ALL SELECT 'accounts', *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM accounts) UNPIVOT (cell FOR code_column IN (*))
    UNION ALL SELECT 'pickup_points', *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM pickup_points) UNPIVOT (cell FOR code_column IN (*))
)
SELECT DISTINCT table_name, code_column, zipcode
FROM (SELECT *, lpad(regexp_replace(cell, '[^0-9]', '', 'g'), 8, '0') AS zipcode FROM cells)
JOIN offered_columns USING (table_name, code_column)
WHERE left(zipcode, 5) <> '00000'
