WITH asked AS (
    SELECT zipcode, table_origin, received_at, request_id
    FROM routed_requests
    JOIN column_codes USING (table_name, code_column)
    ANTI JOIN seen_codes USING (zipcode)
    UNION ALL
    SELECT raw_code, table_origin, received_at, request_id FROM list_elements
    WHERE raw_code <> 'None'
), codes AS (
    SELECT DISTINCT ON (zipcode) * FROM asked ORDER BY zipcode, received_at, request_id
)
SELECT
    if(a.zipcode IS NULL, 'invalid', 'address') AS target,
    c.zipcode,
    a.* EXCLUDE (zipcode),
    if(a.zipcode IS NULL, nullif(c.table_origin, 'None'), NULL) AS table_origin,
    DATE '2024-01-02' AS ingestion_date, '01:30:00.120000' AS ingestion_hour
FROM codes c LEFT JOIN directory_addresses a ON c.zipcode = a.zipcode
WHERE if(
    a.zipcode IS NULL,
    NOT EXISTS (FROM invalid_codes stored WHERE stored.zipcode = c.zipcode),
    NOT EXISTS (FROM addresses stored WHERE stored.zipcode = c.zipcode)
)
