-- The rows of both tables with the instant of their insert.
SELECT
    *,
    timezone('UTC', ingestion_date + if(
        regexp_full_match(ingestion_hour, '([01]\d|2[0-3]):[0-5]\d:[0-5]\d\.\d{6}'),
        ingestion_hour,
        '00:00:00'
    )::TIME) AS ingested_at
FROM (
    SELECT 'address' AS target, * FROM addresses
    UNION ALL BY NAME SELECT 'invalid' AS target, * FROM invalid_codes
)
