-- The rows that an uncapped refresh from the feed adds to both tables.
SELECT
    if(a.zipcode IS NULL, 'invalid', 'address') AS target,
    c.zipcode,
    a.* EXCLUDE (zipcode),
    if(a.zipcode IS NULL, 'demo.logistics.deliveries', NULL) AS table_origin,
    DATE '2024-01-02' AS ingestion_date, '01:30:00.120000' AS ingestion_hour
FROM delivery_backlog c LEFT JOIN directory_addresses a ON c.zipcode = a.zipcode
