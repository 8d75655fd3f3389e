WITH taken AS (
    SELECT * FROM latest_answers ANTI JOIN seen_codes USING (zipcode)
), records AS (
    SELECT DISTINCT ON (returned_code) * REPLACE (returned_code AS zipcode)
    FROM taken
    WHERE status = 'found' AND returned_code NOT IN (SELECT zipcode FROM addresses)
    ORDER BY returned_code, fetched_at DESC, response_id DESC
), geocoded AS (
    SELECT
        r.zipcode,
        nullif(street, 'None') AS street,
        nullif(street_range, 'None') AS street_range,
        nullif(district, 'None') AS district,
        nullif(city, 'None') AS city,
        nullif(state, 'None') AS state,
        try_cast(coalesce(h.latitude::VARCHAR, r.latitude) AS DECIMAL(38, 9)) AS latitude,
        try_cast(coalesce(h.longitude::VARCHAR, r.longitude) AS DECIMAL(38, 9)) AS longitude,
        h.query_text IS NOT NULL AS openstreetmap_flag
    FROM records r LEFT JOIN best_hits h ON h.query_text = concat(r.zipcode, ' ', street, ' ', city)
), added AS (
    SELECT 'address' AS target, * FROM geocoded
    UNION ALL BY NAME SELECT 'invalid' AS target, zipcode FROM taken WHERE status = 'not_found'
)
SELECT
    *, NULL::VARCHAR AS table_origin,
    DATE '2024-01-02' AS ingestion_date, '01:30:00.120000' AS ingestion_hour
FROM added
WHERE zipcode <> 'None'
