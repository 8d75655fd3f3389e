-- The main code column of all three sources, raw and clean.
WITH raw AS (
    SELECT 'deliveries' AS source_name, postal_code AS raw_code FROM deliveries
    UNION ALL SELECT 'accounts', cep FROM accounts
    UNION ALL SELECT 'pickup_points', cep_number::VARCHAR FROM pickup_points
)
SELECT * REPLACE (CASE WHEN left(zipcode, 5) <> '00000' THEN zipcode END AS zipcode)
FROM (SELECT *, lpad(regexp_replace(raw_code, '[^0-9]', '', 'g'), 8, '0') AS zipcode FROM raw)
