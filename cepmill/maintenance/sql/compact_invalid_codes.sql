SELECT DISTINCT ON (zipcode) *, count(*) OVER (PARTITION BY zipcode) AS copies
FROM invalid_codes
WHERE zipcode IS NOT NULL
ORDER BY zipcode, ingestion_date, ingestion_hour, table_origin NULLS LAST
