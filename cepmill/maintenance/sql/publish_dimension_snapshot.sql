SELECT * EXCLUDE (target, table_origin, ingestion_date, ingestion_hour)
FROM stamped_rows
WHERE target = 'address' AND ingested_at < TIMESTAMPTZ '2023-12-01 03:00:00+00'
