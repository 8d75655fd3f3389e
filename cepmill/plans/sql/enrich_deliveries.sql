SELECT DISTINCT
    delivery_id, d.zipcode, status, a.* EXCLUDE (zipcode, ingestion_date, ingestion_hour)
FROM delivery_statuses d LEFT JOIN addresses a ON d.zipcode = a.zipcode
