SELECT * REPLACE (if(target = 'invalid', '02:30:00.000000', ingestion_hour) AS ingestion_hour)
FROM delivery_inserts
