-- The deliveries whose courier position is inside the country's box.
SELECT delivery_id, zipcode, drop_latitude AS latitude, drop_longitude AS longitude
FROM single_deliveries
WHERE drop_latitude BETWEEN -34 AND 6 AND drop_longitude BETWEEN -74 AND -28
