SELECT DISTINCT delivery_id, zipcode, status, city, state, latitude, longitude
FROM delivery_statuses LEFT JOIN addresses USING (zipcode)
