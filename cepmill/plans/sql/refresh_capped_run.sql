SELECT * FROM delivery_inserts ORDER BY zipcode LIMIT 2000
