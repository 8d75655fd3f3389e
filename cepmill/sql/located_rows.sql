-- The addresses inside the country's box.
SELECT * REPLACE (latitude::VARCHAR::DOUBLE AS latitude, longitude::VARCHAR::DOUBLE AS longitude)
FROM addresses
WHERE latitude BETWEEN -34 AND 6 AND longitude BETWEEN -74 AND -28
