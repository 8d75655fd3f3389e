WITH sites AS (
    SELECT point_id, latitude, longitude
    FROM pickup_points
    JOIN located_rows
        ON zipcode = lpad(regexp_replace(cep_number::VARCHAR, '[^0-9]', '', 'g'), 8, '0')
    WHERE left(zipcode, 5) <> '00000'
), pairs AS (
    SELECT zipcode, point_id, 2 * 6371 * asin(sqrt(
        pow(sin(radians(s.latitude - a.latitude) / 2), 2)
        + cos(radians(a.latitude)) * cos(radians(s.latitude))
            * pow(sin(radians(s.longitude - a.longitude) / 2), 2)
    )) AS distance_km
    FROM located_rows a JOIN sites s ON s.latitude BETWEEN a.latitude - 0.05 AND a.latitude + 0.05
)
SELECT
    zipcode, point_id,
    (row_number() OVER (PARTITION BY zipcode ORDER BY round(distance_km * 1e6), point_id))::INTEGER
        AS point_rank,
    distance_km
FROM pairs
WHERE round(distance_km * 1e6) <= 5e6
QUALIFY point_rank <= 3
