WITH pairs AS (
    SELECT delivery_id, a.zipcode AS nearest_code, 1000 * 2 * 6371 * asin(sqrt(
        pow(sin(radians(a.latitude - d.latitude) / 2), 2)
        + cos(radians(d.latitude)) * cos(radians(a.latitude))
            * pow(sin(radians(a.longitude - d.longitude) / 2), 2)
    )) AS distance_m
    FROM located_drops d
    JOIN located_rows a ON a.latitude BETWEEN d.latitude - 0.005 AND d.latitude + 0.005
), nearest AS (
    SELECT DISTINCT ON (delivery_id) *
    FROM pairs
    WHERE round(distance_m * 1000) <= 500000
    ORDER BY delivery_id, round(distance_m * 1000), nearest_code
)
SELECT delivery_id, nearest_code, distance_m, coalesce(nearest_code = zipcode, false) AS agrees
FROM located_drops LEFT JOIN nearest USING (delivery_id)
