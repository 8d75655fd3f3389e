WITH observed AS (
    SELECT zipcode, median(latitude) AS latitude, median(longitude) AS longitude
    FROM located_drops
    GROUP BY zipcode
    HAVING count(*) >= 3
), errors AS (
    SELECT state, openstreetmap_flag, 1000 * 2 * 6371 * asin(sqrt(
        pow(sin(radians(a.latitude - o.latitude) / 2), 2)
        + cos(radians(o.latitude)) * cos(radians(a.latitude))
            * pow(sin(radians(a.longitude - o.longitude) / 2), 2)
    )) AS error_m
    FROM observed o JOIN located_rows a USING (zipcode)
)
SELECT
    state, openstreetmap_flag,
    count(*) AS codes,
    median(error_m) AS median_error_m,
    count(*) FILTER (error_m > 1000) AS over_1km
FROM errors
GROUP BY state, openstreetmap_flag
