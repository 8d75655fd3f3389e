WITH centres AS (
    SELECT state, city, median(latitude) AS latitude, median(longitude) AS longitude
    FROM located_rows
    WHERE state <> '' AND city <> ''
    GROUP BY state, city
    HAVING count(*) >= 5
), distances AS (
    SELECT zipcode, state, city, openstreetmap_flag, 2 * 6371 * asin(sqrt(
        pow(sin(radians(c.latitude - a.latitude) / 2), 2)
        + cos(radians(a.latitude)) * cos(radians(c.latitude))
            * pow(sin(radians(c.longitude - a.longitude) / 2), 2)
    )) AS distance_km
    FROM located_rows a JOIN centres c USING (state, city)
)
SELECT *, median(distance_km) OVER (PARTITION BY state, city) AS typical_km
FROM distances
QUALIFY distance_km > 10 AND distance_km > 5 * typical_km
