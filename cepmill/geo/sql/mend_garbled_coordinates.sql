WITH centres AS (
    SELECT state, city, median(latitude) AS latitude, median(longitude) AS longitude
    FROM located_rows
    WHERE state <> '' AND city <> ''
    GROUP BY state, city
), garbled AS (
    SELECT zipcode, state, city, latitude::DOUBLE AS north, longitude::DOUBLE AS east
    FROM addresses ANTI JOIN located_rows USING (zipcode)
), readings AS (
    SELECT zipcode, state, city, 'swapped' AS slip, east AS latitude, north AS longitude
    FROM garbled
    UNION ALL
    SELECT
        zipcode, state, city, 'lost_point',
        if(abs(north) > 180, north / 10 ** (floor(log10(abs(north))) - tens), north),
        if(abs(east) > 180, east / 10 ** (floor(log10(abs(east))) - 1), east)
    FROM garbled, range(2) sizes (tens)
), measured AS (
    SELECT zipcode, slip, r.latitude, r.longitude, 2 * 6371 * asin(sqrt(
        pow(sin(radians(c.latitude - r.latitude) / 2), 2)
        + cos(radians(r.latitude)) * cos(radians(c.latitude))
            * pow(sin(radians(c.longitude - r.longitude) / 2), 2)
    )) AS city_km
    FROM readings r JOIN centres c USING (state, city)
    WHERE r.latitude BETWEEN -34 AND 6 AND r.longitude BETWEEN -74 AND -28
)
SELECT DISTINCT ON (zipcode) * FROM measured WHERE city_km <= 50 ORDER BY zipcode, city_km, slip
