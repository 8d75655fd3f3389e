WITH placed AS (
    SELECT
        a.*,
        h.query_text IS NOT NULL AS upgraded,
        try_cast(h.latitude::VARCHAR AS DECIMAL(38, 9)) AS hit_latitude,
        try_cast(h.longitude::VARCHAR AS DECIMAL(38, 9)) AS hit_longitude
    FROM addresses a LEFT JOIN best_hits h
        ON h.query_text = if(openstreetmap_flag, NULL, concat(zipcode, ' ', street, ' ', city))
)
SELECT * EXCLUDE (hit_latitude, hit_longitude) REPLACE (
    if(upgraded, hit_latitude, latitude) AS latitude,
    if(upgraded, hit_longitude, longitude) AS longitude,
    openstreetmap_flag OR upgraded AS openstreetmap_flag
)
FROM placed
