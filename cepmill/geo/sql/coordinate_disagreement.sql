WITH records AS (
    SELECT
        zipcode, query_text,
        try_cast(latitude AS DOUBLE) AS latitude, try_cast(longitude AS DOUBLE) AS longitude
    FROM directory_queries
), pairs AS MATERIALIZED (
    SELECT zipcode, match_rank, 2 * 6371 * asin(sqrt(
        pow(sin(radians(h.latitude - d.latitude) / 2), 2)
        + cos(radians(d.latitude)) * cos(radians(h.latitude))
            * pow(sin(radians(h.longitude - d.longitude) / 2), 2)
    )) AS distance_km
    FROM records d JOIN best_hits h USING (query_text)
    WHERE d.latitude BETWEEN -34 AND 6 AND d.longitude BETWEEN -74 AND -28
        AND h.latitude BETWEEN -34 AND 6 AND h.longitude BETWEEN -74 AND -28
)
SELECT * FROM pairs WHERE distance_km > 1
