WITH RECURSIVE links AS MATERIALIZED (
    SELECT a.zipcode, b.zipcode AS neighbour
    FROM located_rows a
    JOIN located_rows b ON b.latitude BETWEEN a.latitude - 0.002 AND a.latitude + 0.002
    WHERE round(1e6 * 2 * 6371 * asin(sqrt(
        pow(sin(radians(b.latitude - a.latitude) / 2), 2)
        + cos(radians(a.latitude)) * cos(radians(b.latitude))
            * pow(sin(radians(b.longitude - a.longitude) / 2), 2)
    ))) <= 200000
), reached AS (
    -- A cluster's smallest code has no smaller neighbour, so only such codes need to spread.
    SELECT zipcode, zipcode AS seed FROM links GROUP BY zipcode HAVING zipcode = min(neighbour)
    UNION
    SELECT neighbour, seed FROM reached JOIN links USING (zipcode) WHERE neighbour > seed
)
SELECT *, count(*) OVER (PARTITION BY cluster_code) AS cluster_size
FROM (SELECT zipcode, min(seed) AS cluster_code FROM reached GROUP BY zipcode)
