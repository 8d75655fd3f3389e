SELECT
    CASE grouping(state, city) WHEN 0 THEN 'city' WHEN 1 THEN 'state' ELSE 'total' END AS grain,
    state, city,
    count(*) AS address_count,
    count(*) FILTER (street <> '') AS with_street,
    count(*) FILTER (district <> '') AS with_district,
    count(*) FILTER (latitude IS NOT NULL AND longitude IS NOT NULL) AS with_coordinates,
    count(*) FILTER (openstreetmap_flag) AS geocoded,
    avg(openstreetmap_flag::INTEGER) AS geocoded_share
FROM addresses
GROUP BY ROLLUP (state, city)
