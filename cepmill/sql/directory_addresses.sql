-- The address that each directory record gives.
SELECT
    r.zipcode,
    nullif(street, 'None') AS street,
    nullif(street_range, 'None') AS street_range,
    nullif(district, 'None') AS district,
    nullif(city, 'None') AS city,
    nullif(state, 'None') AS state,
    try_cast(coalesce(h.latitude::VARCHAR, r.latitude) AS DECIMAL(38, 9)) AS latitude,
    try_cast(coalesce(h.longitude::VARCHAR, r.longitude) AS DECIMAL(38, 9)) AS longitude,
    h.query_text IS NOT NULL AS openstreetmap_flag
FROM directory_queries r LEFT JOIN best_hits h ON r.query_text = h.query_text
WHERE r.zipcode <> 'None'
