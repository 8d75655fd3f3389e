WITH trips AS (
    SELECT
        s.state AS sender_state, t.state AS destination_state, [s.zipcode, t.zipcode] AS route,
        2 * 6371 * asin(sqrt(
            pow(sin(radians(t.latitude - s.latitude) / 2), 2)
            + cos(radians(s.latitude)) * cos(radians(t.latitude))
                * pow(sin(radians(t.longitude - s.longitude) / 2), 2)
        )) AS km
    FROM single_deliveries d
    JOIN located_rows s ON s.zipcode = lpad(regexp_replace(sender_code, '[^0-9]', '', 'g'), 8, '0')
    JOIN located_rows t ON t.zipcode = d.zipcode
    WHERE left(s.zipcode, 5) <> '00000'
)
SELECT
    sender_state, destination_state,
    count(*) AS delivery_count, count(DISTINCT route) AS routes,
    avg(km) AS mean_km, max(km) AS max_km
FROM trips
GROUP BY sender_state, destination_state
