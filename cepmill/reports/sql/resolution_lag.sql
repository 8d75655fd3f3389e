WITH waits AS (
    SELECT loaded_at, (epoch_us(ingested_at) - epoch_us(loaded_at)) / 3.6e9 AS wait_hours
    FROM single_deliveries LEFT JOIN (FROM stamped_rows WHERE target = 'address') USING (zipcode)
    WHERE zipcode IS NOT NULL
)
SELECT
    timezone('UTC', loaded_at)::DATE AS loaded_date,
    count(*) FILTER (wait_hours <= 0) AS known_on_arrival,
    count(*) FILTER (wait_hours > 0) AS waited,
    count(*) FILTER (wait_hours IS NULL) AS unresolved,
    avg(wait_hours) FILTER (wait_hours > 0) AS mean_wait_hours,
    max(wait_hours) FILTER (wait_hours > 0) AS max_wait_hours
FROM waits
GROUP BY loaded_date
