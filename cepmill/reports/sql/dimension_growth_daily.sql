WITH inserts AS (
    SELECT *, timezone('America/Sao_Paulo', ingested_at)::DATE AS local_date FROM stamped_rows
), calendar AS (
    SELECT unnest(generate_series(min(local_date), max(local_date), INTERVAL 1 DAY))::DATE
        AS local_date
    FROM inserts
), daily AS (
    SELECT
        local_date,
        count(*) FILTER (target = 'address') AS new_addresses,
        count(*) FILTER (openstreetmap_flag) AS new_geocoded,
        count(*) FILTER (target = 'invalid') AS new_invalid
    FROM calendar LEFT JOIN inserts USING (local_date)
    GROUP BY local_date
)
SELECT
    *,
    (sum(new_addresses) OVER (ORDER BY local_date))::BIGINT AS total_addresses,
    (sum(new_invalid) OVER (ORDER BY local_date))::BIGINT AS total_invalid
FROM daily
