WITH codes AS (
    SELECT
        source_name, zipcode, count(*) AS source_rows,
        row_number() OVER (PARTITION BY source_name ORDER BY zipcode) <= 2000 AS within_cap
    FROM source_values
    WHERE zipcode IS NOT NULL
    GROUP BY source_name, zipcode
), pending AS (
    SELECT
        *,
        row_number() OVER (PARTITION BY source_name ORDER BY zipcode)
            <= count(*) FILTER (within_cap) OVER (PARTITION BY source_name) // 100 * 100 AS sent
    FROM codes ANTI JOIN seen_codes USING (zipcode)
)
SELECT
    source_name,
    if(sent, 'looked_up', if(within_cap, 'short_batch', 'beyond_cap')) AS fate,
    count(*) AS codes,
    sum(source_rows)::BIGINT AS source_rows
FROM pending
GROUP BY ALL
