WITH monthly AS (
    SELECT
        table_origin, date_trunc('month', ingestion_date)::DATE AS month_start,
        count(*) AS entries, count(DISTINCT zipcode) AS distinct_codes
    FROM invalid_codes
    GROUP BY ALL
)
SELECT
    *,
    (sum(entries) OVER (PARTITION BY table_origin ORDER BY month_start))::BIGINT AS running_entries,
    entries / sum(entries) OVER (PARTITION BY month_start) AS month_share,
    (rank() OVER (PARTITION BY month_start ORDER BY entries DESC))::INTEGER AS month_rank
FROM monthly
