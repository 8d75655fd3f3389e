WITH daily AS (
    SELECT
        channel, timezone('UTC', created_at)::DATE AS created_date,
        count(DISTINCT delivery_id) AS delivery_count,
        count(DISTINCT delivery_id) FILTER (status IN ('no_code', 'invalid')) AS bad_count
    FROM delivery_statuses
    WHERE created_at IS NOT NULL
    GROUP BY ALL
), compared AS (
    SELECT d.*, sum(b.bad_count) AS bad_before, sum(b.delivery_count) AS all_before
    FROM daily d LEFT JOIN daily b
        ON d.channel IS NOT DISTINCT FROM b.channel
        AND d.created_date - b.created_date BETWEEN 1 AND 14
    GROUP BY ALL
)
SELECT
    channel, created_date, delivery_count, bad_count,
    bad_count / delivery_count AS bad_rate,
    bad_before / all_before AS baseline_rate,
    coalesce(bad_count >= 10 AND bad_count * all_before > 2 * bad_before * delivery_count, false)
        AS spike
FROM compared
