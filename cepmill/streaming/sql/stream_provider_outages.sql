WITH failures AS (
    SELECT
        *,
        epoch_us(fetched_at) - lag(epoch_us(fetched_at)) OVER in_time > 10000000 AS opens_burst
    FROM parsed_responses
    WHERE status = 'error'
    WINDOW in_time AS (PARTITION BY run_id ORDER BY fetched_at)
), numbered AS (
    SELECT *, count(*) FILTER (opens_burst) OVER (PARTITION BY run_id ORDER BY fetched_at) AS burst
    FROM failures
)
SELECT
    run_id, min(fetched_at) AS started_at, max(fetched_at) AS ended_at,
    count(*) AS errors, count(*) FILTER (http_status = 429) AS throttled
FROM numbered
GROUP BY run_id, burst
HAVING count(*) >= 3
