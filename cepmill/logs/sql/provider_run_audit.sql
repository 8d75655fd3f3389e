WITH numbered AS (
    SELECT
        *,
        row_number() OVER calls AS call_no,
        epoch_us(fetched_at) - lag(epoch_us(fetched_at)) OVER calls AS pause_us
    FROM parsed_responses
    WINDOW calls AS (PARTITION BY run_id ORDER BY fetched_at, response_id)
), streaks AS (
    SELECT
        *,
        call_no - max(if(status = 'error', 0, call_no)) OVER (PARTITION BY run_id ORDER BY call_no)
            AS errors_in_a_row
    FROM numbered
)
SELECT
    run_id,
    min(fetched_at) AS started_at,
    count(*) AS calls,
    count(*) FILTER (status = 'found') AS found,
    count(*) FILTER (status = 'not_found') AS not_found,
    count(*) FILTER (status = 'error') AS errors,
    count(*) FILTER (pause_us < 1000000) AS hasty_calls,
    count(*) FILTER (http_status = 429) AS throttled,
    max(errors_in_a_row) AS longest_error_streak
FROM streaks
GROUP BY run_id
