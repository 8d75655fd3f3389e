SELECT
    timezone('UTC', date_trunc('hour', timezone('UTC', created_at))) AS hour_start,
    channel,
    count(*) AS source_rows,
    count(*) FILTER (status = 'no_code') AS no_code,
    count(*) FILTER (status = 'resolved') AS resolved,
    count(*) FILTER (status = 'invalid') AS invalid,
    count(*) FILTER (status = 'pending') AS pending
FROM delivery_statuses
WHERE created_at IS NOT NULL
GROUP BY hour_start, channel
