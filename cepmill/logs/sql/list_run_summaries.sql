SELECT
    request_id, total_codes,
    strftime(timezone('UTC', finished_at), '%Y-%m-%d %H:%M:%S') AS end_time,
    (epoch_us(finished_at) - epoch_us(received_at)) / 1e6 AS elapsed_seconds,
    elapsed_seconds / 60 AS elapsed_minutes,
    elapsed_seconds / nullif(total_codes, 0) AS mean_seconds
FROM routed_requests
WHERE route = 'list'
