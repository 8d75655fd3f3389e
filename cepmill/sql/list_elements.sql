-- Every element of every list request.
SELECT
    request_id, received_at, table_origin,
    (generate_subscripts(codes, 1) - 1)::INTEGER AS pos,
    unnest(codes) AS raw_code
FROM routed_requests
WHERE route = 'list'
