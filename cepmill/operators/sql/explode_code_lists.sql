SELECT
    request_id, pos, table_origin, raw_code,
    raw_code IS NULL OR raw_code IN ('00000000', '\N') AS is_sentinel
FROM list_elements
