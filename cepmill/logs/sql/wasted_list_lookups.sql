WITH classified AS (
    SELECT
        table_origin,
        CASE
            WHEN NOT coalesce(raw_code SIMILAR TO '[0-9]{8}', false) THEN 'malformed'
            WHEN raw_code LIKE '00000%' THEN 'malformed'
            WHEN raw_code IN (FROM seen_codes) THEN 'known'
            WHEN row_number() OVER listings > 1 THEN 'repeated'
            ELSE 'needed'
        END AS kind
    FROM list_elements
    WINDOW listings AS (PARTITION BY raw_code ORDER BY received_at, request_id, pos)
)
SELECT
    table_origin,
    count(*) AS elements,
    count(*) FILTER (kind = 'malformed') AS malformed,
    count(*) FILTER (kind = 'known') AS known,
    count(*) FILTER (kind = 'repeated') AS repeated,
    count(*) FILTER (kind = 'needed') AS needed
FROM classified
GROUP BY table_origin
