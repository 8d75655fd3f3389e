WITH RECURSIVE latest_hits AS (
    SELECT DISTINCT ON (zipcode) zipcode, returned_code AS next_code
    FROM parsed_responses
    WHERE status = 'found'
    ORDER BY zipcode, fetched_at DESC, response_id DESC
), links AS (
    SELECT * FROM latest_hits WHERE zipcode <> next_code
), chains AS (
    -- Walking backwards from the ends never enters a circle.
    SELECT zipcode, next_code AS final_code, 1 AS hops
    FROM links
    WHERE next_code NOT IN (SELECT zipcode FROM links)
    UNION ALL
    SELECT links.zipcode, final_code, hops + 1 FROM links JOIN chains ON next_code = chains.zipcode
)
SELECT zipcode, next_code, final_code, hops, final_code IS NULL AS circular
FROM links LEFT JOIN chains USING (zipcode)
