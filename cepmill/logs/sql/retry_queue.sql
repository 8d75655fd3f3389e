SELECT
    zipcode,
    count(*) AS attempts,
    min(fetched_at) AS first_failed_at,
    max(fetched_at) AS last_failed_at,
    last(http_status ORDER BY fetched_at, response_id) AS last_http_status,
    coalesce(zipcode IN (SELECT zipcode FROM invalid_codes), false) AS marked_invalid
FROM parsed_responses ANTI JOIN addresses USING (zipcode)
GROUP BY zipcode
HAVING bool_and(status = 'error')
