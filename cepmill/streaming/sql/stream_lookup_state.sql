WITH calls AS (
    SELECT zipcode, count(*) AS attempts, count(*) FILTER (status = 'error') AS errors
    FROM parsed_responses
    GROUP BY zipcode
)
SELECT
    zipcode, coalesce(status, 'pending') AS status, returned_code, fetched_at AS answered_at,
    attempts, errors
FROM calls LEFT JOIN latest_answers USING (zipcode)
