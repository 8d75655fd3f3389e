WITH listed AS (
    SELECT raw_code AS zipcode, count(DISTINCT request_id) AS requests
    FROM list_elements
    WHERE raw_code <> 'None'
    GROUP BY raw_code
)
SELECT
    zipcode, requests, returned_code,
    CASE
        WHEN zipcode IN (SELECT zipcode FROM addresses) THEN 'stored'
        WHEN returned_code IN (SELECT zipcode FROM addresses) THEN 'stored_as_other'
        WHEN returned_code IS NOT NULL THEN 'address_unwritten'
        WHEN zipcode IN (SELECT zipcode FROM invalid_codes) THEN 'invalid'
        WHEN status IS NOT NULL THEN 'invalid_unwritten'
        WHEN zipcode IN (SELECT zipcode FROM directory_responses) THEN 'failed'
        ELSE 'never_asked'
    END AS outcome
FROM listed LEFT JOIN latest_answers USING (zipcode)
