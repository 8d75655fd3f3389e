WITH rechecked AS (
    SELECT
        zipcode,
        count(*) AS entries,
        CASE
            WHEN zipcode IN (SELECT zipcode FROM addresses) THEN 'already_stored'
            WHEN zipcode IN (SELECT zipcode FROM postal_directory) THEN 'restored'
            ELSE 'still_invalid'
        END AS outcome
    FROM invalid_codes
    WHERE zipcode IS NOT NULL
    GROUP BY zipcode
)
SELECT
    r.zipcode, outcome, if(outcome = 'still_invalid', 0, entries) AS removed_rows,
    a.* EXCLUDE (zipcode)
FROM rechecked r
LEFT JOIN directory_addresses a ON a.zipcode = if(outcome = 'restored', r.zipcode, NULL)
