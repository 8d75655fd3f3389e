WITH stored AS (SELECT DISTINCT * FROM postal_directory),
answered AS (
    SELECT zipcode, street, street_range, district, city, state, latitude, longitude
    FROM latest_answers
    WHERE returned_code = zipcode
)
SELECT *, 'kept' AS outcome FROM stored ANTI JOIN latest_answers USING (zipcode)
UNION ALL SELECT *, 'kept' FROM (FROM answered INTERSECT FROM stored)
UNION ALL
SELECT *, if(zipcode IN (SELECT zipcode FROM stored), 'updated', 'inserted')
FROM (FROM answered EXCEPT FROM stored)
