WITH prefixes AS (
    SELECT zipcode, left(zipcode, digits) AS prefix
    FROM addresses, range(3, 8) lengths (digits)
    WHERE zipcode SIMILAR TO '[0-9]{8}'
), estimates AS (
    SELECT prefix, count(*) AS donors, median(latitude) AS latitude, median(longitude) AS longitude
    FROM prefixes JOIN located_rows USING (zipcode)
    GROUP BY prefix
)
SELECT DISTINCT ON (zipcode) zipcode, e.prefix, coalesce(donors, 0) AS donors, latitude, longitude
FROM (FROM prefixes ANTI JOIN located_rows USING (zipcode)) p
LEFT JOIN estimates e ON p.prefix = e.prefix
ORDER BY zipcode, length(e.prefix) DESC NULLS LAST
