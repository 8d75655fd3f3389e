WITH spellings AS (
    SELECT
        state, city, count(*) AS address_count,
        trim(regexp_replace(strip_accents(lower(city)), '[[:space:]]+', ' ', 'g'), ' ') AS folded
    FROM addresses
    GROUP BY state, city
)
SELECT
    state, city,
    first_value(city) OVER (PARTITION BY state, folded ORDER BY address_count DESC, city)
        AS canonical_city,
    address_count,
    count(*) OVER (PARTITION BY state, folded) AS variants
FROM spellings
WHERE folded <> ''
