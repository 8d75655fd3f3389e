WITH placed AS (
    SELECT
        zipcode,
        trim(regexp_replace(strip_accents(lower(state)), '[[:space:]]+', ' ', 'g'), ' ')
            AS state_key,
        trim(regexp_replace(strip_accents(lower(city)), '[[:space:]]+', ' ', 'g'), ' ')
            AS city_key
    FROM addresses
    WHERE zipcode SIMILAR TO '[0-9]{8}' AND state_key <> '' AND city_key <> ''
), marked AS (
    SELECT
        *,
        [state_key, city_key] IS DISTINCT FROM lag([state_key, city_key]) OVER (ORDER BY zipcode)
            AS opens_range
    FROM placed
)
SELECT
    min(zipcode) AS first_code, max(zipcode) AS last_code, state_key, city_key,
    count(*) AS address_count
FROM (SELECT *, sum(opens_range::INTEGER) OVER (ORDER BY zipcode) AS range_no FROM marked)
GROUP BY range_no, state_key, city_key
