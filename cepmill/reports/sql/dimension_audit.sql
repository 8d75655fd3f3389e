SELECT rule_name, zipcode, count(*) AS offending_rows
FROM (
    SELECT 'null_key' AS rule_name, zipcode FROM invalid_codes WHERE zipcode IS NULL
    UNION ALL SELECT 'repeated_key', zipcode FROM invalid_codes
        QUALIFY count(zipcode) OVER (PARTITION BY zipcode) > 1
    UNION ALL SELECT 'in_both_tables', zipcode FROM invalid_codes
        SEMI JOIN addresses USING (zipcode)
    UNION ALL SELECT 'malformed_key', zipcode FROM stamped_rows
        WHERE zipcode NOT SIMILAR TO '[0-9]{8}'
    UNION ALL SELECT 'no_place', zipcode FROM addresses
        WHERE coalesce(city, '') = '' OR coalesce(state, '') = ''
    UNION ALL SELECT 'no_coordinates', zipcode FROM addresses
        WHERE latitude IS NULL AND longitude IS NULL
    UNION ALL SELECT 'half_coordinates', zipcode FROM addresses
        WHERE (latitude IS NULL) <> (longitude IS NULL)
    UNION ALL SELECT 'outside_country', zipcode FROM addresses
        ANTI JOIN located_rows USING (zipcode)
        WHERE latitude IS NOT NULL AND longitude IS NOT NULL
)
GROUP BY ALL
