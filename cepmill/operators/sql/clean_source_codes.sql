SELECT
    delivery_id,
    lpad(digits, 8, '0') AS zipcode,
    CASE
        WHEN postal_code IS NULL OR postal_code IN ('00000000', '\N') THEN 'sentinel'
        WHEN zipcode LIKE '00000%' THEN 'zero_prefix'
        WHEN length(digits) > 8 THEN 'cut'
        WHEN length(digits) < 8 THEN 'padded'
        ELSE 'whole'
    END AS verdict,
    verdict NOT IN ('sentinel', 'zero_prefix') AS kept
FROM (SELECT *, regexp_replace(postal_code, '[^0-9]', '', 'g') AS digits FROM deliveries)
