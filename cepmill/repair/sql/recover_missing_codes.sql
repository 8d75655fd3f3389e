WITH uncoded AS (
    SELECT delivery_id, account_id, note FROM single_deliveries WHERE zipcode IS NULL
), noted AS (
    -- With everything but digits, dots and hyphens blanked, \b marks the ends of a run of digits.
    SELECT delivery_id, regexp_extract_all(
        regexp_replace(note, '[^0-9.-]', ' ', 'g'), '\b\d{2}\.?\d{3}-?\d{3}\b'
    ) AS mentions
    FROM uncoded
), options AS (
    SELECT
        delivery_id, 'note' AS found_in, generate_subscripts(mentions, 1) AS place,
        translate(unnest(mentions), '.-', '') AS zipcode
    FROM noted
    UNION ALL
    SELECT delivery_id, 'account', NULL, zipcode FROM uncoded JOIN account_rows USING (account_id)
), chosen AS (
    SELECT DISTINCT ON (delivery_id) *
    FROM options SEMI JOIN addresses USING (zipcode)
    WHERE left(zipcode, 5) <> '00000'
    ORDER BY delivery_id, place NULLS LAST
)
SELECT delivery_id, zipcode, coalesce(found_in, 'none') AS found_in
FROM uncoded LEFT JOIN chosen USING (delivery_id)
