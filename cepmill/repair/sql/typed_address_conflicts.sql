WITH compared AS (
    SELECT
        account_id, zipcode,
        t.city AS typed_city, s.city AS stored_city,
        t.state AS typed_state, s.state AS stored_state,
        [
            nullif(
                trim(regexp_replace(strip_accents(lower(part)), '[[:space:]]+', ' ', 'g'), ' '), ''
            )
            FOR part IN [t.city, s.city, t.state, s.state]
        ] AS folded,
        coalesce(folded[1] <> folded[2], false) AS city_differs,
        coalesce(folded[3] <> folded[4], false) AS state_differs
    FROM account_rows t JOIN addresses s USING (zipcode)
)
SELECT * EXCLUDE (folded) FROM compared WHERE city_differs OR state_differs
