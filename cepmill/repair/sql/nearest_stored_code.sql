WITH unresolved AS (
    SELECT DISTINCT zipcode FROM delivery_statuses WHERE status IN ('invalid', 'pending')
)
SELECT DISTINCT ON (u.zipcode)
    u.zipcode, a.zipcode AS nearest_code, abs(a.zipcode::INTEGER - u.zipcode::INTEGER) AS gap,
    city, state
FROM unresolved u
LEFT JOIN (FROM addresses WHERE zipcode SIMILAR TO '[0-9]{8}') a
    ON left(u.zipcode, 5) = left(a.zipcode, 5)
ORDER BY u.zipcode, gap, nearest_code
