-- The codes of the feed that were never looked up.
SELECT zipcode, count(*) AS source_rows
FROM delivery_rows ANTI JOIN seen_codes USING (zipcode)
WHERE zipcode IS NOT NULL
GROUP BY zipcode
