SELECT * FROM addresses
UNION ALL
SELECT *, DATE '2024-01-02', '01:30:00.120000'
FROM directory_addresses ANTI JOIN addresses USING (zipcode)
