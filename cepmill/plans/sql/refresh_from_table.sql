SELECT * FROM delivery_inserts
UNION ALL BY NAME SELECT 'address' AS target, * FROM addresses
UNION ALL BY NAME SELECT 'invalid' AS target, * FROM invalid_codes
