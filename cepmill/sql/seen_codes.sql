-- The codes in either table of the dimension.
SELECT zipcode FROM addresses
UNION SELECT zipcode FROM invalid_codes WHERE zipcode IS NOT NULL
