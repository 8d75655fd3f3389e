-- What the dimension says about each code that it holds.
SELECT zipcode, if(zipcode IN (SELECT zipcode FROM addresses), 'resolved', 'invalid') AS status
FROM seen_codes
