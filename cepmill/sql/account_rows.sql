-- Every account with its clean code, null if it has none.
SELECT * REPLACE (CASE WHEN left(zipcode, 5) <> '00000' THEN zipcode END AS zipcode)
FROM (SELECT *, lpad(regexp_replace(cep, '[^0-9]', '', 'g'), 8, '0') AS zipcode FROM accounts)
