-- Every row of the feed with the status of its code.
SELECT d.*, if(d.zipcode IS NULL, 'no_code', coalesce(s.status, 'pending')) AS status
FROM delivery_rows d LEFT JOIN code_statuses s ON d.zipcode = s.zipcode
