-- Each delivery once.
SELECT DISTINCT ON (delivery_id) * FROM delivery_rows
