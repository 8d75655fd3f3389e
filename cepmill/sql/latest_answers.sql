-- Each requested code's latest response that is no error.
SELECT DISTINCT ON (zipcode) *
FROM parsed_responses
WHERE status <> 'error'
ORDER BY zipcode, fetched_at DESC, response_id DESC
