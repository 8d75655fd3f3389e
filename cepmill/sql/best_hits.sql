-- The geocoder's best candidate for each text.
SELECT DISTINCT ON (query_text) * FROM gazetteer ORDER BY query_text, match_rank
