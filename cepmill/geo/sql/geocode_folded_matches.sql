SELECT DISTINCT ON (zipcode)
    zipcode, g.query_text AS matched_text, match_rank, g.latitude, g.longitude
FROM (FROM directory_queries ANTI JOIN gazetteer USING (query_text)) d
JOIN gazetteer g
    ON trim(regexp_replace(strip_accents(lower(d.query_text)), '[[:space:]]+', ' ', 'g'), ' ')
    = trim(regexp_replace(strip_accents(lower(g.query_text)), '[[:space:]]+', ' ', 'g'), ' ')
ORDER BY zipcode, match_rank, matched_text
