SELECT
    source_name, zipcode,
    (row_number() OVER (PARTITION BY source_name ORDER BY count(*) DESC, zipcode))::INTEGER
        AS code_rank,
    count(*) AS source_rows,
    count(DISTINCT raw_code) AS spellings,
    (count(*) OVER (PARTITION BY zipcode))::INTEGER AS sources
FROM source_values JOIN code_statuses USING (zipcode)
WHERE status = 'invalid'
GROUP BY source_name, zipcode
QUALIFY code_rank <= 100
