SELECT
    source_name,
    if(zipcode IS NULL, 'no_code', coalesce(status, 'pending')) AS status,
    count(*) AS source_rows,
    count(DISTINCT zipcode) AS distinct_codes,
    count(*) / sum(count(*)) OVER (PARTITION BY source_name) AS row_share
FROM source_values LEFT JOIN code_statuses USING (zipcode)
GROUP BY 1, 2
