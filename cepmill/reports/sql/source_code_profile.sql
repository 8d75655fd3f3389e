SELECT
    source_name,
    if(
        length(raw_code) > 20,
        'long',
        regexp_replace(regexp_replace(raw_code, '[A-Za-z]', 'A', 'g'), '[0-9]', '9', 'g')
    ) AS shape,
    count(*) AS source_rows,
    count(DISTINCT raw_code) AS distinct_values,
    count(*) / sum(count(*)) OVER (PARTITION BY source_name) AS row_share
FROM source_values
GROUP BY source_name, shape
