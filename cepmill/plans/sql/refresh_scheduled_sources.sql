WITH codes AS (
    SELECT DISTINCT ON (zipcode) zipcode, concat_ws('.', projeto, dataset, nome_tabela) AS origin
    FROM source_specs
    JOIN column_codes ON table_name = nome_tabela AND code_column = campo_cep
    ANTI JOIN seen_codes USING (zipcode)
    ORDER BY zipcode, run_hour, spec_id
)
SELECT
    if(a.zipcode IS NULL, 'invalid', 'address') AS target,
    c.zipcode,
    a.* EXCLUDE (zipcode),
    if(a.zipcode IS NULL, c.origin, NULL) AS table_origin,
    DATE '2024-01-02' AS ingestion_date, '01:30:00.120000' AS ingestion_hour
FROM codes c LEFT JOIN directory_addresses a ON c.zipcode = a.zipcode
