-- Every request with its route and what it asks for.
WITH documents AS (
    SELECT *, if(json_valid(body), body, NULL) AS document FROM lookup_requests
), fields AS (
    SELECT
        *,
        (document ->> '$.tabela_bq.projeto') || '.' || (document ->> '$.tabela_bq.dataset')
            || '.' || (document ->> '$.tabela_bq.nome_tabela') AS named_table,
        document ->> '$.tabela_bq.campo_cep' AS named_column,
        CASE
            WHEN content_type IS DISTINCT FROM 'application/json' THEN 'ignored'
            WHEN named_table IS NOT NULL AND named_column IS NOT NULL THEN 'table'
            WHEN json_exists(document, '$.tabela_bq') THEN 'rejected'
            WHEN json_type(document, '$.ceps') = 'ARRAY' THEN 'list'
            ELSE 'rejected'
        END AS route
    FROM documents
)
SELECT
    request_id, received_at, finished_at, route,
    CASE route
        WHEN 'table' THEN named_table WHEN 'list' THEN document ->> '$.tabela_origem'
    END AS table_origin,
    if(route = 'table', document ->> '$.tabela_bq.nome_tabela', NULL) AS table_name,
    if(route = 'table', named_column, NULL) AS code_column,
    CASE WHEN route = 'list' THEN document ->> '$.ceps[*]' END AS codes,
    len(codes) AS total_codes
FROM fields
