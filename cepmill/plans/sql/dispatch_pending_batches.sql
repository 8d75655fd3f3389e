WITH pending AS (
    SELECT 'demo.logistics.deliveries' AS table_origin, zipcode FROM delivery_backlog
    UNION
    SELECT 'demo.crm.accounts', zipcode
    FROM account_rows ANTI JOIN seen_codes USING (zipcode)
    WHERE zipcode IS NOT NULL
), batched AS (
    SELECT
        *, (row_number() OVER (PARTITION BY table_origin ORDER BY zipcode) - 1) // 100 AS batch_id
    FROM pending
)
SELECT
    table_origin, batch_id,
    count(*)::INTEGER AS code_count,
    list(zipcode ORDER BY zipcode) AS codes,
    json_object('tabela_origem', table_origin, 'ceps', codes)::VARCHAR AS payload
FROM batched
GROUP BY table_origin, batch_id
