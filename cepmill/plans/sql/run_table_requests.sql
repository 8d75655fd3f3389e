WITH asked AS (
    SELECT *, row_number() OVER (ORDER BY received_at, request_id) AS turn
    FROM routed_requests
    WHERE route = 'table'
), named AS (
    SELECT
        table_origin, code_column, arg_min(table_name, turn) AS table_name,
        count(*) AS requests, min(turn) AS turn
    FROM asked
    GROUP BY table_origin, code_column
), held AS (
    SELECT
        *,
        turn = min(turn) OVER (PARTITION BY zipcode) AND zipcode NOT IN (FROM seen_codes) AS is_new,
        zipcode IN (SELECT zipcode FROM postal_directory) AS is_real
    FROM named LEFT JOIN column_codes USING (table_name, code_column)
)
SELECT
    table_origin, held.code_column, requests,
    offered.table_name IS NOT NULL AS accepted,
    count(zipcode) AS distinct_codes,
    count(zipcode) FILTER (is_new AND is_real) AS new_addresses,
    count(zipcode) FILTER (is_new AND NOT is_real) AS new_invalid
FROM held LEFT JOIN offered_columns offered USING (table_name, code_column)
GROUP BY ALL
