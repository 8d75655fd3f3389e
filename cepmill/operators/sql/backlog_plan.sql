WITH planned AS (
    SELECT *, (row_number() OVER (ORDER BY zipcode) - 1) // 2000 + 1 AS run_no FROM delivery_backlog
)
SELECT
    run_no,
    DATE '2024-01-02' + (run_no - 1)::INTEGER AS run_date,
    min(zipcode) AS first_code,
    max(zipcode) AS last_code,
    count(*) AS codes,
    sum(source_rows)::BIGINT AS source_rows,
    (SELECT count(*) FROM planned later WHERE later.run_no > planned.run_no) AS remaining
FROM planned
GROUP BY run_no
