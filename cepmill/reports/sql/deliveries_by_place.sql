SELECT
    CASE grouping(state, city, district)
        WHEN 0 THEN 'district' WHEN 1 THEN 'city' WHEN 3 THEN 'state' ELSE 'total'
    END AS grain,
    state, city, district,
    count(*) AS delivery_count,
    count(DISTINCT zipcode) AS distinct_codes,
    count(DISTINCT account_id) AS distinct_accounts
FROM single_deliveries JOIN addresses USING (zipcode)
GROUP BY ROLLUP (state, city, district)
