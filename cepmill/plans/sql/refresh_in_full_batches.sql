WITH smallest AS (
    SELECT DISTINCT zipcode FROM delivery_rows WHERE zipcode IS NOT NULL ORDER BY 1 LIMIT 2000
), batched AS (
    SELECT *, (row_number() OVER (ORDER BY zipcode) - 1) // 100 AS batch_id
    FROM delivery_inserts SEMI JOIN smallest USING (zipcode)
)
SELECT * FROM batched QUALIFY count(*) OVER (PARTITION BY batch_id) = 100
