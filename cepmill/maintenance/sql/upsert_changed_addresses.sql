WITH changed AS (
    SELECT
        n.*,
        DATE '2024-01-02' AS ingestion_date, '01:30:00.120000' AS ingestion_hour,
        if(o.zipcode IS NULL, 'inserted', 'updated') AS outcome
    FROM directory_addresses n LEFT JOIN addresses o ON n.zipcode = o.zipcode
    WHERE n.zipcode IN (SELECT zipcode FROM delivery_rows)
        AND [n.zipcode, n.street, n.street_range, n.district, n.city, n.state]
            IS DISTINCT FROM [o.zipcode, o.street, o.street_range, o.district, o.city, o.state]
)
SELECT * FROM changed
UNION ALL SELECT *, 'kept' FROM addresses ANTI JOIN changed USING (zipcode)
