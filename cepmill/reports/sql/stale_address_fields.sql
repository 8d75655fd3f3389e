SELECT *
FROM (
    SELECT
        zipcode,
        unnest(['street', 'street_range', 'district', 'city', 'state']) AS field,
        unnest([s.street, s.street_range, s.district, s.city, s.state]) AS stored_value,
        unnest([d.street, d.street_range, d.district, d.city, d.state]) AS current_value
    FROM addresses s JOIN directory_addresses d USING (zipcode)
)
WHERE stored_value IS DISTINCT FROM current_value
