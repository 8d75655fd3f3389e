SELECT
    response_id, zipcode AS requested_code, status,
    nullif(returned_code, 'None') AS returned_code,
    nullif(street, 'None') AS street,
    nullif(street_range, 'None') AS street_range,
    nullif(district, 'None') AS district,
    nullif(city, 'None') AS city,
    nullif(state, 'None') AS state,
    try_cast(latitude AS DECIMAL(38, 9)) AS latitude,
    try_cast(longitude AS DECIMAL(38, 9)) AS longitude
FROM parsed_responses
