WITH hits AS (
    SELECT
        returned_code AS zipcode, fetched_at, response_id,
        [nullif(street, 'None'), nullif(district, 'None'), nullif(city, 'None')] AS address
    FROM parsed_responses
    WHERE status = 'found'
), openings AS (
    SELECT *, row_number() OVER in_time AS hit_no, count(*) OVER (PARTITION BY zipcode) AS hit_count
    FROM hits
    WINDOW in_time AS (PARTITION BY zipcode ORDER BY fetched_at, response_id)
    QUALIFY address IS DISTINCT FROM lag(address) OVER in_time
)
SELECT
    zipcode,
    (row_number() OVER by_version)::INTEGER AS version_no,
    address[1] AS street, address[2] AS district, address[3] AS city,
    fetched_at AS valid_from,
    lead(fetched_at) OVER by_version AS valid_to,
    coalesce(lead(hit_no) OVER by_version, hit_count + 1) - hit_no AS responses
FROM openings
WINDOW by_version AS (PARTITION BY zipcode ORDER BY hit_no)
