WITH codes AS (
    SELECT * FROM code_statuses WHERE zipcode SIMILAR TO '[0-9]{8}'
), masked AS (
    SELECT
        zipcode, status, width,
        left(zipcode, place - 1) || repeat('?', width) || substr(zipcode, place + width) AS mask,
        substr(zipcode, place, width) AS hidden
    FROM codes, range(1, 9) places (place), range(1, 3) widths (width)
    WHERE place + width <= 9
), slips AS (
    SELECT
        typed.zipcode, stored.zipcode AS candidate,
        if(typed.width = 1, 'substitution', 'transposition') AS edit_kind,
        (SELECT count(*) FROM delivery_rows d WHERE d.zipcode = stored.zipcode) AS uses
    FROM masked typed JOIN masked stored USING (mask)
    WHERE typed.status = 'invalid' AND stored.status = 'resolved'
        AND (typed.width = 1 OR typed.hidden = reverse(stored.hidden))
)
SELECT
    zipcode, candidate,
    (row_number() OVER (PARTITION BY zipcode ORDER BY uses DESC, candidate))::INTEGER
        AS candidate_rank,
    edit_kind, uses
FROM slips
QUALIFY candidate_rank <= 3
