WITH texts AS (
    SELECT account_id, street, city, state
    FROM account_rows ANTI JOIN postal_directory USING (zipcode)
    UNION BY NAME SELECT zipcode, street, city, state FROM postal_directory
), folded AS (
    SELECT account_id, zipcode, [
        trim(regexp_replace(strip_accents(lower(part)), '[[:space:]]+', ' ', 'g'), ' ')
        FOR part IN [street, city, state] IF part <> 'None'
    ] AS parts
    FROM texts
    WHERE len(parts) = 3 AND NOT list_contains(parts, '')
), pairs AS (
    SELECT a.account_id, d.zipcode, a.parts[1] AS typed, d.parts[1] AS known
    FROM folded a JOIN folded d ON a.parts[2] = d.parts[2] AND a.parts[3] = d.parts[3]
    WHERE a.account_id IS NOT NULL AND d.zipcode IS NOT NULL
        AND abs(length(typed) - length(known)) <= 2
), measured AS (
    -- DuckDB counts edits in bytes, so longer characters get a capital letter as a stand-in.
    SELECT
        *,
        regexp_replace(typed || known, '[[:ascii:]]+', '', 'g') AS wide,
        levenshtein(
            translate(typed, wide, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ'),
            translate(known, wide, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')
        )::INTEGER AS edits
    FROM pairs
)
SELECT
    account_id, zipcode,
    (row_number() OVER (PARTITION BY account_id ORDER BY edits, zipcode))::INTEGER
        AS candidate_rank,
    edits
FROM measured
WHERE edits <= 2
QUALIFY candidate_rank <= 3
