-- The house numbers and the side of the street that each stored code covers.
WITH folded AS (
    SELECT zipcode, coalesce(
        trim(regexp_replace(strip_accents(lower(street_range)), '[[:space:]]+', ' ', 'g'), ' '), ''
    ) AS phrase
    FROM addresses
), halves AS (
    SELECT
        *,
        regexp_extract(phrase, '^(.+ - )?lado (par|impar)$', 2) AS parity,
        regexp_replace(phrase, '^(?:(.+) - )?lado (?:par|impar)$', '\1') AS span
    FROM folded
), bounds AS (
    SELECT
        *,
        string_split(span, ' ') AS words,
        regexp_replace(span, '\b\d{1,9}(/\d{1,9})?\b', 'N', 'g') AS form,
        if(words[1] = 'de', try_cast(string_split(words[2], '/')[1] AS INTEGER), 1) AS low,
        try_cast(string_split(words[-1], '/')[-1] AS INTEGER) AS high,
        form IN ('', 'ate N', 'de N a N', 'de N ao fim') AND low <= coalesce(high, low) AS readable
    FROM halves
)
SELECT
    zipcode,
    CASE WHEN phrase = '' THEN 'whole' WHEN readable THEN 'parsed' ELSE 'unparsed' END AS status,
    if(readable, low, NULL) AS low_number,
    if(readable, high, NULL) AS high_number,
    if(readable, CASE parity WHEN 'par' THEN 'even' WHEN 'impar' THEN 'odd' ELSE 'both' END, NULL)
        AS side
FROM bounds
