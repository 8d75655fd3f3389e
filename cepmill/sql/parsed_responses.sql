-- Every directory response with its status and, if found, its record as text.
WITH answers AS (
    SELECT *, if(http_status = 200 AND json_valid(body), body, NULL) AS answer
    FROM directory_responses
), hits AS (
    SELECT *, if((answer ->> '$.cep') IS NOT NULL, answer, NULL) AS hit FROM answers
)
SELECT
    response_id, run_id, zipcode, http_status, fetched_at,
    CASE
        WHEN hit IS NOT NULL THEN 'found'
        WHEN json_type(answer) = 'OBJECT' THEN 'not_found'
        ELSE 'error'
    END AS status,
    hit ->> '$.cep' AS returned_code,
    hit ->> '$.logradouro' AS street,
    hit ->> '$.complemento' AS street_range,
    hit ->> '$.bairro' AS district,
    hit ->> '$.cidade.nome' AS city,
    hit ->> '$.estado.sigla' AS state,
    hit ->> '$.latitude' AS latitude,
    hit ->> '$.longitude' AS longitude
FROM hits
