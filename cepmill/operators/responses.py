"""Parse raw responses from the postal directory."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from cepmill.operators.documents import with_json_object
from cepmill.schemas import RECORD_FIELDS, RESPONSE_BODY_FIELD_TYPES
from cepmill.skew.ranking import last_per_key

FOUND = "found"
NOT_FOUND = "not_found"
ERROR = "error"

HTTP_OK = 200
HTTP_THROTTLED = 429

# Sort columns that order responses by call time.
RESPONSE_ORDER = ("fetched_at", "response_id")

# JSON path of each directory record field in the response body.
_FIELD_PATHS = {
    "returned_code": "cep",
    "street": "logradouro",
    "street_range": "complemento",
    "district": "bairro",
    "city": "cidade.nome",
    "state": "estado.sigla",
    "latitude": "latitude",
    "longitude": "longitude",
}


def parse_responses(
    responses: DataFrame, fields: Sequence[str] = RECORD_FIELDS
) -> DataFrame:
    """Replace each response's `body` with string columns `status`, `returned_code` and `fields`.

    A successful response is HTTP 200 with a well-formed JSON object: "found" if it contains a code,
    otherwise "not_found". Anything else is an "error" and leaves the code's validity unknown.
    """
    body = when(col("http_status") == HTTP_OK, col("body"))
    payload = col("_answer")
    status = (
        when(payload.isNull(), ERROR)
        .when(payload.cep.isNull(), NOT_FOUND)
        .otherwise(FOUND)
    )
    paths = {name: _FIELD_PATHS[name] for name in ("returned_code", *fields)}
    is_found = payload.cep.isNotNull()
    columns = {
        name: when(is_found, col(f"_answer.{path}")) for name, path in paths.items()
    }
    keys = {path.split(".")[0] for path in paths.values()}
    schema = ", ".join(
        f"{key} {dtype}"
        for key, dtype in RESPONSE_BODY_FIELD_TYPES.items()
        if key in keys
    )
    parsed = with_json_object(responses, "_answer", body, schema)
    return parsed.withColumns({"status": status, **columns}).drop("_answer", "body")


def get_latest_responses(parsed: DataFrame) -> DataFrame:
    """Return the latest successful response per `zipcode`, falling back to its latest error."""
    return last_per_key(parsed, ["zipcode"], [col("status") != ERROR, *RESPONSE_ORDER])


def get_answered_codes(responses: DataFrame) -> DataFrame:
    """Return the distinct requested codes with a successful response ("found" or "not_found")."""
    successful = parse_responses(responses, fields=()).filter(col("status") != ERROR)
    return successful.select("zipcode").distinct()
