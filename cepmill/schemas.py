"""Declared schemas of the tables that the library reads and writes."""

# Address dimension. `ingestion_hour` is a UTC time of day, formatted as HH:mm:ss.SSSSSS.
ADDRESSES_SCHEMA = (
    "zipcode string, street string, street_range string, district string, city string, "
    "state string, latitude decimal(38,9), longitude decimal(38,9), openstreetmap_flag boolean, "
    "ingestion_date date, ingestion_hour string"
)
INVALID_CODES_SCHEMA = (
    "zipcode string, table_origin string, ingestion_date date, ingestion_hour string"
)

ADDRESS_TEXT_FIELDS = ("street", "street_range", "district", "city", "state")
COORDINATE_FIELDS = ("latitude", "longitude")
ADDRESS_FIELDS = (*ADDRESS_TEXT_FIELDS, *COORDINATE_FIELDS, "openstreetmap_flag")

# Reference tables for code lookups and geocoding.
POSTAL_DIRECTORY_SCHEMA = (
    "zipcode string, street string, street_range string, district string, city string, "
    "state string, latitude string, longitude string"
)
GAZETTEER_SCHEMA = (
    "query_text string, match_rank int, latitude double, longitude double"
)
FREE_TEXT_PLACES_SCHEMA = (
    "place_id bigint, place_text string, latitude double, longitude double"
)

RECORD_FIELDS = (*ADDRESS_TEXT_FIELDS, *COORDINATE_FIELDS)

# The source schedule, and logs of incoming requests and outgoing directory calls.
SOURCE_SPECS_SCHEMA = (
    "spec_id bigint, campo_cep string, projeto string, dataset string, nome_tabela string, "
    "run_hour int"
)
LOOKUP_REQUESTS_SCHEMA = (
    "request_id bigint, content_type string, body string, received_at timestamp, "
    "finished_at timestamp"
)
DIRECTORY_RESPONSES_SCHEMA = (
    "response_id bigint, run_id bigint, zipcode string, http_status int, body string, "
    "fetched_at timestamp"
)

# JSON payloads in those logs, with the Portuguese keys that callers and the directory use.
REQUEST_BODY_SCHEMA = (
    "tabela_origem string, ceps array<string>, "
    "tabela_bq struct<campo_cep string, projeto string, dataset string, nome_tabela string>"
)
RESPONSE_BODY_FIELD_TYPES = {
    "cep": "string",
    "logradouro": "string",
    "complemento": "string",
    "bairro": "string",
    "cidade": "struct<nome string>",
    "estado": "struct<sigla string>",
    "latitude": "string",
    "longitude": "string",
}

# Source tables, and training labels for the address matcher.
DELIVERIES_SCHEMA = (
    "delivery_id bigint, account_id bigint, postal_code string, sender_code string, "
    "channel string, drop_latitude double, drop_longitude double, note string, "
    "created_at timestamp, loaded_at timestamp"
)
ACCOUNTS_SCHEMA = (
    "account_id bigint, cep string, billing_cep string, street string, house_number string, "
    "city string, state string"
)
PICKUP_POINTS_SCHEMA = (
    "point_id bigint, point_name string, cep_number bigint, cep_float double"
)
MATCH_REVIEWS_SCHEMA = (
    "review_id bigint, account_id bigint, zipcode string, is_match boolean"
)

DROP_POINT_FIELDS = ("drop_latitude", "drop_longitude")

TABLE_SCHEMAS = {
    "accounts": ACCOUNTS_SCHEMA,
    "addresses": ADDRESSES_SCHEMA,
    "deliveries": DELIVERIES_SCHEMA,
    "directory_responses": DIRECTORY_RESPONSES_SCHEMA,
    "free_text_places": FREE_TEXT_PLACES_SCHEMA,
    "gazetteer": GAZETTEER_SCHEMA,
    "invalid_codes": INVALID_CODES_SCHEMA,
    "lookup_requests": LOOKUP_REQUESTS_SCHEMA,
    "match_reviews": MATCH_REVIEWS_SCHEMA,
    "pickup_points": PICKUP_POINTS_SCHEMA,
    "postal_directory": POSTAL_DIRECTORY_SCHEMA,
    "source_specs": SOURCE_SPECS_SCHEMA,
}
