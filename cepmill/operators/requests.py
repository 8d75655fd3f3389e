"""Parse raw requests. Table requests reference a code column; list requests inline the codes."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_size,
    col,
    concat,
    count,
    from_json,
    json_object_keys,
    lit,
    posexplode,
    struct,
    when,
    xxhash64,
    zip_with,
)

from cepmill import schemas
from cepmill.functions.evaluation import evaluate_once
from cepmill.operators.documents import may_contain_floats, with_json_object

JSON_CONTENT_TYPE = "application/json"

TABLE = "table"
LIST = "list"
REJECTED = "rejected"
IGNORED = "ignored"

# Sort columns that order requests by arrival.
REQUEST_ORDER = ("received_at", "request_id")


def full_table_name(project: Column, dataset: Column, table: Column) -> Column:
    """Build the fully qualified name `project.dataset.table`, or null if any part is null."""
    return concat(project, lit("."), dataset, lit("."), table)


def parse_requests(requests: DataFrame) -> DataFrame:
    """Validate each request's `content_type` and `body`, and add the parsed fields.

    `route` is "table", "list", "rejected" (with a `reason`) or "ignored" (non-JSON content types).
    Table requests have `table_origin`, `table_name` and `code_column`. List requests have `codes`
    and an optional `table_origin`. A body containing both forms is treated as a table request.
    """
    is_json = col("content_type").eqNullSafe(JSON_CONTENT_TYPE)
    body = when(is_json, col("body"))
    document = col("_document")
    route = col("route")
    table_spec = document.tabela_bq
    qualified_name = full_table_name(
        table_spec.projeto, table_spec.dataset, table_spec.nome_tabela
    )
    # This key marks a table request even when null, but the struct can't tell null from missing.
    has_table_key = array_contains(json_object_keys(body), "tabela_bq")

    route_expr = (
        when(~is_json, IGNORED)
        .when(qualified_name.isNotNull() & table_spec.campo_cep.isNotNull(), TABLE)
        .when(document.ceps.isNotNull() & ~has_table_key, LIST)
        .otherwise(REJECTED)
    )
    reason = (
        when(document.isNull(), "the body is no well-formed JSON object")
        .when(
            has_table_key, "tabela_bq lacks campo_cep, projeto, dataset or nome_tabela"
        )
        .otherwise("the body has neither tabela_bq nor a ceps array")
    )
    is_table, is_list = route == TABLE, route == LIST
    request_columns = {
        "reason": when(route == REJECTED, reason),
        "table_origin": when(is_table, qualified_name).when(
            is_list, document.tabela_origem
        ),
        "table_name": when(is_table, table_spec.nome_tabela),
        "code_column": when(is_table, table_spec.campo_cep),
        "codes": when(is_list, _unquote_nested_floats(document.ceps, body)),
    }
    return (
        with_json_object(requests, "_document", body, schemas.REQUEST_BODY_SCHEMA)
        .withColumn("route", evaluate_once(route_expr))
        .withColumns(request_columns)
        .withColumn("total_codes", array_size("codes").cast("long"))
        .drop("_document")
    )


def get_list_requests(requests: DataFrame) -> DataFrame:
    """Parse requests and return the valid list requests."""
    return parse_requests(requests).filter(col("route") == LIST)


def get_table_requests(requests: DataFrame) -> DataFrame:
    """Parse requests and return the valid table requests."""
    return parse_requests(requests).filter(col("route") == TABLE)


def explode_listed_codes(requests: DataFrame) -> DataFrame:
    """Explode list requests into one row per element, with `pos`, `table_origin` and `raw_code`."""
    element = posexplode("codes").alias("pos", "raw_code")
    return get_list_requests(requests).select(*REQUEST_ORDER, "table_origin", element)


def get_first_listings(requests: DataFrame) -> DataFrame:
    """Return each distinct listed value as `zipcode`, with its earliest request.

    `listings` is its occurrence count, and `listed_by` is a hash identifying its latest request.
    """
    return (
        explode_listed_codes(requests)
        .groupBy(col("raw_code").alias("zipcode"))
        .agg(
            count("*").alias("listings"),
            xxhash64(F.max(struct(*REQUEST_ORDER))).alias("listed_by"),
            F.min(struct(*REQUEST_ORDER, "table_origin")).alias("earliest"),
        )
        .select("zipcode", "listings", "listed_by", "earliest.*")
    )


def _unquote_nested_floats(elements: Column, body: Column) -> Column:
    """Undo float quoting in elements that are nested arrays or objects."""

    def restore_nested(quoted: Column, unquoted: Column) -> Column:
        return when(unquoted.rlike(r"^[\[{]"), unquoted).otherwise(quoted)

    merged = zip_with(
        elements, from_json(body, "ceps array<string>").ceps, restore_nested
    )
    return when(may_contain_floats(body), merged).otherwise(elements)
