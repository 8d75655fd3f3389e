"""Strict parsing of JSON bodies against a declared schema."""

import secrets

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    from_json,
    get,
    lit,
    regexp_replace,
    size,
    when,
)

from cepmill.functions.evaluation import evaluate_once

_SENTINEL = secrets.token_hex(8)
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "problem",
}

_STRING = r'"(?:[^"\\]++|\\.)*+"'
_INTEGER = r"(?:0|-?[1-9][0-9]*+)(?![.eE])"
_NUMBER = r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?[0-9]++)?+"
_VALUE_END = r"\s*+[,\]}]"
_UP_TO_NEXT_FLOAT = (
    rf'\G((?:{_STRING}|[^"0-9-]++|{_INTEGER})*+)({_NUMBER})(?={_VALUE_END})'
)


def with_json_object(df: DataFrame, name: str, body: Column, schema: str) -> DataFrame:
    """Parse `body` into a struct of `schema`, or null if it is not one well-formed JSON object.

    Fields that are missing or do not match their declared type are null. Numbers in string fields
    keep their original formatting.
    """
    typed = _parse_json_strict(_quote_floats(body), f"struct<{schema}, _mark string>")
    df = df.withColumn(name, evaluate_once(typed))
    parsed = col(name)
    header, payload, trailer = (get(parsed.documents, index) for index in range(3))
    has_sentinels = (header["_mark"] == _SENTINEL) & (trailer["_mark"] == _SENTINEL)
    validated = when(has_sentinels & (size(parsed.documents) == 3), payload)
    # Spark reports malformed JSON and type mismatches the same way. To distinguish them, reparse
    # only the affected rows with a schema that accepts any field type.
    untyped = _parse_json_strict(body, "map<string, string>")
    document = when(parsed.problem.isNull(), validated).when(
        untyped.problem.isNull(), validated
    )
    return df.withColumn(name, document)


def may_contain_floats(body: Column) -> Column:
    """Cheaply check JSON text for numbers other than plain integers. May give false positives."""
    return body.rlike(rf"[.eE-][+-]?[0-9]++{_VALUE_END}")


def _parse_json_strict(body: Column, document_type: str) -> Column:
    """Parse `body` inside an envelope, because Spark ignores content after the first document.

    The body is placed in an array between two random sentinels. If it closes the array early or
    injects elements, the array no longer contains exactly those three elements.
    """
    sentinel = f'{{"_mark":"{_SENTINEL}"}}'
    envelope = concat(lit(f'{{"documents":[{sentinel},'), body, lit(f",{sentinel}]}}"))
    schema = f"documents array<{document_type}>, problem string"
    return from_json(envelope, schema, _STRICT_JSON_OPTIONS)


def _quote_floats(body: Column) -> Column:
    """Quote float literals so Spark does not convert 22251183.0 to the string 2.2251183E7."""
    quoted = regexp_replace(body, _UP_TO_NEXT_FLOAT, '$1"$2"')
    return when(may_contain_floats(body), quoted).otherwise(body)
