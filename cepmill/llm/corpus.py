"""Document preprocessing and filtering helpers shared by all operators."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    isnotnull,
    lit,
    min_by,
    regexp_replace,
    struct,
    to_json,
)

from cepmill.skew.joins import LookupTable

# Matches any whitespace run that is not already a single space.
_IRREGULAR_WHITESPACE_PATTERN = r"[\x20\x09-\x0D]{2,}+|[\x09-\x0D]"


def deduplicate_by_id(df: DataFrame, key: str = "doc_id") -> DataFrame:
    """Drop null ids and keep one row per id, choosing the row whose JSON sorts first.

    The duplicate check reads only the ids. Full rows are shuffled only if duplicates exist.
    """
    df = df.filter(isnotnull(key))
    if df.groupBy(key).count().filter(col("count") > 1).isEmpty():
        return df
    packed = df.select(key, struct("*").alias("row"))
    return (
        packed.groupBy(key)
        .agg(min_by("row", to_json("row")).alias("row"))
        .select("row.*")
    )


def prepare_texts(docs: DataFrame, *extra_columns: str | Column) -> DataFrame:
    """Return one row per document with `doc_id`, a non-null `text` and any `extra_columns`."""
    doc_id = col("doc_id").cast("long").alias("doc_id")
    text = coalesce(col("text").cast("string"), lit("")).alias("text")
    return deduplicate_by_id(docs).select(doc_id, text, *extra_columns)


def exclude_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Deduplicate documents by `doc_id` and drop those in `ids`, preserving all columns."""
    return _filter_by_ids(deduplicate_by_id(docs), ids, "left_anti")


def include_ids(texts: DataFrame, ids: DataFrame) -> DataFrame:
    """Filter the output of `prepare_texts` to rows whose `doc_id` is in `ids`."""
    return _filter_by_ids(texts, ids, "left_semi")


def collapse_whitespace(text: Column) -> Column:
    """Replace each run of ASCII whitespace with a single space."""
    return regexp_replace(text, _IRREGULAR_WHITESPACE_PATTERN, " ")


def _filter_by_ids(docs: DataFrame, ids: DataFrame, how: str) -> DataFrame:
    """Semi- or anti-join on `doc_id`, broadcasting small id sets to avoid shuffling the text."""
    lookup = LookupTable(ids.select(col("doc_id").alias("listed")), "listed")
    hinted_ids = (
        broadcast(lookup.rows) if lookup.is_small else lookup.rows.hint("merge")
    )
    return docs.join(hinted_ids, docs["doc_id"] == hinted_ids["listed"], how)
