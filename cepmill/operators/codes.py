"""Clean the postal codes in a source column and find those still pending lookup."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    isnotnull,
    length,
    lpad,
    row_number,
    struct,
    substring,
    when,
)
from pyspark.sql.types import DataType, IntegralType, StringType

from cepmill.functions.codes import (
    CODE_LENGTH,
    digits_of,
    has_zero_prefix,
    is_sentinel,
    normalize_code,
)
from cepmill.functions.evaluation import evaluate_once

# Maximum number of lookups the directory allows per daily run.
DAILY_QUOTA = 2000


def is_supported_code_type(column_type: DataType) -> bool:
    """Check for a string or integer type. A float such as 1310100.0 would be read as 13101000."""
    return isinstance(column_type, (StringType, IntegralType))


def code_column(source: DataFrame, name: str) -> Column:
    """Return the column with this exact name as a string. Raise if missing or of the wrong type."""
    if name not in source.columns:
        raise ValueError(f"no column {name!r} among {source.columns}")
    column_type = source.schema[name].dataType
    if not is_supported_code_type(column_type):
        raise TypeError(
            f"column {name!r} is {column_type.simpleString()}, not text or integer"
        )
    return col("`" + name.replace("`", "``") + "`").cast("string")


def select_raw_codes(source: DataFrame, column: str) -> DataFrame:
    """Select the source's code column as the string column `raw_code`."""
    return source.select(code_column(source, column).alias("raw_code"))


def with_clean_code(df: DataFrame, column: str, name: str = "zipcode") -> DataFrame:
    """Add the cleaned code from `column`, or null if the value is null or has the zero prefix."""
    df = df.withColumn(name, evaluate_once(normalize_code(code_column(df, column))))
    return df.withColumn(name, when(~has_zero_prefix(col(name)), col(name)))


def with_cleaning_verdict(df: DataFrame, column: str) -> DataFrame:
    """Add the normalized `zipcode`, the cleaning outcome as `verdict`, and a `kept` flag."""
    raw_code = code_column(df, column)
    digits = col("_digits")
    code = lpad(digits, CODE_LENGTH, "0")
    verdict = (
        when(is_sentinel(raw_code), "sentinel")
        .when(has_zero_prefix(code), "zero_prefix")
        .when(length(digits) > CODE_LENGTH, "cut")
        .when(length(digits) < CODE_LENGTH, "padded")
        .otherwise("whole")
    )
    is_kept = verdict.isin("cut", "padded", "whole")
    return (
        df.withColumn("_digits", evaluate_once(digits_of(raw_code)))
        .withColumns({"zipcode": code, "verdict": verdict, "kept": is_kept})
        .drop("_digits")
    )


def count_rows_by_code(source: DataFrame, column: str) -> DataFrame:
    """Count rows (`source_rows`) and distinct raw values (`spellings`) per `zipcode`.

    Rows without a code are grouped under null. Raw values are aggregated before cleaning, so the
    source scan is a plain hash aggregation and the regex runs once per distinct value instead of
    once per row.
    """
    raw_counts = select_raw_codes(source, column).groupBy("raw_code").count()
    return (
        with_clean_code(raw_counts, "raw_code")
        .groupBy("zipcode")
        .agg(F.sum("count").alias("source_rows"), count("raw_code").alias("spellings"))
    )


def distinct_codes(source: DataFrame, column: str) -> DataFrame:
    """Return the distinct cleaned codes in a source column as `zipcode`."""
    return (
        count_rows_by_code(source, column)
        .select("zipcode")
        .filter(isnotnull("zipcode"))
    )


def get_known_codes(addresses: DataFrame, invalid: DataFrame) -> DataFrame:
    """Return the codes already looked up. A code present in both tables appears twice."""
    invalid_codes = invalid.select("zipcode").filter(isnotnull("zipcode")).distinct()
    return addresses.select("zipcode").unionByName(invalid_codes)


def exclude_known(
    codes: DataFrame, addresses: DataFrame, invalid: DataFrame
) -> DataFrame:
    """Drop rows whose `zipcode` is already in the address table or the invalid-code table."""
    return codes.join(get_known_codes(addresses, invalid), "zipcode", "left_anti")


def limit_codes(codes: DataFrame, cap: int | None) -> DataFrame:
    """Return the `cap` smallest codes, or all codes if `cap` is None."""
    if cap is None:
        return codes
    if cap < 0:
        raise ValueError(f"the cap must not be negative, but is {cap}")
    return codes.orderBy("zipcode").limit(cap)


def find_pending(
    source: DataFrame,
    column: str,
    addresses: DataFrame,
    invalid: DataFrame,
    cap: int | None = None,
    cap_first: bool = False,
) -> DataFrame:
    """Return the distinct codes in a source column that have not been looked up.

    `cap` limits the result to the smallest codes, so successive runs work through a backlog. With
    `cap_first`, the limit applies before known codes are excluded, so larger codes are never
    processed.
    """
    codes = distinct_codes(source, column)
    if cap_first:
        return exclude_known(limit_codes(codes, cap), addresses, invalid)
    return limit_codes(exclude_known(codes, addresses, invalid), cap)


def count_pending(
    source: DataFrame, column: str, addresses: DataFrame, invalid: DataFrame
) -> DataFrame:
    """Return the codes pending lookup, each with its row count as `source_rows`."""
    codes = (
        count_rows_by_code(source, column)
        .filter(isnotnull("zipcode"))
        .drop("spellings")
    )
    return exclude_known(codes, addresses, invalid)


def with_code_index(
    codes: DataFrame, per: Sequence[str] = (), name: str = "position"
) -> DataFrame:
    """Add a zero-based index to distinct cleaned codes, ascending within each `per` group.

    Codes are bucketed by four-digit prefix, ranked within each bucket, and offset by the total size
    of the preceding buckets. At most 10,000 buckets of 10,000 codes each keep both windows bounded.
    `codes` is read twice, so it should be materialized or cheap to recompute.
    """
    # Use a struct as the join key so that rows with nulls in `per` still match.
    prefix = substring("zipcode", 1, CODE_LENGTH // 2).alias("prefix")
    bucketed = codes.withColumn("_block", struct(*per, prefix))
    bucket = col("_block")
    group_window = Window.partitionBy(*(bucket[key] for key in per)).orderBy(
        bucket.prefix
    )
    offset = F.sum("count").over(group_window) - col("count")
    offsets = bucketed.groupBy(bucket).count().select(bucket, offset.alias("_offset"))
    local_rank = row_number().over(Window.partitionBy(bucket).orderBy("zipcode"))
    indexed = bucketed.join(offsets, "_block").withColumn(
        name, col("_offset") + local_rank - 1
    )
    return indexed.select(*codes.columns, name)
