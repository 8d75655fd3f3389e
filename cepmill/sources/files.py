"""Text file I/O for source data and requests."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, lit, xxhash64

from cepmill.operators.requests import JSON_CONTENT_TYPE
from cepmill.scratch import save

# Quoted values may contain delimiters, doubled quotes and line breaks (RFC 4180).
CSV_OPTIONS = {"header": "true", "multiLine": "true", "escape": '"'}

_FORMAT_OPTIONS = {"csv": CSV_OPTIONS, "json": {}}
_CORRUPT_RECORD_COLUMN = "unreadable_line"


class SourceReadResult(NamedTuple):
    """Parsed records, and quarantined corrupt records as `file_path` and `unreadable_line`."""

    records: DataFrame
    quarantined: DataFrame


def read_source_files(
    spark: SparkSession,
    path: str,
    file_format: str,
    schema: str,
    quarantine_path: str,
    **options: str,
) -> SourceReadResult:
    """Read CSV or JSON Lines files and append corrupt records to `quarantine_path`.

    Declare the code column as a string in `schema` to preserve leading zeros. A multiline CSV file
    is read by a single task; pass `multiLine="false"` to make large files splittable.
    """
    if file_format not in _FORMAT_OPTIONS:
        raise ValueError(
            f"unknown file format {file_format!r}; use one of {sorted(_FORMAT_OPTIONS)}"
        )
    reader = (
        spark.read.format(file_format)
        .schema(f"{schema}, {_CORRUPT_RECORD_COLUMN} string")
        .options(**(_FORMAT_OPTIONS[file_format] | options))
        .options(mode="PERMISSIVE", columnNameOfCorruptRecord=_CORRUPT_RECORD_COLUMN)
    )
    # With column pruning, Spark only detects corruption in the columns a query uses. Parsing all
    # columns once keeps the split into valid and corrupt records consistent across later queries.
    parsed_df = save(
        reader.load(path).withColumn("_file", col("_metadata.file_path")), "lines"
    )
    is_corrupt = isnotnull(_CORRUPT_RECORD_COLUMN)
    corrupt_df = parsed_df.filter(is_corrupt).select(
        col("_file").alias("file_path"), _CORRUPT_RECORD_COLUMN
    )
    corrupt_df.write.mode("append").parquet(quarantine_path)
    return SourceReadResult(
        parsed_df.filter(~is_corrupt).drop(_CORRUPT_RECORD_COLUMN, "_file"), corrupt_df
    )


def write_request_lines(batches: DataFrame, path: str) -> None:
    """Write the `payload` of each batch to a new folder, one JSON request per line."""
    batches.select("payload").write.text(path)


def read_request_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read one JSON request per line, using the file modification time as `received_at`."""
    return spark.read.text(path).select(
        xxhash64("value").alias("request_id"),
        lit(JSON_CONTENT_TYPE).alias("content_type"),
        col("value").alias("body"),
        col("_metadata.file_modification_time").alias("received_at"),
    )
