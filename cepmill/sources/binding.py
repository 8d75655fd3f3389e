"""Resolve the table and column names referenced by schedules and requests.

Names are treated as data. They are only compared against the available tables and are never
interpolated into paths or SQL.
"""

import functools
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnull, lit, when

from cepmill.operators.codes import is_supported_code_type, distinct_codes
from cepmill.operators.requests import full_table_name
from cepmill.skew.ranking import first_per_key

# Available tables, keyed by fully qualified name (project.dataset.table) or unqualified name.
SourceTables = Mapping[str, DataFrame]

# Sort columns that define the schedule's execution order.
SCHEDULE_ORDER = ("run_hour", "spec_id")
# Key columns identifying the table and column that a source is bound to.
BOUND_COLUMN_KEYS = ["bound_table", "code_column"]


def get_scheduled_sources(specs: DataFrame) -> DataFrame:
    """Convert schedule entries to sources with `table_origin`, `table_name` and `code_column`."""
    table = col("nome_tabela")
    return specs.select(
        *SCHEDULE_ORDER,
        full_table_name(col("projeto"), col("dataset"), table).alias("table_origin"),
        table.alias("table_name"),
        col("campo_cep").alias("code_column"),
    )


def bind_sources(sources: DataFrame, tables: SourceTables) -> DataFrame:
    """Add each source's `bound_table` (a key of `tables`) and a `refusal` reason if unreadable."""
    origin = col("table_origin")
    name = col("table_name")
    column = col("code_column")
    bound_table = when(origin.isin(*tables), origin).when(name.isin(*tables), name)

    rejection_reason = when(isnull("bound_table"), "no such table")
    for key, table in tables.items():
        valid_cols = [
            field.name
            for field in table.schema
            if is_supported_code_type(field.dataType)
        ]
        column_error = when(~column.isin(table.columns), "no such column").when(
            ~column.isin(valid_cols), "the column is neither text nor integer"
        )
        rejection_reason = rejection_reason.when(
            col("bound_table") == key, column_error
        )
    return sources.withColumn("bound_table", bound_table).withColumn(
        "refusal", rejection_reason
    )


def get_first_source_per_column(
    bound_df: DataFrame, order_by: Sequence[str]
) -> DataFrame:
    """Return the first accepted source for each bound column, according to `order_by`."""
    return first_per_key(
        bound_df.filter(isnull("refusal")), BOUND_COLUMN_KEYS, order_by
    )


def extract_source_codes(
    bound_df: DataFrame, tables: SourceTables, order_by: Sequence[str]
) -> DataFrame:
    """Return the distinct codes of every accepted column, reading each column once.

    The result has `zipcode`, `bound_table` and `code_column`, plus the `table_origin` and `turn`
    (sequence number) of the first source, by `order_by`, that references the column.
    """
    # Safe to collect: at most one row per available column, regardless of the number of sources.
    first_sources = get_first_source_per_column(bound_df, order_by).collect()
    first_sources.sort(key=lambda source: [source[name] for name in order_by])

    def make_metadata(
        index: int, table: str, column: str, origin: str
    ) -> dict[str, Column]:
        values = {
            "turn": index,
            "bound_table": table,
            "code_column": column,
            "table_origin": origin,
        }
        return {name: lit(value) for name, value in values.items()}

    empty_df = (
        bound_df.select(lit("").alias("zipcode"))
        .withColumns(make_metadata(0, "", "", ""))
        .limit(0)
    )
    code_dfs = [
        distinct_codes(tables[source.bound_table], source.code_column).withColumns(
            make_metadata(
                index, source.bound_table, source.code_column, source.table_origin
            )
        )
        for index, source in enumerate(first_sources)
    ]
    return functools.reduce(DataFrame.unionByName, code_dfs, empty_df)
