"""Helpers for building small corpora with the edge cases every operator must handle."""

import random
import re
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import create_map, lit

from tests.support import make_df

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string"
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "x",
    "12 34",
    "naïve café 😀 \x00",
    "é" * 70_000,
]

# Names that collide with columns the operators create.
_CONFLICTING_COLUMNS = (
    "count listed row rank score spans words position epoch size bucket component kept key "
    "license directory original matches quality form home _salt"
).split()


def make_corpus(
    spark: SparkSession, texts: Sequence[str | None], **columns: Sequence[str | None]
) -> DataFrame:
    """Build a documents DataFrame with sequential IDs from 0, adding noise via `make_dirty_df`."""
    rows = [
        {"doc_id": i, "text": text}
        | {name: column[i] for name, column in columns.items()}
        for i, text in enumerate(texts)
    ]
    schema = DOCUMENTS_SCHEMA + (", path string" if "path" in columns else "")
    return make_dirty_df(spark, schema, rows)


def make_dirty_df(
    spark: SparkSession, schema: str, rows: Sequence[Mapping]
) -> DataFrame:
    """Build a DataFrame with reversed rows, duplicates, a null-ID row and conflicting columns."""
    null_id_rows = [{**row, schema.split()[0]: None} for row in rows[-1:]]
    df = make_df(spark, schema, [*reversed(rows), *rows[::5], *null_id_rows]).coalesce(
        3
    )
    extra_columns = {name: lit("extra") for name in _CONFLICTING_COLUMNS}
    return df.withColumns(extra_columns | {"odd.name": create_map(lit(1), lit(2))})


def collect_sorted_by_id(df: DataFrame) -> list[dict]:
    """Collect rows as dicts sorted by the first column, asserting it is sequential from 0."""
    rows = df.toArrow().sort_by(df.columns[0]).to_pylist()
    assert [row[df.columns[0]] for row in rows] == list(range(len(rows)))
    return rows


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def random_text(rng: random.Random, num_words: int, vocab_size: int = 5000) -> str:
    return " ".join(f"w{rng.randrange(vocab_size)}" for _ in range(num_words))
