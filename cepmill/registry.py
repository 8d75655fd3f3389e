"""Registry of named queries and the DuckDB SQL that defines their expected results."""

import importlib
import inspect
import re
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

_PACKAGES = (
    "plans",
    "operators",
    "maintenance",
    "logs",
    "reports",
    "repair",
    "geo",
    "streaming",
    "sketches",
    "models",
)
_SHARED_SQL = Path(__file__).parent / "sql"


def discover_queries() -> dict[str, Query]:
    """Return the public functions defined in each package's `queries` module, keyed by name."""
    modules = [
        importlib.import_module(f"cepmill.{package}.queries") for package in _PACKAGES
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def load_expected_sql(query: Query) -> str | None:
    """Return the DuckDB statement for the expected result, or None if there is no SQL equivalent.

    Reads `sql/<query name>.sql` next to the query's module and prepends the shared subqueries it
    references. The dataset's tables must be registered as views under their own names.
    """
    path = Path(inspect.getfile(query)).parent / "sql" / f"{query.__name__}.sql"
    return (
        with_shared_subqueries(path.read_text(encoding="utf-8"))
        if path.exists()
        else None
    )


def with_shared_subqueries(statement: str) -> str:
    """Prepend a CTE for each subquery in `cepmill/sql` that `statement` references."""
    subqueries = _resolve_shared_subqueries(statement)
    if not subqueries:
        return statement
    ctes = ",\n".join(f"{name} AS (\n{sql})" for name, sql in subqueries.items())
    return f"WITH {ctes}\nSELECT * FROM (\n{statement})"


def _resolve_shared_subqueries(statement: str) -> dict[str, str]:
    """Recursively collect the shared subqueries a statement references, in dependency order."""
    subqueries = {}
    for path in sorted(_SHARED_SQL.glob("*.sql")):
        if re.search(rf"\b{path.stem}\b", statement):
            sql = path.read_text(encoding="utf-8")
            subqueries |= _resolve_shared_subqueries(sql) | {path.stem: sql}
    return subqueries
