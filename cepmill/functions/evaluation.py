"""Prevent Spark from re-evaluating expensive expressions."""

from pyspark.sql import Column
from pyspark.sql.functions import array, explode


def evaluate_once(expr: Column) -> Column:
    """Wrap `expr` for `withColumn` so it is evaluated once per row, however often it is used.

    Spark pushes filters and join keys through a projection by inlining its expressions, so a
    regular expression or JSON parse would run once per use. It cannot push them through a
    generator.
    """
    return explode(array(expr))
