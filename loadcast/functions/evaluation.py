"""Helpers to avoid re-evaluating expensive expressions."""

from pyspark.sql import Column
from pyspark.sql.functions import array, explode


def evaluate_once(expr: Column) -> Column:
    """Wrap a projected expression so that it is evaluated only once per row.

    During predicate pushdown, Catalyst inlines a projected expression into every pushed filter, which could parse the
    same body several times. A filter cannot be pushed below the generator that produces the filtered column.
    """
    return explode(array(expr))
