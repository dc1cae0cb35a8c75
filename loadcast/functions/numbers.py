"""Numeric parsing for untrusted input. The library always represents missing numbers as null, never NaN or infinity."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

_DECIMAL_PATTERN = r"\A *+[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)? *+\z"


def finite_or_null(value: Column | str) -> Column:
    """Replace NaN and infinite values with null."""
    value = col(value) if isinstance(value, str) else value
    # Spark sorts NaN above infinity, so one comparison rules out both.
    return when(F.abs(value) < float("inf"), value)


def parse_decimal(text: Column) -> Column:
    """Parse a decimal string as a finite double, or null if invalid. A plain cast would accept ``12d`` or ``NaN``."""
    return finite_or_null(when(text.rlike(_DECIMAL_PATTERN), text).try_cast("double"))
