"""Column expressions for heating and cooling load and precipitation flags."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, when

# Standard degree-day base: the outdoor temperature at which buildings need neither heating nor cooling.
BASE_FAHRENHEIT = 65.0


def celsius_to_fahrenheit(celsius: Column) -> Column:
    """Convert degrees Celsius to degrees Fahrenheit."""
    return celsius * 9 / 5 + 32


def positive_part(value: Column) -> Column:
    """Clip negative values to zero. Preserves nulls, which ``greatest`` would turn into zero."""
    return when(value < 0, 0.0).otherwise(value)


def has_precipitation(amount: Column) -> Column:
    """Return whether the precipitation amount is positive, treating null as zero."""
    return coalesce(amount > 0, lit(False))
