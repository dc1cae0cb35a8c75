"""Build the feature table from load and weather data."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    cos,
    date_from_unix_date,
    explode,
    expr,
    get,
    lit,
    make_date,
    month,
    pi,
    sequence,
    sin,
    unix_date,
    year,
)

from loadcast.columns import (
    FEATURE_TABLE_COLUMNS,
    FEATURES,
    LABEL,
    LOCATION_HOUR,
    SERIES_HOUR,
    WEATHER_VARIABLES,
)
from loadcast.functions.clock import (
    LOCAL_ZONE,
    wall_clock_date,
    wall_clock_hour,
    local_date,
    to_wall_clock,
)
from loadcast.functions.holidays import SATURDAY, is_actual_holiday, is_federal_holiday
from loadcast.functions.weather import (
    BASE_FAHRENHEIT,
    celsius_to_fahrenheit,
    has_precipitation,
    positive_part,
)
from loadcast.operators.groups import Groups, repartition_by_keys
from loadcast.operators.joins import with_join_hint, join_dimension
from loadcast.operators.lags import TABLE_HISTORY, History

# The stored measurements from which all features are derived.
MEASUREMENT_COLUMNS = (LABEL, *WEATHER_VARIABLES)

# Target rows (load plus weather) per join task, small enough to sort in memory without spilling.
_JOIN_TASK_ROWS = 2_000_000


@dataclass(frozen=True)
class Locale:
    """Time zone settings for the series, and the base temperature for degree hours.

    ``series_zones`` holds optional ``time_zone`` overrides, one row per series. Other series default to ``zone``.
    """

    zone: str = LOCAL_ZONE
    base_fahrenheit: float = BASE_FAHRENHEIT
    series_zones: DataFrame | None = None

    def with_zone(self, df: DataFrame) -> DataFrame:
        """Add each row's ``time_zone``."""
        if self.series_zones is None:
            return df.withColumn("time_zone", lit(self.zone))
        return join_dimension(df, self.series_zones, ["series_id"], "left").fillna(
            {"time_zone": self.zone}
        )


NEW_YORK = Locale()


def join_weather(
    demand: DataFrame, locations: DataFrame, weather: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join hourly load to the weather at each series' location. ``weather`` has one row per location and period."""
    with_location = join_dimension(
        demand, locations.select("series_id", "location_id"), ["series_id"], how
    )
    # Force a sort-merge join: weather is also a fact table, but compresses so well that the planner might broadcast it.
    # The period in the join key prevents skew from hot locations, and the plain keys reuse the deduplication shuffle.
    return with_location.join(
        weather.hint("merge"), list(LOCATION_HOUR), how
    ).withColumnRenamed("value", LABEL)


def add_local_time(df: DataFrame, zone: Column | str = LOCAL_ZONE) -> DataFrame:
    """Add ``local_date``, ``hour``, ``day_of_week`` (Monday is 0), ``month`` and ``is_weekend`` for ``period``.

    These use local time because load patterns follow wall-clock time rather than UTC.
    """
    local_time = to_wall_clock("period", zone)
    local_df = df.withColumns(
        {"local_date": wall_clock_date(local_time), "hour": wall_clock_hour(local_time)}
    )
    weekday = F.weekday("local_date")
    date_cols = {
        "day_of_week": weekday,
        "month": month("local_date"),
        "is_weekend": weekday >= SATURDAY,
    }
    return local_df.withColumns(date_cols)


def flag_holidays(df: DataFrame, calendar: DataFrame | None = None) -> DataFrame:
    """Add ``is_holiday`` for ``local_date``, using federal holiday rules or a calendar's ``holiday_date`` column."""
    if calendar is None:
        return df.withColumn("is_holiday", is_federal_holiday(col("local_date")))
    holidays = calendar.select(
        col("holiday_date").alias("local_date"), lit(True).alias("is_holiday")
    ).distinct()
    return join_dimension(df, holidays, ["local_date"], "left").fillna(
        {"is_holiday": False}
    )


def add_calendar_features(
    df: DataFrame, zone: Column | str = LOCAL_ZONE, calendar: DataFrame | None = None
) -> DataFrame:
    """Add the nine calendar features. Cyclical encoding keeps 23:00 close to midnight and Sunday close to Monday."""
    cyclical_cols = {}
    for name, cycle_length in (("hour", 24), ("day_of_week", 7)):
        angle = 2 * pi() * col(name) / cycle_length
        cyclical_cols |= {f"{name}_sin": sin(angle), f"{name}_cos": cos(angle)}
    return (
        flag_holidays(add_local_time(df, zone), calendar)
        .withColumns(cyclical_cols)
        .drop("local_date")
    )


def add_weather_features(
    df: DataFrame, base_fahrenheit: float = BASE_FAHRENHEIT
) -> DataFrame:
    """Add the rain and snow flags and the heating and cooling degree hours."""
    temperature = celsius_to_fahrenheit(col("temperature_2m"))
    return df.withColumns(
        {
            "did_rain": has_precipitation(col("rain")),
            "did_snow": has_precipitation(col("snowfall")),
            "heating_degree_hours": positive_part(base_fahrenheit - temperature),
            "cooling_degree_hours": positive_part(temperature - base_fahrenheit),
        }
    )


def add_hour_features(df: DataFrame, locale: Locale = NEW_YORK) -> DataFrame:
    """Add the features that depend only on the current row's period and weather."""
    with_calendar = add_calendar_features(locale.with_zone(df), col("time_zone")).drop(
        "time_zone"
    )
    return add_weather_features(with_calendar, locale.base_fahrenheit)


def add_features(
    df: DataFrame,
    series_groups: Groups | None = None,
    history: History = TABLE_HISTORY,
    zone: str = LOCAL_ZONE,
    calendar: DataFrame | None = None,
    base_fahrenheit: float = BASE_FAHRENHEIT,
) -> DataFrame:
    """Add all derived features to a DataFrame with one row of ``MEASUREMENT_COLUMNS`` per series and period.

    By default the input is treated as a single series. Calendar and weather features are added last, so the window
    shuffles seven columns instead of twenty.
    """
    with_history = history.add_to(df, series_groups or Groups.measure(df, []))
    return add_weather_features(
        add_calendar_features(with_history, zone, calendar), base_fahrenheit
    )


def build_features(
    demand: DataFrame,
    locations: DataFrame,
    weather: DataFrame,
    series_groups: Groups | None = None,
    locale: Locale = NEW_YORK,
) -> DataFrame:
    """Build the feature table: the label and 22 features for every hourly load record with matching weather.

    ``demand`` and ``weather`` may contain duplicates, which are dropped in the shuffles required by the lags and the
    join. All three inputs are counted first, so they should be materialized. Pass ``series_groups`` if the group sizes
    have already been computed.
    """
    series_groups = series_groups or Groups.measure(demand, ["series_id"])
    joined_df = join_weather(
        demand,
        with_join_hint(locations),
        _prepare_weather_for_join(weather, series_groups.n_rows),
    )
    measurements = series_groups.distinct(
        joined_df.select(*SERIES_HOUR, *MEASUREMENT_COLUMNS)
    )
    return add_hour_features(
        TABLE_HISTORY.add_to(measurements, series_groups), locale
    ).select(*FEATURE_TABLE_COLUMNS)


def _prepare_weather_for_join(weather: DataFrame, n_load_rows: int) -> DataFrame:
    """Deduplicate by location and period, with partitions sized for the join. The load side is shuffled to match."""
    location_groups = Groups.measure(weather, ["location_id"])
    if location_groups.oversized:
        # Only an oversized group can have enough duplicates of one row to need map-side deduplication.
        weather = weather.dropDuplicates(list(LOCATION_HOUR))
    n_partitions = math.ceil((location_groups.n_rows + n_load_rows) / _JOIN_TASK_ROWS)
    return repartition_by_keys(weather, LOCATION_HOUR, n_partitions).dropDuplicates(
        list(LOCATION_HOUR)
    )


def build_holiday_calendar(df: DataFrame, zone: str = LOCAL_ZONE) -> DataFrame:
    """Return the federal holidays for every local calendar year spanned by the ``period`` column."""
    first_year, last_year = (
        year(local_date(agg_fn("period"), zone)) for agg_fn in (F.min, F.max)
    )
    years = df.agg(sequence(first_year, last_year).alias("years")).select(
        explode("years").alias("year")
    )
    first_day, last_day = (
        unix_date(make_date("year", lit(m), lit(d))) for m, d in ((1, 1), (12, 31))
    )
    days = years.select(explode(sequence(first_day, last_day)).alias("day"))
    date = date_from_unix_date("day")
    return days.filter(is_federal_holiday(date)).select(
        date.alias("holiday_date"), (~is_actual_holiday(date)).alias("observed")
    )


def has_all_features() -> Column:
    """Return whether all features in a feature table row are non-null.

    Only weather and history features can be null. Checking the rest would make Catalyst recompute them in the filter.
    """
    return all_not_null(
        [*WEATHER_VARIABLES, *TABLE_HISTORY.lag_columns, *TABLE_HISTORY.mean_columns]
    )


def all_not_null(columns: Sequence[str]) -> Column:
    """Return whether all the given columns are non-null."""
    return expr(" AND ".join(f"`{name}` IS NOT NULL" for name in columns) or "true")


def to_double_array(columns: Sequence[str] = FEATURES) -> Column:
    """Combine the columns into an array of doubles, casting booleans to 0 or 1."""
    return expr(
        "array(" + ", ".join(f"CAST(`{name}` AS DOUBLE)" for name in columns) + ")"
    )


def column_name_at(index: Column | str, columns: Sequence[str] = FEATURES) -> Column:
    """Return the column name for a zero-based index into ``to_double_array(columns)``."""
    return get(lit(list(columns)), index)
