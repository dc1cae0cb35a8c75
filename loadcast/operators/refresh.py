"""Incremental refresh of the feature rows affected by new or revised readings."""

from collections.abc import Callable
from datetime import date

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    explode,
    greatest,
    lag,
    least,
    lit,
    struct,
    when,
    zeroifnull,
)

from loadcast.columns import FEATURES, LABEL, SERIES_HOUR
from loadcast.functions.clock import add_hours, utc_date
from loadcast.operators.features import MEASUREMENT_COLUMNS, Locale, add_hour_features
from loadcast.operators.groups import Groups
from loadcast.operators.joins import join_dimension
from loadcast.operators.lags import TABLE_HISTORY
from loadcast.sinks.scratch import materialize

_COLUMNS = (*SERIES_HOUR, *MEASUREMENT_COLUMNS)
_LOOKBACK_ROWS = TABLE_HISTORY.reach

# Lags are row-based, so gaps extend the lookback in time. Scanning twice the lookback in hours finds enough rows,
# except for new series and long outages.
_SCAN_MARGIN_HOURS = 2 * _LOOKBACK_ROWS

# Reads the stored feature rows for an inclusive UTC date range. May also return rows outside the range.
StoredRowsReader = Callable[[date, date], DataFrame]


def find_changed_rows(incoming: DataFrame, stored: DataFrame) -> DataFrame:
    """Return the joined load and weather rows that are new or whose readings differ from the stored feature rows."""
    new = incoming.select(*_COLUMNS).alias("new")
    old = stored.select(*_COLUMNS).alias("old")
    same_key = [col(f"new.{name}") == col(f"old.{name}") for name in SERIES_HOUR]
    same_readings = struct(*(f"new.{name}" for name in MEASUREMENT_COLUMNS)) == struct(
        *(f"old.{name}" for name in MEASUREMENT_COLUMNS)
    )
    return new.join(old.hint("merge"), [*same_key, same_readings], "left_anti")


def compute_period_spans(rows: DataFrame) -> DataFrame:
    """Return the ``first`` and ``last`` period of each series."""
    return rows.groupBy("series_id").agg(
        F.min("period").alias("first"), F.max("period").alias("last")
    )


def extend_period_spans(spans: DataFrame, changed: DataFrame) -> DataFrame:
    """Return the period span of each changed series, extended to include its ``changed`` rows."""
    existing_spans = spans.join(compute_period_spans(changed), "series_id", "left_semi")
    endpoints = existing_spans.select(
        "series_id", explode(array("first", "last")).alias("period")
    )
    return compute_period_spans(endpoints.union(changed.select(*SERIES_HOUR)))


def recompute_affected_rows(
    changed: DataFrame,
    read_stored: StoredRowsReader,
    stored_spans: DataFrame,
    locale: Locale,
) -> DataFrame:
    """Recompute features for the ``changed`` rows and the stored rows whose lags and rolling means depend on them.

    ``changed`` is read several times and should be materialized. Its rows are flagged as ``touched`` in the result.
    """
    context = _read_context_rows(changed, read_stored, stored_spans).join(
        changed, list(SERIES_HOUR), "left_anti"
    )
    rows = materialize(
        context.withColumn("touched", lit(False)).unionByName(
            changed.withColumn("touched", lit(True))
        )
    )
    derived = Groups.measure(rows, ["series_id"]).sliding(
        rows, ["period"], _derive_history_features, _LOOKBACK_ROWS
    )
    return add_hour_features(derived.filter("reached"), locale).select(
        *SERIES_HOUR, "touched", LABEL, *FEATURES
    )


def _derive_history_features(rows: DataFrame, window: WindowSpec) -> DataFrame:
    running_window = window.rowsBetween(Window.unboundedPreceding, 0)
    last_changed = F.max(when(col("touched"), col("period"))).over(running_window)
    lookback_start = coalesce(lag("period", _LOOKBACK_ROWS).over(window), last_changed)
    return TABLE_HISTORY.over(
        rows.withColumn("reached", last_changed >= lookback_start), window
    )


def _read_context_rows(
    changed: DataFrame, read_stored: StoredRowsReader, stored_spans: DataFrame
) -> DataFrame:
    """Read the stored rows in each series' changed span, plus at least ``_LOOKBACK_ROWS`` on each side if available.

    Partitions near the span are scanned first. The rest of a series' stored span is scanned only if those partitions
    have too few rows and the stored span extends beyond them, so a new series never triggers a historical scan.
    """
    period = col("period")
    margins = {
        "near_from": add_hours("first", -_SCAN_MARGIN_HOURS),
        "near_to": add_hours("last", _SCAN_MARGIN_HOURS),
    }
    spans = materialize(compute_period_spans(changed).withColumns(margins))
    start, end = spans.agg(
        utc_date(F.min("near_from")), utc_date(F.max("near_to"))
    ).first()
    if start is None:
        return changed

    in_range = join_dimension(
        read_stored(start, end).select(*_COLUMNS), spans, ["series_id"]
    )
    nearby_rows = in_range.filter(period.between(col("near_from"), col("near_to")))
    counts = nearby_rows.groupBy("series_id").agg(
        count_if(period < col("first")).alias("earlier"),
        count_if(period > col("last")).alias("later"),
    )
    stored_bounds = stored_spans.withColumnsRenamed(
        {"first": "oldest", "last": "newest"}
    )

    def fallback_span(
        count_column: str, has_more_rows: Column, first: Column, last: Column
    ) -> Column:
        span = struct(first.alias("first"), last.alias("last"))
        return when((zeroifnull(count_column) < _LOOKBACK_ROWS) & has_more_rows, span)

    oldest, newest, near_from, near_to = map(
        col, ("oldest", "newest", "near_from", "near_to")
    )
    scans = {
        "before": fallback_span(
            "earlier", oldest < near_from, oldest, least(newest, near_from)
        ),
        "after": fallback_span(
            "later", newest > near_to, greatest(oldest, near_to), newest
        ),
    }
    fallback = materialize(
        spans.join(stored_bounds, "series_id")
        .join(counts, "series_id", "left")
        .withColumns(scans)
    )
    date_ranges = fallback.agg(
        *(
            array(utc_date(F.min(f"{side}.first")), utc_date(F.max(f"{side}.last")))
            for side in scans
        )
    )

    context = nearby_rows.select(*_COLUMNS)
    for side, outside_margin, (first_day, last_day) in zip(
        scans, (period < near_from, period > near_to), date_ranges.first()
    ):
        if first_day is not None:
            extra_rows = join_dimension(
                read_stored(first_day, last_day),
                fallback.filter(col(side).isNotNull()),
                ["series_id"],
            )
            context = context.unionByName(
                extra_rows.filter(outside_margin).select(*_COLUMNS)
            )
    return context
