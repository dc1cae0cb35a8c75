"""Jobs that parse raw feed deliveries into typed rows and audit their ingestion."""

from pyspark.sql import Column, DataFrame, SparkSession, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    array_size,
    coalesce,
    col,
    count,
    count_if,
    expr,
    greatest,
    lag,
    lit,
    max_by,
    min_by,
    struct,
    try_mod,
    unix_seconds,
    when,
)

from loadcast.columns import SERIES_HOUR, WEATHER_VARIABLES
from loadcast.functions.clock import (
    classify_dst_transition,
    epoch_hour,
    format_hour,
    epoch_hour_to_timestamp,
    to_instant,
)
from loadcast.operators.groups import Groups
from loadcast.operators.joins import join_dimension
from loadcast.operators.latest import get_latest_records
from loadcast.plans.ingestion import (
    DEMAND_FEED,
    FEEDS,
    Feed,
    validate_export_lines,
    validate_weather_grids,
)
from loadcast.session import map_concurrently
from loadcast.sinks import layout
from loadcast.sinks.scratch import materialize
from loadcast.sinks.warehouse import Warehouse
from loadcast.sources import demand_pages, weather_payloads
from loadcast.sources.demand_csv import CSV_FIELDS
from loadcast.sources.demand_pages import (
    LOOKBACK_HOURS,
    judge_records,
    explode_page_records,
    parse_pages,
)
from loadcast.sources.tables import read_deliveries, read_finite, read_table
from loadcast.sources.weather_payloads import (
    judge_hours,
    parse_payloads,
    explode_payload_hours,
)


def read_parsed_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_pages(read_deliveries(spark, data_dir, "demand_pages"))


def read_parsed_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_payloads(read_deliveries(spark, data_dir, "weather_payloads"))


def parse_demand_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode accepted demand pages into one typed row per record, including duplicates."""
    records = explode_page_records(read_parsed_pages(spark, data_dir))
    return records.select(
        "page_id",
        "position",
        "series_id",
        "pulled_at",
        "period",
        "respondent",
        "type",
        "value",
    )


def parse_weather_arrays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode accepted weather payloads into hourly rows. ``period`` is null for times in a DST gap or overlap."""
    return explode_payload_hours(read_parsed_payloads(spark, data_dir)).select(
        "payload_id",
        "position",
        "location_id",
        "pulled_at",
        "local_time",
        "period",
        "is_forecast",
        *WEATHER_VARIABLES,
    )


def expand_weather_grids(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Explode weather grids into one row per point, quarantining grids whose arrays don't match their time axis."""
    return validate_weather_grids(Warehouse(spark, warehouse_dir), data_dir).drop(
        "pulled_at"
    )


def read_demand_csv(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return one typed row per valid line of the CSV demand history. Malformed lines are quarantined."""
    lines = validate_export_lines(Warehouse(spark, warehouse_dir), data_dir)
    return lines.select("file_id", "series_id", *CSV_FIELDS)


def feed_quarantine(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Quarantine all landed deliveries that fail validation and return them with the rejection reason and raw body."""
    warehouse = Warehouse(spark, warehouse_dir)

    def quarantine_rejected(feed: Feed) -> DataFrame:
        return feed.quarantine(
            feed.parse(read_deliveries(spark, data_dir, feed.landing)), warehouse
        )

    pages, payloads = map_concurrently(spark, quarantine_rejected, FEEDS)
    return pages.unionByName(payloads)


def scan_demand_pulls(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Check each paginated demand pull for completeness.

    The total reported on the first page determines the expected offsets. Records from the expected pages are written
    to the ``pull_records`` table, where ``page_offset`` and ``position`` give their order within the pull.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    accepted_pages = read_parsed_pages(spark, data_dir).filter(col("reason").isNull())
    pages = materialize(
        get_latest_records(accepted_pages, ["pull_id", "page_offset"], ["page_id"])
    )

    offset = col("page_offset")
    total = col("total")
    length = col("page_length")
    pagination = pages.filter((offset == 0) & total.isNotNull() & (length > 0)).select(
        "pull_id", "total", "page_length"
    )
    expected_pages_df = join_dimension(
        pages.drop("total", "page_length"), pagination, ["pull_id"]
    ).filter(
        (offset == 0)
        | ((offset > 0) & (offset < total) & (try_mod(offset, length) == 0))
    )
    warehouse.table(layout.PULL_RECORDS).replace(
        explode_page_records(expected_pages_df).select(
            "pull_id",
            "page_offset",
            "position",
            "series_id",
            "pulled_at",
            "period",
            "respondent",
            "type",
            "value",
        )
    )

    pull_stats = expected_pages_df.groupBy("pull_id", "total", "page_length").agg(
        count("*").alias("pages_read"),
        F.sum(array_size("records")).alias("n_records"),
        F.min(array_min("records.period")).alias("first_period"),
        F.max(array_max("records.period")).alias("last_period"),
    )
    expected_page_count = greatest(
        expr("(total + page_length - 1) DIV page_length"), lit(1)
    )
    is_complete = (col("pages_read") == expected_page_count) & (
        col("n_records") == total
    )
    completeness_df = pull_stats.withColumns(
        {"pages_expected": expected_page_count, "complete": is_complete}
    )
    pulls = read_table(spark, data_dir, "demand_pages").select("pull_id").distinct()
    return (
        pulls.join(completeness_df, "pull_id", "left")
        .fillna({"pages_read": 0, "n_records": 0, "complete": False})
        .select(
            "pull_id",
            "total",
            "pages_expected",
            "pages_read",
            "n_records",
            "first_period",
            "last_period",
            "complete",
        )
    )


def demand_pull_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each accepted demand page's records by verdict: facet mismatch, outside the lookback window, or kept."""
    records = judge_records(read_parsed_pages(spark, data_dir), keep_empty=True)
    counts = records.groupBy("page_id", "series_id", "pulled_at").agg(
        *_verdict_counts("off_facet", "too_old", "too_new", "kept"),
        count_if((col("verdict") == "kept") & col("value").isNull()).alias("kept_null"),
    )
    start, end = (
        format_hour(unix_seconds(hour)) for hour in demand_pages.pull_window()
    )
    return counts.select(
        "page_id",
        "series_id",
        start.alias("window_start"),
        end.alias("window_end"),
        *counts.columns[3:],
    )


def weather_pull_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each accepted weather payload's hours by verdict: unresolved, outside the window, forecast, or kept."""
    hours = judge_hours(read_parsed_payloads(spark, data_dir), keep_empty=True)
    counts = hours.groupBy("payload_id", "location_id", "pulled_at").agg(
        *_verdict_counts("unresolved", "outside_window", "forecast", "kept")
    )
    start, end = weather_payloads.pull_window()
    return counts.select(
        "payload_id",
        "location_id",
        start.alias("window_start"),
        end.alias("window_end"),
        *counts.columns[3:],
    )


def resolve_clock_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the weather hours that fall in a DST gap or overlap, with both candidate timestamps for each."""
    local_timestamp = col("clock")
    unresolved_df = explode_payload_hours(read_parsed_payloads(spark, data_dir)).filter(
        col("period").isNull()
    )
    return unresolved_df.select(
        "payload_id",
        "position",
        "location_id",
        "local_time",
        classify_dst_transition(local_timestamp).alias("kind"),
        to_instant(local_timestamp, on_change="earlier").alias("earlier_period"),
        to_instant(local_timestamp, on_change="later").alias("later_period"),
    )


def demand_upsert_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the demand upsert and return the rows it would insert and the stored values it would change."""
    latest_df = DEMAND_FEED.winners(
        judge_records(read_parsed_pages(spark, data_dir))
    ).withColumnRenamed("value", "new_value")
    stored_df = read_finite(spark, data_dir, "demand_hourly").select(
        *SERIES_HOUR, col("value").alias("old_value")
    )
    target_df = stored_df.dropDuplicates(list(SERIES_HOUR)).withColumn(
        "change", lit("update")
    )
    joined_df = latest_df.join(target_df.hint("merge"), list(SERIES_HOUR), "left")
    changed_df = joined_df.filter(
        col("change").isNull() | ~col("old_value").eqNullSafe(col("new_value"))
    )
    return changed_df.fillna({"change": "insert"}).select(
        *SERIES_HOUR,
        "change",
        "old_value",
        "new_value",
        col("source_id").alias("page_id"),
        "pulled_at",
    )


def demand_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often overlapping pulls revise each reading and when it last changed, to help size the lookback."""
    readings = materialize(
        DEMAND_FEED.kept(judge_records(read_parsed_pages(spark, data_dir))).drop(
            "respondent"
        )
    )
    order_cols = layout.DEMAND.version

    def flag_changes(df: DataFrame, window: WindowSpec) -> DataFrame:
        value_changed = ~col("value").eqNullSafe(lag("value").over(window))
        return df.withColumn(
            "changed", lag("pulled_at").over(window).isNotNull() & value_changed
        )

    flagged_df = Groups.measure(readings, SERIES_HOUR).sliding(
        readings, order_cols, flag_changes, behind=1
    )
    return flagged_df.groupBy(*SERIES_HOUR).agg(
        count("*").alias("n_readings"),
        count_if("changed").alias("n_changes"),
        min_by("value", struct(*order_cols)).alias("first_value"),
        max_by("value", struct(*order_cols)).alias("last_value"),
        F.min("pulled_at").alias("first_pulled_at"),
        coalesce(
            F.max(when(col("changed"), col("pulled_at"))), F.min("pulled_at")
        ).alias("settled_at"),
    )


def missed_pulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report gaps between each series' successful hourly runs and the hours the next run's lookback can't recover."""
    accepted_pages = read_parsed_pages(spark, data_dir).filter(col("reason").isNull())
    runs = accepted_pages.select(
        "series_id", epoch_hour("pulled_at").alias("run")
    ).distinct()
    series_groups = Groups.measure(
        read_table(spark, data_dir, "demand_pages"), ["series_id"]
    )
    lagged_runs = series_groups.sliding(
        runs,
        ["run"],
        lambda df, window: df.withColumn("previous", lag("run").over(window)),
        behind=1,
    )
    missed_runs = col("run") - col("previous") - 1
    return lagged_runs.filter(missed_runs > 0).select(
        "series_id",
        epoch_hour_to_timestamp(col("previous")).alias("last_run"),
        epoch_hour_to_timestamp(col("run")).alias("next_run"),
        missed_runs.alias("missed_runs"),
        greatest(missed_runs - LOOKBACK_HOURS, lit(0)).alias("lost_hours"),
        (missed_runs <= LOOKBACK_HOURS).alias("healed"),
    )


def _verdict_counts(*verdicts: str) -> list[Column]:
    counts = (
        count_if(col("verdict") == verdict).alias(verdict) for verdict in verdicts
    )
    return [count("verdict").alias("pulled"), *counts]
