"""Streaming ingestion of the demand and weather feeds."""

from pyspark.sql import DataFrame, SparkSession

from loadcast.functions.clock import LOCAL_ZONE
from loadcast.plans.ingestion import Feed, build_demand_feed, build_weather_feed
from loadcast.sinks.warehouse import Warehouse
from loadcast.sources.demand_pages import LOOKBACK_HOURS
from loadcast.sources.tables import repartition_for_parsing, stream_table
from loadcast.sources.weather_payloads import PAST_DAYS
from loadcast.streaming.runner import CATCH_UP, Pace, run_stream


def stream_ingest_demand(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    pace: Pace = CATCH_UP,
    lookback_hours: int = LOOKBACK_HOURS,
) -> DataFrame:
    """Upsert demand pages as they land and return the demand table. Late-arriving pages never overwrite newer data."""
    return _stream_feed(
        build_demand_feed(lookback_hours),
        Warehouse(spark, warehouse_dir),
        data_dir,
        pace,
    )


def stream_ingest_weather(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    pace: Pace = CATCH_UP,
    past_days: int = PAST_DAYS,
    feed_zone: str = LOCAL_ZONE,
) -> DataFrame:
    """Upsert weather payloads as they land and return the weather table.

    Hours are classified as forecasts by the payload's pull time, not its arrival time.
    """
    return _stream_feed(
        build_weather_feed(past_days, feed_zone),
        Warehouse(spark, warehouse_dir),
        data_dir,
        pace,
    )


def _stream_feed(
    feed: Feed, warehouse: Warehouse, data_dir: str, pace: Pace
) -> DataFrame:
    job_name = f"stream_ingest_{feed.name}"
    table = feed.open_table(warehouse, data_dir)

    def upsert_batch(batch_df: DataFrame) -> None:
        warehouse.report(
            job_name,
            feed.screen(repartition_for_parsing(batch_df), warehouse).upsert_into(
                table
            ),
        )

    stream_df = stream_table(
        warehouse.spark, data_dir, feed.landing, pace.files_per_batch
    )
    run_stream(job_name, stream_df, upsert_batch, warehouse, pace)
    return feed.readings(warehouse)
