"""Streaming jobs that score prediction requests."""

from pyspark.sql import DataFrame, SparkSession

from loadcast.columns import PREDICTION
from loadcast.models.series_registry import SeriesRegistry
from loadcast.plans.serving import (
    answer_requests,
    pooled_answers,
    pooled_service,
    reply_rows,
)
from loadcast.sinks import layout
from loadcast.sinks.warehouse import Warehouse
from loadcast.sources.requests import check_requests
from loadcast.sources.tables import repartition_for_parsing, stream_table
from loadcast.streaming.runner import CATCH_UP, Pace, run_stream


def stream_score_requests(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    pace: Pace = CATCH_UP,
) -> DataFrame:
    """Score each request once with the serving model for its series, and return all predictions made so far.

    A redelivered request keeps its existing response. Invalid requests are quarantined without failing the stream.
    Serving models are resolved once, when the stream starts.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    serving_models = SeriesRegistry(warehouse, data_dir).in_service()
    requests_df = stream_table(
        spark, data_dir, "scoring_requests", pace.files_per_batch
    )

    def score_batch(batch_df: DataFrame) -> None:
        answer_requests(
            check_requests(repartition_for_parsing(batch_df, "request_id")),
            warehouse,
            serving_models,
        )

    run_stream("stream_score_requests", requests_df, score_batch, warehouse, pace)
    predictions_df = reply_rows(warehouse.table(layout.PREDICTION_RESPONSES).read())
    return predictions_df.select(
        "request_id", "position", "series_id", "received_at", "model_id", PREDICTION
    )


def stream_score_pooled(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str,
    pace: Pace = CATCH_UP,
    strict: bool = False,
) -> DataFrame:
    """Run ``score_pooled`` as a stream, using the model version serving at startup. Restart to pick up a promotion."""
    warehouse = Warehouse(spark, warehouse_dir)
    score_batch = pooled_service(warehouse, strict)
    requests_df = stream_table(
        spark, data_dir, "scoring_requests", pace.files_per_batch
    )
    run_stream(
        "stream_score_pooled",
        requests_df,
        lambda batch_df: score_batch(repartition_for_parsing(batch_df, "request_id")),
        warehouse,
        pace,
    )
    return pooled_answers(warehouse)
