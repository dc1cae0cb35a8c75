"""Parsing and validation for the demand feed: JSON pages of hourly records."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    exists,
    posexplode,
    posexplode_outer,
    transform,
    when,
)

from loadcast.functions.clock import add_hours, floor_hour, parse_utc_hour
from loadcast.functions.evaluation import evaluate_once
from loadcast.functions.json_bodies import get_json_array, is_complete_json, parse_body
from loadcast.functions.numbers import parse_decimal

PAGE_BODY_SCHEMA = """struct<response: struct<
    total: string,
    data: array<struct<period: string, respondent: string, type: string, value: string>>>>"""

DEMAND_TYPE = "D"

# Every pull refetches this many past hours to pick up revised readings and backfill missed runs.
LOOKBACK_HOURS = 48


def parse_pages(pages: DataFrame) -> DataFrame:
    """Parse each page into one row with its ``records``, reported ``total`` and rejection ``reason``, if any.

    The whole page is rejected if any record lacks a valid period. Only rejected pages keep their ``body``.
    """
    body = col("body")
    typed_records = transform(
        "response.data",
        lambda record: record.withField("period", parse_utc_hour(record["period"])),
    )
    parsed_df = pages.withColumn(
        "response", evaluate_once(parse_body(body, PAGE_BODY_SCHEMA)["response"])
    )
    parsed_df = parsed_df.withColumn("records", evaluate_once(typed_records))

    has_invalid_period = exists("records", lambda record: record["period"].isNull())
    reason = (
        when(col("records").isNotNull(), when(has_invalid_period, "bad_time"))
        .when(body.isNull(), "no_body")
        .when(~is_complete_json(body), "not_json")
        .when(get_json_array(body, "$.response.data").isNull(), "missing_array")
        .otherwise("bad_time")
    )
    total = col("response.total")
    return (
        parsed_df.withColumns(
            {
                "reason": reason,
                "total": when(total.rlike(r"\A\d{1,18}\z"), total).try_cast("long"),
            }
        )
        .withColumn("body", when(col("reason").isNotNull(), body))
        .drop("response")
    )


def explode_page_records(parsed: DataFrame, keep_empty: bool = False) -> DataFrame:
    """Explode valid pages into one row per record. An invalid value becomes null and its row is kept.

    ``respondent`` comes from the record; the page's requested respondent is renamed to ``asked_respondent``.
    With ``keep_empty``, a page without records produces one row with a null ``position``.
    """
    valid_df = parsed.filter(col("reason").isNull()).withColumnRenamed(
        "respondent", "asked_respondent"
    )
    explode = posexplode_outer if keep_empty else posexplode
    exploded_df = valid_df.select("*", explode("records").alias("position", "record"))
    records_df = exploded_df.select("*", "record.*").drop(
        "records", "record", "reason", "body"
    )
    return records_df.withColumn("value", parse_decimal(col("value")))


def pull_window(lookback_hours: int = LOOKBACK_HOURS) -> tuple[Column, Column]:
    """Return the first and last hour requested by a pull."""
    end = floor_hour("pulled_at")
    return add_hours(end, -lookback_hours), end


def judge_records(
    parsed: DataFrame, lookback_hours: int = LOOKBACK_HOURS, keep_empty: bool = False
) -> DataFrame:
    """Return ``explode_page_records`` with a ``verdict``: ``off_facet``, ``too_old``, ``too_new`` or ``kept``."""
    start, end = pull_window(lookback_hours)
    matches_facets = (col("type") == DEMAND_TYPE) & (
        col("respondent") == col("asked_respondent")
    )
    verdict = (
        when(~matches_facets.eqNullSafe(True), "off_facet")
        .when(col("period") < start, "too_old")
        .when(col("period") > end, "too_new")
        .otherwise("kept")
    )
    return explode_page_records(parsed, keep_empty).withColumn(
        "verdict", when(col("position").isNotNull(), verdict)
    )
