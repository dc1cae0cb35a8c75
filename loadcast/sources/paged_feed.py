"""Fetch a paginated demand feed on the executors. The caller supplies the page source."""

import logging
from collections.abc import Callable, Iterator
from datetime import UTC, datetime
from functools import reduce
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_compact,
    col,
    explode,
    expr,
    greatest,
    least,
    lit,
    sequence,
    transform,
    unix_seconds,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import StructType

from loadcast.functions.clock import format_hour
from loadcast.operators.joins import join_dimension
from loadcast.operators.latest import get_latest_records
from loadcast.sinks.scratch import materialize
from loadcast.sources.demand_pages import (
    DEMAND_TYPE,
    LOOKBACK_HOURS,
    parse_pages,
    pull_window,
)
from loadcast.sources.tables import SCHEMAS

PAGE_LENGTH = 5000

# Each request batch multiplies the total number of pages requested for a pull by up to this factor.
_BATCH_GROWTH_FACTOR = 64

_PAGE_KEYS = ["pull_id", "page_offset"]

# Maps each pull row with a ``page_offset`` to at most one row in the landing table's schema.
PageSource = Callable[[DataFrame], DataFrame]


class PageRequest(NamedTuple):
    """A request for one page. The feed filters by the facets and the inclusive range of hours."""

    series_id: int
    respondent: str
    type: str
    start: str
    end: str
    page_offset: int
    page_length: int


class FetchResult(NamedTuple):
    """The raw fetched ``pages``, and the ``pulls`` with ``pages_expected``, ``pages_read`` and ``succeeded``."""

    pages: DataFrame
    pulls: DataFrame


def fetch_pulls(pulls_df: DataFrame, source: PageSource) -> FetchResult:
    """Fetch every page of each pull (``pull_id``, ``series_id``, ``respondent``, ``pulled_at``).

    The first pages are fetched together and report the totals. The rest follow in growing batches, only for pulls with
    no failed page so far, so a broken feed or an implausible total costs few requests. Responses are materialized
    immediately, since the feed may not return the same data again.
    """

    def parse_valid_pages(pages_df: DataFrame) -> DataFrame:
        return parse_pages(pages_df).filter(col("reason").isNull())

    batches = [materialize(source(pulls_df.withColumn("page_offset", lit(0))))]
    first_pages_df = parse_valid_pages(batches[0]).filter(
        "total IS NOT NULL AND page_length > 0"
    )
    pages_expected = greatest(
        expr("(total + page_length - 1) DIV page_length"), lit(1)
    ).alias("pages_expected")
    progress_df = pulls_df.join(
        first_pages_df.select("pull_id", "page_length", pages_expected),
        "pull_id",
        "left",
    )
    progress_df = materialize(
        progress_df.withColumn(
            "pages_read", col("pages_expected").isNotNull().cast("long")
        )
    )

    n_requested = 1
    while not (
        pending_df := progress_df.filter(
            (col("pages_read") == n_requested) & (col("pages_expected") > n_requested)
        )
    ).isEmpty():
        page_numbers = sequence(
            lit(n_requested),
            least("pages_expected", lit(n_requested * _BATCH_GROWTH_FACTOR)) - 1,
        )
        offsets = transform(
            page_numbers,
            lambda page_number: (page_number * col("page_length")).try_cast("int"),
        )
        requests_df = pending_df.select(
            *pulls_df.columns, explode(array_compact(offsets)).alias("page_offset")
        )
        batches.append(materialize(source(requests_df)))
        page_counts_df = progress_df.join(
            parse_valid_pages(batches[-1]).groupBy("pull_id").count(), "pull_id", "left"
        )
        pages_read = col("pages_read") + zeroifnull("count")
        progress_df = materialize(
            page_counts_df.withColumn("pages_read", pages_read).drop("count")
        )
        n_requested *= _BATCH_GROWTH_FACTOR

    status_df = progress_df.drop("page_length").withColumn(
        "succeeded", expr("pages_read <=> pages_expected")
    )
    return FetchResult(reduce(DataFrame.unionByName, batches), status_df)


def live_source(
    fetch: Callable[[PageRequest], str],
    page_length: int = PAGE_LENGTH,
    lookback_hours: int = LOOKBACK_HOURS,
    connections: int = 8,
) -> PageSource:
    """Build a page source that calls ``fetch`` in at most ``connections`` tasks. An ``OSError`` yields a null body."""

    def fetch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_index, fields in enumerate(
                batch.select(PageRequest._fields).to_pylist()
            ):
                try:
                    body = fetch(PageRequest(**fields))
                except OSError as exc:
                    logging.warning("no answer for %s: %s", fields, exc)
                    body = None
                landed_at = pa.array([datetime.now(UTC)], pa.timestamp("us", "UTC"))
                row = batch.slice(row_index, 1).append_column(
                    "body", pa.array([body], pa.string())
                )
                yield row.append_column("landed_at", landed_at)

    def fetch_pages(requests_df: DataFrame) -> DataFrame:
        start, end = (
            format_hour(unix_seconds(hour)) for hour in pull_window(lookback_hours)
        )
        request_cols = {
            "type": lit(DEMAND_TYPE),
            "start": start,
            "end": end,
            "page_length": lit(page_length),
        }
        prepared_df = requests_df.withColumns(
            {**request_cols, "page_id": xxhash64(*_PAGE_KEYS)}
        ).repartition(connections)
        responses_df = prepared_df.mapInArrow(
            fetch_partition,
            f"{prepared_df.schema.toDDL()}, body string, landed_at timestamp",
        )
        return responses_df.select(*StructType.fromDDL(SCHEMAS["demand_pages"]).names)

    return fetch_pages


def landed_source(pages_df: DataFrame) -> PageSource:
    """Build a page source that reads the latest valid page for each pull and offset from a landing table."""

    def read_pages(requests_df: DataFrame) -> DataFrame:
        matched_df = join_dimension(
            pages_df, requests_df.select(*_PAGE_KEYS), _PAGE_KEYS, "left_semi"
        ).withColumn("answer", col("body"))
        valid_df = (
            parse_pages(matched_df)
            .filter(col("reason").isNull())
            .withColumn("body", col("answer"))
        )
        return get_latest_records(
            valid_df.select(*pages_df.columns), _PAGE_KEYS, ["page_id"]
        )

    return read_pages
