"""Skew-aware window operations (lags, ranks, running totals) that stay parallel when one group is very large.

A window sorts each group in a single task. That is the cheapest plan for regular groups but a bottleneck for one that
holds a large fraction of the table. ``Groups`` counts rows per key once. Regular groups then use a plain window, while
oversized groups are range-partitioned by their sort order and recombined, with identical results.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    desc,
    explode,
    expr,
    floor,
    isnotnull,
    least,
    lit,
    monotonically_increasing_id,
    sequence,
    spark_partition_id,
    when,
)

from loadcast.sinks.scratch import materialize

# Spark config key for the maximum rows of a single group per task. The default is eleven years of hourly data.
MAX_GROUP_ROWS = "spark.loadcast.maxGroupRows"
DEFAULT_MAX_GROUP_ROWS = 100_000

# Target rows per task, keeping groups intact. Spark would size partitions by compressed bytes, which allows millions
# of rows per task, and even more once the session's shuffle partition count is reached.
_TASK_ROWS = 500_000

# Split at most this many of the largest groups. Any other group holds under 1/10,000 of the table, which is no more
# than one core's share even on a large cluster, so splitting it has no benefit over a plain window.
_MAX_OVERSIZED_GROUPS = 10_000

_AGGREGATES = {"sum": F.sum, "min": F.min}
_RANGE_COLUMNS = ("_range", "_id", "_first_id", "_carried", "_total")

Transform = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class Groups:
    """A skew-aware grouping of a table by non-null ``keys``. With no keys, the whole table is one group.

    ``oversized`` holds the key hashes of groups larger than ``max_rows``, and ``n_rows`` is the total row count.
    """

    keys: tuple[str, ...]
    max_rows: int
    oversized: tuple[int, ...]
    n_rows: int = 0

    @classmethod
    def measure(cls, df: DataFrame, keys: Sequence[str]) -> "Groups":
        """Detect oversized groups with a single partially aggregated count over the key columns.

        The result can be reused for any DataFrame whose groups are about the same size as those of ``df`` or smaller,
        so pass the cheapest one to scan: the raw table rather than a derived one.
        """
        max_rows = int(
            df.sparkSession.conf.get(MAX_GROUP_ROWS, str(DEFAULT_MAX_GROUP_ROWS))
        )
        group_sizes = df.groupBy(expr(_key_hash(keys)).alias("key_hash")).count()
        # Regular groups are summed into a single row with a null hash, which sorts first.
        oversized_hash = when(col("count") > max_rows, col("key_hash")).alias(
            "key_hash"
        )
        totals = group_sizes.groupBy(oversized_hash).agg(F.sum("count").alias("n_rows"))
        largest = (
            totals.orderBy(isnotnull("key_hash"), desc("n_rows"))
            .limit(_MAX_OVERSIZED_GROUPS + 1)
            .collect()
        )
        oversized = tuple(row.key_hash for row in largest if row.key_hash is not None)[
            :_MAX_OVERSIZED_GROUPS
        ]
        n_rows = (
            df.count()
            if len(largest) > _MAX_OVERSIZED_GROUPS
            else sum(row.n_rows for row in largest)
        )
        return cls(tuple(keys), max_rows, oversized, n_rows)

    def distinct(self, df: DataFrame) -> DataFrame:
        """Deduplicate rows, sharing the shuffle with downstream per-group operations."""
        return self.merged(df, lambda subset_df: subset_df.distinct())

    def merged(self, df: DataFrame, agg_fn: Transform) -> DataFrame:
        """Aggregate by the keys and additional columns, sharing the shuffle with per-group operations.

        Only an oversized group can have enough rows per aggregation key to need map-side partial aggregation.
        """

        def repartition_and_aggregate(subset_df: DataFrame) -> DataFrame:
            return agg_fn(
                repartition_by_keys(
                    subset_df, self.keys, math.ceil(self.n_rows / _TASK_ROWS)
                )
                if self.keys
                else subset_df
            )

        return self._by_size(df, repartition_and_aggregate, agg_fn)

    def numbered(
        self, df: DataFrame, order_by: Sequence[str], index_col: str, size_col: str
    ) -> DataFrame:
        """Add each row's zero-based index within its group, and the group's size."""

        def apply_window(subset_df: DataFrame) -> DataFrame:
            preceding, total = _preceding_and_total_aggregates(
                "sum", lit(1), self.keys, order_by
            )
            return subset_df.withColumns(
                {index_col: coalesce(preceding, lit(0)), size_col: total}
            )

        return self._by_size(
            df,
            apply_window,
            lambda subset_df: self._numbered_in_ranges(
                subset_df, order_by, index_col, size_col
            ),
        )

    def running(
        self,
        df: DataFrame,
        order_by: Sequence[str],
        agg_name: Literal["sum", "min"],
        value: Column,
        preceding_col: str,
        total_col: str,
    ) -> DataFrame:
        """Add the sum or minimum of ``value`` over preceding rows (null for the first row) and over the whole group."""

        def apply_window(subset_df: DataFrame) -> DataFrame:
            return subset_df.withColumns(
                dict(
                    zip(
                        (preceding_col, total_col),
                        _preceding_and_total_aggregates(
                            agg_name, value, self.keys, order_by
                        ),
                    )
                )
            )

        def apply_by_range(subset_df: DataFrame) -> DataFrame:
            within_range, _ = _preceding_and_total_aggregates(
                agg_name, value, [*self.keys, "_range"], order_by
            )
            prior_ranges = col("_carried")
            combined = (
                least(prior_ranges, within_range)
                if agg_name == "min"
                else prior_ranges + within_range
            )
            new_cols = {
                preceding_col: coalesce(combined, prior_ranges, within_range),
                total_col: col("_total"),
            }
            return (
                self._ranges(subset_df, order_by, agg_name, value)
                .withColumns(new_cols)
                .drop(*_RANGE_COLUMNS)
            )

        return self._by_size(df, apply_window, apply_by_range)

    def sliding(
        self,
        df: DataFrame,
        order_by: Sequence[str],
        window_fn: Callable[[DataFrame, WindowSpec], DataFrame],
        behind: int,
        ahead: int = 0,
    ) -> DataFrame:
        """Apply ``window_fn(df, window)``, which may read at most ``behind`` preceding and ``ahead`` following rows.

        ``order_by`` must be unique within a group. Oversized groups are split into chunks, each padded with the rows
        it needs from adjacent chunks. The overlapping rows are dropped afterwards.
        """

        def apply_window(subset_df: DataFrame) -> DataFrame:
            return window_fn(
                subset_df, Window.partitionBy(*self.keys).orderBy(*order_by)
            )

        def get_chunk_id(offset: int) -> Column:
            return floor((col("_place") + offset) / max(self.max_rows, behind, ahead))

        def apply_by_chunk(subset_df: DataFrame) -> DataFrame:
            indexed_df = self._numbered_in_ranges(
                subset_df, order_by, "_place", "_size"
            )
            padded_df = indexed_df.withColumn(
                "_piece", explode(sequence(get_chunk_id(-ahead), get_chunk_id(behind)))
            )
            windowed_df = window_fn(
                padded_df, Window.partitionBy(*self.keys, "_piece").orderBy(*order_by)
            )
            return windowed_df.filter(col("_piece") == get_chunk_id(0)).drop(
                "_piece", "_place", "_size"
            )

        return self._by_size(df, apply_window, apply_by_chunk)

    def _by_size(
        self, df: DataFrame, regular_fn: Transform, oversized_fn: Transform
    ) -> DataFrame:
        """Transform regular and oversized groups separately, then union the results.

        The filters are pushed down to the scans, so chained steps process each row once.
        """
        if not self.oversized:
            return regular_fn(df)
        hash_literals = ", ".join(f"{key_hash}L" for key_hash in self.oversized)
        is_oversized = expr(f"{_key_hash(self.keys)} IN ({hash_literals})")
        return regular_fn(df.filter(~is_oversized)).unionByName(
            oversized_fn(df.filter(is_oversized))
        )

    def _numbered_in_ranges(
        self, df: DataFrame, order_by: Sequence[str], index_col: str, size_col: str
    ) -> DataFrame:
        new_cols = {
            index_col: coalesce("_carried", lit(0)) + col("_id") - col("_first_id"),
            size_col: col("_total"),
        }
        return (
            self._ranges(df, order_by, "sum", lit(1))
            .withColumns(new_cols)
            .drop(*_RANGE_COLUMNS)
        )

    def _ranges(
        self, df: DataFrame, order_by: Sequence[str], agg_name: str, value: Column
    ) -> DataFrame:
        """Range-partition and sort the rows, adding the aggregate over each group's preceding partitions.

        Range partitioning balances any distribution, but it relies on sampling. The partitions are materialized so
        that all consumers and retried tasks see the same boundaries.
        """
        sort_cols = (*self.keys, *order_by)
        range_keys = (*self.keys, "_range")
        partitioned_df = materialize(
            df.repartitionByRange(*sort_cols)
            .sortWithinPartitions(*sort_cols)
            .withColumns(
                {"_range": spark_partition_id(), "_id": monotonically_increasing_id()}
            )
        )
        subtotals = partitioned_df.groupBy(*range_keys).agg(
            _AGGREGATES[agg_name](value).alias("own"), F.min("_id").alias("_first_id")
        )
        prior_ranges, total = _preceding_and_total_aggregates(
            agg_name, col("own"), self.keys, ["_range"]
        )
        summary = subtotals.select(
            *range_keys,
            "_first_id",
            prior_ranges.alias("_carried"),
            total.alias("_total"),
        )
        # Safe to broadcast: the summary has at most one row per shuffle partition plus one per oversized group.
        return partitioned_df.join(broadcast(summary), list(range_keys))


def repartition_by_keys(
    df: DataFrame, keys: Sequence[str], min_partitions: int
) -> DataFrame:
    """Hash-partition by ``keys``, rounding ``min_partitions`` up to a multiple of the core count.

    For small tables, Spark chooses the partition count.
    """
    spark = df.sparkSession
    cores = spark.sparkContext.defaultParallelism
    if min_partitions <= min(
        cores, int(spark.conf.get("spark.sql.shuffle.partitions"))
    ):
        return df.repartition(*keys)
    return df.repartition(cores * math.ceil(min_partitions / cores), *keys)


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    index_col: str,
) -> DataFrame:
    """Return the first ``n`` rows of each group, with their zero-based index in ``index_col``.

    For ``n`` up to ``spark.sql.optimizer.windowGroupLimitThreshold`` (1,000) Spark applies the limit in every task
    before the shuffle, so no single task receives an entire oversized group.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return (
        df.withColumn(index_col, row_number)
        .filter(col(index_col) <= n)
        .withColumn(index_col, col(index_col) - 1)
    )


def _key_hash(keys: Sequence[str]) -> str:
    return "xxhash64(0" + "".join(f", `{key}`" for key in keys) + ")"


def _preceding_and_total_aggregates(
    agg_name: str, value: Column, keys: Sequence[str], order_by: Sequence[str]
) -> tuple[Column, Column]:
    window = Window.partitionBy(*keys).orderBy(*order_by)
    aggregate = _AGGREGATES[agg_name](value)
    return (
        aggregate.over(window.rowsBetween(Window.unboundedPreceding, -1)),
        aggregate.over(
            window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
        ),
    )
