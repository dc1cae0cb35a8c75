"""Column means and cross-products: the sufficient statistics for a linear model.

Moments merge exactly, so each task pre-aggregates its partition and only a few kilobytes per group are shuffled. A
single pass supports any number of fits, on any subset of the columns and any union of the groups.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import spark_partition_id

from loadcast.operators.features import to_double_array

# Number of salt buckets used to merge one group's partial aggregates in parallel.
_MERGE_TASKS = 64

# Maximum number of groups a task buffers before flushing their aggregates.
_OPEN_GROUPS = 2048


@dataclass(frozen=True)
class Moments:
    """Row count, column means and ``scatter`` matrix (sums of products of deviations from the means)."""

    columns: tuple[str, ...]
    n: int
    mean: np.ndarray
    scatter: np.ndarray

    @classmethod
    def of(cls, columns: Sequence[str], rows: np.ndarray) -> "Moments":
        # Shift by the first row so that a constant column has a scatter of exactly zero.
        shifted = rows - rows[0]
        offset = shifted.mean(axis=0)
        deviations = shifted - offset
        return cls(
            tuple(columns), len(rows), rows[0] + offset, deviations.T @ deviations
        )

    @classmethod
    def from_bytes(cls, columns: Sequence[str], serialized: bytes) -> "Moments":
        values = np.frombuffer(serialized)
        n_cols = len(columns)
        return cls(
            tuple(columns),
            int(values[0]),
            values[1 : n_cols + 1],
            values[n_cols + 1 :].reshape(n_cols, n_cols),
        )

    def to_bytes(self) -> bytes:
        return np.concatenate([[self.n], self.mean, self.scatter.ravel()]).tobytes()

    def merge(self, other: "Moments") -> "Moments":
        """Combine two sets of moments (Chan, Golub and LeVeque 1979), avoiding the cancellation error of raw sums."""
        n = self.n + other.n
        delta = other.mean - self.mean
        scatter = (
            self.scatter
            + other.scatter
            + np.outer(delta, delta) * (self.n * other.n / n)
        )
        return Moments(self.columns, n, self.mean + delta * (other.n / n), scatter)

    def select(self, columns: Sequence[str]) -> "Moments":
        indices = [self.columns.index(name) for name in columns]
        return Moments(
            tuple(columns),
            self.n,
            self.mean[indices],
            self.scatter[np.ix_(indices, indices)],
        )

    @property
    def deviation(self) -> np.ndarray:
        """The population standard deviations."""
        return np.sqrt(np.diag(self.scatter) / self.n)


def moments_per_group(
    rows: DataFrame, key: str, columns: Sequence[str], clustered: bool = False
) -> DataFrame:
    """Return one row of serialized ``moments`` per key, for any number and size of groups. Columns must be non-null.

    Input already ``clustered`` into long runs of the same key is streamed as is. Otherwise it is sorted and may spill.
    """
    partial_df = _partly_merged(
        rows if clustered else rows.sortWithinPartitions(key), key, columns
    )
    return _merge_within_partitions(
        partial_df.repartition(key).sortWithinPartitions(key), key, columns
    )


def collect_moments(
    rows: DataFrame, key: str, columns: Sequence[str]
) -> dict[Any, Moments]:
    """Collect moments by a low-cardinality key, such as split or calendar month. Columns must be non-null."""
    merged: dict[Any, Moments] = {}
    for group_key, serialized in _partly_merged(rows, key, columns).collect():
        _accumulate_moments(merged, group_key, Moments.from_bytes(columns, serialized))
    return merged


def as_matrix(arrays: pa.Array) -> np.ndarray:
    """Convert a non-empty Arrow column of equal-length arrays to a matrix with one row per array."""
    return arrays.flatten().to_numpy(zero_copy_only=False).reshape(len(arrays), -1)


def _partly_merged(rows: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """Return at most ``_MERGE_TASKS`` partial aggregates per key, regardless of how many partitions the key spans."""
    partial_df = _aggregate_within_partitions(
        rows.select(key, to_double_array(columns)),
        key,
        lambda arrays: Moments.of(columns, as_matrix(arrays)),
    )
    salted_df = partial_df.withColumn("salt", spark_partition_id() % _MERGE_TASKS)
    return _merge_within_partitions(
        salted_df.repartition(key, "salt").sortWithinPartitions(key), key, columns
    )


def _merge_within_partitions(
    partial_df: DataFrame, key: str, columns: Sequence[str]
) -> DataFrame:
    def merge(group: pa.Array) -> Moments:
        return reduce(
            Moments.merge,
            (
                Moments.from_bytes(columns, serialized)
                for serialized in group.to_pylist()
            ),
        )

    return _aggregate_within_partitions(partial_df, key, merge)


def _aggregate_within_partitions(
    df: DataFrame, key: str, summarize: Callable[[pa.Array], Moments]
) -> DataFrame:
    """Aggregate the second column by the first within each partition. A key-sorted partition yields one row per key."""

    def to_record_batch(
        groups: dict[Any, Moments], key_type: pa.DataType
    ) -> pa.RecordBatch:
        serialized = [moments.to_bytes() for moments in groups.values()]
        return pa.RecordBatch.from_pydict(
            {key: pa.array(list(groups), key_type), "moments": serialized}
        )

    def aggregate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        groups: dict[Any, Moments] = {}
        for batch in batches:
            keys, values, *_ = batch.sort_by(key).columns
            runs = pc.run_end_encode(keys)
            ends = runs.run_ends.to_pylist()
            for group_key, start, end in zip(runs.values.to_pylist(), [0, *ends], ends):
                if group_key not in groups and len(groups) >= _OPEN_GROUPS:
                    yield to_record_batch(groups, keys.type)
                    groups = {}
                _accumulate_moments(groups, group_key, summarize(values[start:end]))
        if groups:
            yield to_record_batch(groups, keys.type)

    return df.mapInArrow(
        aggregate_batches,
        f"{key} {df.schema[key].dataType.simpleString()}, moments binary",
    )


def _accumulate_moments(
    groups: dict[Any, Moments], group_key: Any, moments: Moments
) -> None:
    groups[group_key] = (
        groups[group_key].merge(moments) if group_key in groups else moments
    )
