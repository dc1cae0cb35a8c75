"""Out-of-core, histogram-based tree training for tables that don't fit in executor memory.

Rows are binned once and written in blocks, at one byte per feature. Each tree level is then a single Spark job that
streams all blocks and aggregates a histogram per node. A task holds only a batch of blocks and bounded-size histograms.

Histogram cells are complex numbers so that one addition updates both statistics: the real part is the weighted sum of
the targets, and the imaginary part is the sum of the weights.
"""

import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, xxhash64

from loadcast.columns import LABEL, SERIES_HOUR
from loadcast.models.dataset import Dataset
from loadcast.models.family import SEED
from loadcast.models.moments import as_matrix
from loadcast.models.tree_sums import Binning, Tree, sum_tree_predictions
from loadcast.sinks.files import ManagedFolder
from loadcast.sinks.scratch import COMPRESSION, resolve_checkpoint_dir

# Approximate sample size for computing bin edges, as in MLlib. Binning and histograms still use all rows.
_EDGE_SAMPLE_ROWS = 10_000

_BLOCK_ROWS, _TASK_ROWS = 40_000, 8_000_000

# By default Parquet buffers 100 blocks before checking the row group size, and readers would load them all at once.
_SMALL_ROW_GROUP_OPTIONS = {
    "parquet.block.size": 4 * 2**20,
    "parquet.page.size.row.check.min": 1,
    "parquet.page.size.row.check.max": 1,
    "parquet.enable.dictionary": False,
}

# Size limit for the histograms held by one task, and for the total that all tasks send to the driver.
_HISTOGRAM_BYTES = 16 * 2**20

# One quantile per sampling bucket. Each tree hashes every row uniformly to a bucket, which sets its sample weight.
_SAMPLING_QUANTILES = (np.arange(2**16) + 0.5) / 2**16


@dataclass(frozen=True)
class TreeGrowthConfig:
    """Tree size limits, the fraction of features considered per split, and the row weight of each sampling bucket."""

    max_depth: int
    feature_share: float
    weights: np.ndarray | None = None
    min_leaf_rows: int = 1


def subsample_weights(fraction: float) -> np.ndarray | None:
    return (_SAMPLING_QUANTILES < fraction).astype(np.uint8) if fraction < 1 else None


def bootstrap_weights() -> np.ndarray:
    """Return a Poisson(1) weight per sampling bucket, approximating a full-size sample with replacement."""
    return (
        np.cumsum([1 / math.e / math.factorial(k) for k in range(12)])
        .searchsorted(_SAMPLING_QUANTILES)
        .astype(np.uint8)
    )


@dataclass(frozen=True)
class _Frontier:
    """Leaves at one level of a tree that have yet to be split.

    Only the smaller sibling of each pair (``counted``) has its histogram computed from the data. The histograms of the
    ``others`` are derived by subtracting it from the parent's.
    """

    tree: int
    level: int
    generator: np.random.Generator
    counted: np.ndarray
    others: np.ndarray | None = None
    parents: np.ndarray | None = None


class BinnedRows:
    """Row blocks stored in a scratch folder, each holding ``bins``, ``targets`` and hashed row ``keys``.

    Compression is done by the tasks rather than by Parquet, so the data stays compressed between the JVM and Python.
    """

    def __init__(self, blocks: DataFrame, binning: Binning, n_tasks: int):
        spark = blocks.sparkSession
        self.binning = binning
        self._tasks = n_tasks
        self._folder = ManagedFolder(resolve_checkpoint_dir(spark), "bins")
        blocks.write.options(**_SMALL_ROW_GROUP_OPTIONS).parquet(
            self._folder.uri, compression="none"
        )
        self._blocks = (
            spark.read.schema(blocks.schema).parquet(self._folder.uri).coalesce(n_tasks)
        )

    @classmethod
    def of(cls, dataset: Dataset, splits: Sequence[str], max_bins: int) -> "BinnedRows":
        """Bin all rows of the given splits, using their labels as targets."""
        df = dataset.rows(*splits)
        n_rows = dataset.size(*splits)
        feature_cols = [col(name).cast("double") for name in dataset.features]
        sample_df = df.filter(
            pmod(xxhash64(lit(SEED), *SERIES_HOUR), n_rows)
            < max(_EDGE_SAMPLE_ROWS, max_bins**2)
        )
        edges = [
            _compute_bin_edges(column.to_numpy(), max_bins)
            for column in sample_df.select(*feature_cols).toArrow().columns
        ]
        binning = Binning(dataset.features, edges)

        def pack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for block in _iter_block_matrices(batches):
                *columns, labels, keys = block.T
                arrays = {
                    "bins": binning.bins(columns),
                    "targets": labels,
                    "keys": keys.astype(np.int32),
                }
                yield pa.record_batch(
                    {name: _compress_array(array) for name, array in arrays.items()}
                    | {"size": [len(block)]}
                )

        vectors_df = df.select(
            F.array(
                *feature_cols,
                col(LABEL).cast("double"),
                F.hash(*SERIES_HOUR).cast("double"),
            )
        )
        n_cores = dataset.spark.sparkContext.defaultParallelism
        n_tasks = n_cores * math.ceil(n_rows / _TASK_ROWS / n_cores)
        return cls(
            vectors_df.mapInArrow(
                pack_blocks, "bins binary, targets binary, keys binary, size long"
            ),
            binning,
            n_tasks,
        )

    def less(self, trees: Sequence[Tree]) -> "BinnedRows":
        """Return a copy whose targets are the residuals after subtracting the summed predictions of ``trees``."""
        binning = self.binning

        def compute_residuals(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for block, _, residuals in _unpack_blocks(batches, binning, trees):
                yield block.set_column(1, "targets", _compress_array(residuals))

        return BinnedRows(
            self._blocks.mapInArrow(compute_residuals, self._blocks.schema),
            binning,
            self._tasks,
        )

    def close(self) -> None:
        self._folder.discard()

    def grow(
        self,
        seeds: Iterable[int],
        config: TreeGrowthConfig,
        prior_trees: Sequence[Tree] = (),
    ) -> list[Tree]:
        """Fit one tree per seed to the residuals of ``prior_trees``. The new trees share passes over the data."""
        max_nodes = max(_HISTOGRAM_BYTES // self._node_bytes, 1)
        trees = dict.fromkeys(seeds, Tree.leaf(0.0))
        pending = [
            _Frontier(seed, 0, np.random.default_rng([SEED, seed]), np.array([0]))
            for seed in trees
        ]
        while pending:
            # Process the deepest frontiers first to limit the number of histograms held on the driver.
            frontiers = [pending.pop()]
            while (
                pending
                and sum(len(frontier.counted) for frontier in [*frontiers, pending[-1]])
                <= max_nodes
            ):
                frontiers.append(pending.pop())
            for frontier, histograms in zip(
                frontiers,
                self._histograms(frontiers, trees, config.weights, prior_trees),
            ):
                trees[frontier.tree], child_frontiers = _split(
                    trees[frontier.tree], frontier, histograms, config, max_nodes
                )
                pending += child_frontiers
        return list(trees.values())

    @property
    def _node_bytes(self) -> int:
        return (
            len(self.binning.features)
            * self.binning.n_bins
            * np.dtype(complex).itemsize
        )

    def _histograms(
        self,
        frontiers: Sequence[_Frontier],
        trees: dict[int, Tree],
        weights: np.ndarray | None,
        prior_trees: Sequence[Tree],
    ) -> list[np.ndarray]:
        """Compute each frontier's histograms, indexed by (counted node, feature, bin), in one pass over the data."""
        binning = self.binning
        n_features = len(self.binning.features)
        n_bins = self.binning.n_bins
        requests = [
            (frontier.tree, trees[frontier.tree], frontier.counted)
            for frontier in frontiers
        ]

        def build_histograms(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            histograms = [
                np.zeros((n_features, len(nodes) * n_bins), complex)
                for *_, nodes in requests
            ]
            offsets = [np.full(len(tree.left), -1) for _, tree, _ in requests]
            for node_offsets, (*_, nodes) in zip(offsets, requests):
                node_offsets[nodes] = np.arange(len(nodes)) * n_bins
            for block, bins, targets in _unpack_blocks(batches, binning, prior_trees):
                keys = (
                    None
                    if weights is None
                    else _decompress_array(block, "keys", np.uint32)
                )
                for frontier_histograms, node_offsets, (seed, tree, _) in zip(
                    histograms, offsets, requests
                ):
                    row_weights = (
                        np.ones(len(targets), np.uint8)
                        if weights is None
                        else weights.take(_sampling_buckets(keys, seed))
                    )
                    _accumulate_histograms(
                        frontier_histograms,
                        tree.look_up(node_offsets, bins),
                        bins,
                        targets,
                        row_weights,
                    )
            yield from _histograms_to_batches(dict(enumerate(histograms)))

        def merge_histograms(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            yield from _histograms_to_batches(
                _sum_histograms(row for batch in batches for row in batch.to_pylist())
            )

        blocks = self._blocks.drop("keys") if weights is None else self._blocks
        histograms_df = blocks.mapInArrow(build_histograms, "front long, cells binary")
        if (
            self._tasks * sum(len(nodes) for *_, nodes in requests) * self._node_bytes
            > _HISTOGRAM_BYTES
        ):
            histograms_df = histograms_df.repartition(
                min(self._tasks, len(frontiers)), "front"
            ).mapInArrow(merge_histograms, histograms_df.schema)
        totals = _sum_histograms(histograms_df.collect())
        return [
            totals[i].reshape(n_features, -1, n_bins).swapaxes(0, 1)
            for i in range(len(frontiers))
        ]


def _compute_bin_edges(values: np.ndarray, max_bins: int) -> list[float]:
    """Return midpoints between adjacent distinct values, keeping only those at quantiles if over ``max_bins``."""
    distinct, counts = np.unique(values, return_counts=True)
    lower_idx = np.arange(len(distinct) - 1)
    if len(distinct) > max_bins:
        quantile_idx = counts.cumsum().searchsorted(
            np.arange(1, max_bins) * len(values) / max_bins
        )
        lower_idx = np.unique(np.minimum(quantile_idx, lower_idx[-1]))
    return (distinct[lower_idx] / 2 + distinct[lower_idx + 1] / 2).tolist()


def _iter_block_matrices(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Rebatch an array column into matrices of roughly ``_BLOCK_ROWS`` rows."""
    buffer = []
    for batch in batches:
        buffer.append(as_matrix(batch[0]))
        if sum(map(len, buffer)) >= _BLOCK_ROWS:
            yield np.concatenate(buffer)
            buffer = []
    if buffer:
        yield np.concatenate(buffer)


def _compress_array(array: np.ndarray) -> pa.Array:
    return pa.array([pa.compress(array.tobytes(), COMPRESSION, asbytes=True)])


def _decompress_array(
    block: pa.RecordBatch, name: str, dtype: np.dtype, width: int = 1
) -> np.ndarray:
    n_bytes = block["size"][0].as_py() * width * np.dtype(dtype).itemsize
    return np.frombuffer(
        pa.decompress(block[name][0].as_buffer(), n_bytes, COMPRESSION), dtype
    )


def _unpack_blocks(
    batches: Iterator[pa.RecordBatch], binning: Binning, prior_trees: Sequence[Tree]
) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Yield each block with its decompressed bins and residuals (targets minus the predictions of ``prior_trees``)."""
    n_features = len(binning.features)
    for block in (batch.slice(i, 1) for batch in batches for i in range(len(batch))):
        bins = _decompress_array(block, "bins", binning.dtype, n_features).reshape(
            n_features, -1
        )
        yield block, bins, _decompress_array(
            block, "targets", np.float64
        ) - sum_tree_predictions(prior_trees, bins)


def _sampling_buckets(keys: np.ndarray, seed: int) -> np.ndarray:
    """Hash each row key to a sampling bucket for one tree. Deterministic across partitionings and task retries."""
    hashes = keys ^ np.uint32((SEED + seed) * 0x9E3779B9 % 2**32)
    # Mixing steps from the MurmurHash3 finalizer.
    hashes = (hashes ^ hashes >> 16) * np.uint32(0x85EBCA6B)
    return (hashes ^ hashes >> 13) * np.uint32(0xC2B2AE35) >> 16


def _accumulate_histograms(
    histograms: np.ndarray,
    offsets: np.ndarray,
    bins: np.ndarray,
    targets: np.ndarray,
    row_weights: np.ndarray,
) -> None:
    """Add weighted rows in place to their nodes' histograms, which start at ``offsets`` (-1 for nodes to skip)."""
    row_idx = np.flatnonzero((offsets >= 0) & (row_weights > 0))
    if len(row_idx) < len(targets):
        offsets, bins, targets, row_weights = (
            array.take(row_idx, axis=-1)
            for array in (offsets, bins, targets, row_weights)
        )
    updates = (targets + 1j) * row_weights
    for feature_histogram, feature_bins in zip(histograms, bins):
        np.add.at(feature_histogram, offsets + feature_bins, updates)


def _sum_histograms(rows: Iterable) -> dict[int, np.ndarray]:
    totals = {}
    for row in rows:
        totals[row["front"]] = totals.get(row["front"], 0) + np.frombuffer(
            row["cells"], complex
        )
    return totals


def _histograms_to_batches(totals: dict[int, np.ndarray]) -> Iterator[pa.RecordBatch]:
    return (
        pa.record_batch({"front": [frontier_idx], "cells": [histograms.tobytes()]})
        for frontier_idx, histograms in totals.items()
    )


def _mean_targets(stats: np.ndarray) -> np.ndarray:
    return stats.real / np.maximum(stats.imag, 1)


def _split(
    tree: Tree,
    frontier: _Frontier,
    histograms: np.ndarray,
    config: TreeGrowthConfig,
    max_nodes: int,
) -> tuple[Tree, list[_Frontier]]:
    """Split each frontier leaf where squared error drops the most; return the updated tree and its next frontiers."""
    nodes = frontier.counted
    if frontier.parents is None:
        tree = Tree.leaf(_mean_targets(histograms[0, 0].sum()))
    else:
        nodes, histograms = np.append(nodes, frontier.others), np.concatenate(
            [histograms, frontier.parents - histograms]
        )
    left_stats = histograms.cumsum(axis=2)
    right_stats = left_stats[..., -1:] - left_stats
    left_mean = _mean_targets(left_stats)
    right_mean = _mean_targets(right_stats)
    feature_mask = frontier.generator.random(
        histograms.shape[:2]
    ).argsort() < math.ceil(config.feature_share * histograms.shape[1])
    # Don't split when the means differ only by floating-point error.
    is_valid = (
        np.minimum(left_stats.imag, right_stats.imag) >= config.min_leaf_rows
    ) & (np.abs(right_mean - left_mean) > 1e-12 * np.abs(left_mean))
    gains = (right_mean - left_mean) ** 2 * left_stats.imag * right_stats.imag
    gains = np.where(feature_mask[..., None] & is_valid, gains, 0).reshape(
        len(nodes), -1
    )

    split_idx = np.flatnonzero(gains.max(axis=1) > 0)
    if not len(split_idx):
        return tree, []
    # Rounding error depends on summation order, and so on partitioning. Treat near-equal gains as ties; take the first.
    is_best = gains[split_idx] >= (1 - 1e-9) * gains[split_idx].max(
        axis=1, keepdims=True
    )
    features, threshold_bins = np.divmod(is_best.argmax(axis=1), histograms.shape[2])
    child_stats = np.column_stack(
        [
            left_stats[split_idx, features, threshold_bins],
            right_stats[split_idx, features, threshold_bins],
        ]
    )
    tree = tree.split(
        nodes[split_idx],
        frontier.level,
        features,
        threshold_bins,
        _mean_targets(child_stats),
    )
    if frontier.level + 1 >= config.max_depth:
        return tree, []

    left_children = tree.left[nodes[split_idx]]
    smaller_side = child_stats.imag.argmin(axis=1)
    smaller_children = left_children + smaller_side
    larger_children = left_children + 1 - smaller_side
    chunks = [
        slice(start, start + max_nodes) for start in range(0, len(split_idx), max_nodes)
    ]
    return tree, [
        _Frontier(
            frontier.tree,
            frontier.level + 1,
            rng,
            smaller_children[chunk],
            larger_children[chunk],
            histograms[split_idx[chunk]],
        )
        for chunk, rng in zip(chunks, frontier.generator.spawn(len(chunks)))
    ]
