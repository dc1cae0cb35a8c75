"""Exact Hamming search over 64-bit fingerprints using the generalised pigeonhole principle (Qin et al. 2018).

Split the bits into m partitions and assign them thresholds of at least -1 that sum to radius - m + 1. Two fingerprints
within the radius are then within the threshold of at least one partition. This holds for any such allocation, so each
fingerprint uses the thresholds that avoid partitions where it would have many candidates.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count_if,
    explode,
    greatest,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from loadcast.llm.batches import ranges, slice_by_weight, rebatch_by_group
from loadcast.llm.components import local_connected_components
from loadcast.llm.corpus import broadcast_if_small
from loadcast.sinks.scratch import materialize

BITS = 64

# Shuffling one probe costs about as much as verifying this many candidates.
PROBE_COST = 50

# Buckets with more indexed fingerprints or probes than this are split into tiles and spread across tasks.
TILE_ROWS = 512

# Bit partitions are counted in chunks of at most this many bits to bound the histogram size.
_CHUNK_BITS = 11

_BATCH_ROWS = 2**18


def link_near_fingerprints(
    fingerprints_df: DataFrame,
    radius: int,
    n_partitions: int | None = None,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Return edges from ``node`` to a smaller ``root`` with the same components as all pairs within ``radius`` bits.

    ``fingerprints_df`` is a materialized table of distinct ``fingerprint`` values. Each is indexed once per bit
    partition and probes the buckets within its thresholds. A task verifies candidates from many tiles at once and
    reduces the pairs to star graphs, so it never emits all pairs of a large near-duplicate cluster. Partitioning and
    tiling do not affect the connected components.
    """
    plan = SearchPlan.of(fingerprints_df, radius, n_partitions)
    entries_df = fingerprints_df.mapInArrow(
        plan.entries, "bucket long, fingerprint long, is_probe boolean"
    )

    def verify_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for tiles in rebatch_by_group(
            batches, "tile", lambda batch: np.ones(len(batch), int), _BATCH_ROWS // 8
        ):
            for left, right in _pairs_within_radius(tiles, radius):
                yield pa.record_batch(
                    list(local_connected_components(left, right)), ["node", "root"]
                )

    tiled_df = (
        _tile_skewed_buckets(entries_df, tile_rows)
        .repartition("tile")
        .sortWithinPartitions("tile")
    )
    return tiled_df.mapInArrow(verify_candidates, "node long, root long")


@dataclass(frozen=True)
class SearchPlan:
    """Bit partitions, each a list of bit chunks, and the fingerprint statistics used to estimate candidate counts.

    ``rings[partition][chunk][d, value]`` is the fraction of fingerprints at distance d from that value in that chunk.
    """

    radius: int
    n_points: int
    partitions: list[list[np.ndarray]]
    rings: list[list[np.ndarray]]

    @classmethod
    def of(
        cls, df: DataFrame, radius: int, n_partitions: int | None = None
    ) -> "SearchPlan":
        if not 0 <= radius < BITS:
            raise ValueError(f"the radius must be 0 to {BITS - 1} bits, not {radius}")
        n_points = df.count()
        joint_probs = _sum_counts(df, _bit_cooccurrence_counts, BITS**2).reshape(
            BITS, BITS
        ) / max(n_points, 1)
        groups = group_bits(
            _correlations(joint_probs),
            n_partitions or _cheapest_partition_count(n_points, radius),
        )
        partitions = [
            np.array_split(bits, math.ceil(len(bits) / _CHUNK_BITS)) for bits in groups
        ]
        chunks = [chunk for partition in partitions for chunk in partition]

        def compute_histograms(fingerprints: np.ndarray) -> np.ndarray:
            return np.ravel(
                [
                    np.bincount(
                        _extract_bits(fingerprints, bits), minlength=2**_CHUNK_BITS
                    )
                    for bits in chunks
                ]
            )

        counts = _sum_counts(df, compute_histograms, len(chunks) << _CHUNK_BITS)
        frequencies = iter(counts.reshape(len(chunks), -1) / max(n_points, 1))
        distance_probs = [
            [_counts_by_distance(next(frequencies), radius) for _ in partition]
            for partition in partitions
        ]
        return cls(radius, n_points, partitions, distance_probs)

    def thresholds(self, fingerprints: np.ndarray) -> np.ndarray:
        """Return the minimum-cost thresholds, with one row per partition and one column per fingerprint."""
        return (
            allocate_thresholds(
                [self._costs(i, fingerprints) for i in range(len(self.partitions))]
            )
            - 1
        )

    def entries(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield the index and probe entries for each fingerprint. A bucket key is one partition's bits, unshifted."""

        def make_batch(
            buckets: np.ndarray, fingerprints: np.ndarray, is_probe: bool
        ) -> pa.RecordBatch:
            columns = [
                buckets.view(np.int64),
                fingerprints.view(np.int64),
                np.full(len(buckets), is_probe),
            ]
            return pa.record_batch(columns, ["bucket", "fingerprint", "is_probe"])

        for batch in batches:
            fingerprints = batch["fingerprint"].to_numpy().view(np.uint64)
            for chunks, thresholds in zip(
                self.partitions, self.thresholds(fingerprints)
            ):
                bit_masks = [1 << bit for bit in np.concatenate(chunks).tolist()]
                partition_mask = np.uint64(sum(bit_masks))
                yield make_batch(fingerprints & partition_mask, fingerprints, False)
                for distance in range(thresholds.max(initial=-1) + 1):
                    flip_masks = np.array(
                        [sum(bits) for bits in combinations(bit_masks, distance)],
                        np.uint64,
                    )
                    queries = fingerprints[thresholds >= distance]
                    for rows in slice_by_weight(
                        np.full(len(queries), len(flip_masks)), _BATCH_ROWS
                    ):
                        buckets = (queries[rows, None] & partition_mask) ^ flip_masks
                        yield make_batch(
                            buckets.ravel(),
                            np.repeat(queries[rows], len(flip_masks)),
                            True,
                        )

    def _costs(self, partition: int, fingerprints: np.ndarray) -> np.ndarray:
        """Estimate probe and verification cost for thresholds from -1 to the radius, assuming independent chunks."""
        candidates = np.zeros((self.radius + 1, len(fingerprints)))
        candidates[0] = self.n_points
        for bits, distance_probs in zip(
            self.partitions[partition], self.rings[partition]
        ):
            probs = distance_probs[:, _extract_bits(fingerprints, bits)]
            candidates = np.array(
                [
                    (candidates[: d + 1] * probs[d::-1]).sum(axis=0)
                    for d in range(self.radius + 1)
                ]
            )
        width = sum(map(len, self.partitions[partition]))
        probe_counts = np.array(
            [[math.comb(width, distance)] for distance in range(self.radius + 1)], float
        )
        return np.vstack(
            [
                np.zeros(len(fingerprints)),
                np.cumsum(candidates + PROBE_COST * probe_counts, axis=0),
            ]
        )


def group_bits(correlations: np.ndarray, n_groups: int) -> list[np.ndarray]:
    """Greedily cluster correlated bits into equal-sized groups, seeding each with the most correlated remaining pair."""
    abs_corr = np.abs(correlations) * (1 - np.eye(len(correlations)))
    remaining, groups = list(range(len(abs_corr))), []
    for size in map(len, np.array_split(remaining, n_groups)):
        group = [
            remaining.pop(abs_corr[np.ix_(remaining, remaining)].max(axis=1).argmax())
        ]
        while len(group) < size:
            group.append(
                remaining.pop(abs_corr[np.ix_(remaining, group)].sum(axis=1).argmax())
            )
        groups.append(np.array(group))
    return groups


def allocate_thresholds(costs: Sequence[np.ndarray]) -> np.ndarray:
    """Allocate all threshold units across partitions at minimum cost, given ``costs[partition][units, query]``.

    Uses dynamic programming over the partitions, vectorised across queries.
    """
    total_units = len(costs[0]) - 1
    queries = np.arange(costs[0].shape[1])
    min_costs, choices = costs[0], []
    for cost in costs[1:]:
        options = [
            cost[: units + 1] + min_costs[units::-1] for units in range(total_units + 1)
        ]
        choices.append(np.array([option.argmin(axis=0) for option in options]))
        min_costs = np.array([option.min(axis=0) for option in options])
    remaining = np.full(len(queries), total_units)
    allocations = []
    for choice in reversed(choices):
        allocations.append(choice[remaining, queries])
        remaining = remaining - allocations[-1]
    return np.array([remaining, *reversed(allocations)])


def _cheapest_partition_count(n_points: int, radius: int) -> int:
    """Return the number of bit partitions with the lowest estimated cost.

    Fewer, wider partitions need more probes but have smaller buckets, which pays off on larger datasets.
    """

    def estimate_cost(n_partitions: int) -> float:
        widths = map(len, np.array_split(range(BITS), n_partitions))
        allocations = map(len, np.array_split(range(radius + 1), n_partitions))
        return sum(
            math.comb(width, distance) * (PROBE_COST + n_points / 2**width)
            for width, units in zip(widths, allocations)
            for distance in range(units)
        )

    # Leave at least about two units per partition so the allocation can avoid a skewed partition.
    return min(range(1, radius // 2 + 2), key=estimate_cost)


def _sum_counts(
    df: DataFrame, count_fn: Callable[[np.ndarray], np.ndarray], size: int
) -> np.ndarray:
    """Apply ``count_fn`` to each batch of fingerprints and sum the resulting arrays of length ``size``."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = sum(
            (
                count_fn(batch["fingerprint"].to_numpy().view(np.uint64))
                for batch in batches
            ),
            np.zeros(size, int),
        )
        yield pa.record_batch({"slot": np.flatnonzero(sums), "n": sums[sums != 0]})

    totals = (
        df.mapInArrow(sum_partition, "slot long, n long")
        .groupBy("slot")
        .agg(F.sum("n").alias("n"))
        .toArrow()
    )
    return np.bincount(totals["slot"].to_numpy(), totals["n"].to_numpy(), size)


def _bit_cooccurrence_counts(fingerprints: np.ndarray) -> np.ndarray:
    bits = (fingerprints[:, None] >> np.arange(BITS, dtype=np.uint64) & 1).astype(float)
    return (bits.T @ bits).astype(int).ravel()


def _correlations(joint_probs: np.ndarray) -> np.ndarray:
    means = joint_probs.diagonal()
    stddevs = np.sqrt(means * (1 - means)).clip(1e-9)
    return (joint_probs - np.outer(means, means)) / np.outer(stddevs, stddevs)


def _extract_bits(fingerprints: np.ndarray, bits: np.ndarray) -> np.ndarray:
    """Pack the selected bits of each fingerprint into an integer."""
    return sum(
        (fingerprints >> bit & 1) << position
        for position, bit in enumerate(bits.tolist())
    ).astype(int)


def _counts_by_distance(histogram: np.ndarray, radius: int) -> np.ndarray:
    counts = np.zeros((radius + 1, len(histogram)))
    counts[0] = histogram
    for bit in range(_CHUNK_BITS):
        counts[1:] += counts[:-1, np.arange(len(histogram)) ^ 1 << bit]
    return counts


def _tile_skewed_buckets(entries_df: DataFrame, tile_rows: int) -> DataFrame:
    """Salt each skewed bucket into a grid so every (probe, indexed fingerprint) pair lands in exactly one tile."""
    is_probe = col("is_probe")
    grid_sizes_df = entries_df.groupBy("bucket").agg(
        ceil(count_if(~is_probe) / tile_rows).alias("rows"),
        ceil(count_if(is_probe) / tile_rows).alias("columns"),
    )
    skewed_df = materialize(grid_sizes_df.filter(greatest("rows", "columns") > 1))

    def get_salts(count_col: str, use_hash: Column) -> Column:
        n = greatest(count_col, lit(1))
        return when(use_hash, array(pmod(xxhash64("fingerprint"), n))).otherwise(
            sequence(lit(0), n - 1)
        )

    return (
        entries_df.join(broadcast_if_small(skewed_df), "bucket", "left")
        .withColumn("row", explode(get_salts("rows", ~is_probe)))
        .withColumn("column", explode(get_salts("columns", is_probe)))
        .select(
            xxhash64("bucket", "row", "column").alias("tile"), "fingerprint", "is_probe"
        )
    )


def _pairs_within_radius(
    tiles: pa.RecordBatch, radius: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    tile_ids = tiles["tile"].to_numpy()
    fingerprints = tiles["fingerprint"].to_numpy()
    is_probe = tiles["is_probe"].to_numpy(zero_copy_only=False)
    probes = fingerprints[is_probe]
    indexed = fingerprints[~is_probe]
    starts, ends = (
        np.searchsorted(tile_ids[~is_probe], tile_ids[is_probe], side)
        for side in ("left", "right")
    )
    sizes = ends - starts
    for rows in slice_by_weight(sizes, 4 * _BATCH_ROWS):
        left = np.repeat(probes[rows], sizes[rows])
        right = indexed[ranges(starts[rows], sizes[rows])]
        # Each matching pair is found in both directions, so keep only one.
        is_near = (left < right) & (
            np.bitwise_count((left ^ right).view(np.uint64)) <= radius
        )
        yield left[is_near], right[is_near]
