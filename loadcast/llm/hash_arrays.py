"""Corpus models stored as sorted arrays of 64-bit hashes with parallel value arrays, queried by binary search."""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema

from loadcast.llm.batches import split_batches, run_starts, rebatch_by_group
from loadcast.llm.corpus import get_broadcast_budget, take_top_levels
from loadcast.sinks.scratch import materialize

# The five XXH64 primes, and the seed that Spark uses.
_PRIMES = np.array(
    [
        0x9E3779B185EBCA87,
        0xC2B2AE3D27D4EB4F,
        0x165667B19E3779F9,
        0x85EBCA77C2B2AE63,
        0x27D4EB2F165667C5,
    ],
    np.uint64,
)
_SPARK_SEED = 42

# Bytes of text per block. When a model is too large to broadcast, each block gets its own subset of the model.
_BLOCK_BYTES = 8 * 2**20

# Number of blocks sampled to find such a model's hot entries. Only affects whether an entry is broadcast or joined.
_SAMPLED_BLOCKS = 64

# Approximate number of model entries fetched to the driver at a time.
_ENTRIES_PER_CHUNK = 2**18

# A task stops caching derived values once its cache reaches this size.
_MAX_DERIVED_ENTRIES = 2**20

KeyExtractor = Callable[[pa.RecordBatch], Iterable[np.ndarray]]
BatchScorer = Callable[[pa.RecordBatch, "HashArrays"], pa.RecordBatch]


def hash_longs(*columns: np.ndarray | int) -> np.ndarray:
    """Reproduce Spark's ``xxhash64`` for long columns, so that Python tasks can look up keys generated in SQL."""
    state = np.array([_SPARK_SEED], np.uint64)
    for column in columns:
        lane = np.atleast_1d(np.asarray(column, np.int64)).view(np.uint64) * _PRIMES[1]
        state = (state + _PRIMES[4] + 8) ^ ((lane << 31 | lane >> 33) * _PRIMES[0])
        state = (state << 27 | state >> 37) * _PRIMES[0] + _PRIMES[3]
        state = (state ^ state >> 33) * _PRIMES[1]
        state = (state ^ state >> 29) * _PRIMES[2]
        state ^= state >> 32
    return state.view(np.int64)


@dataclass
class HashArrays:
    """A model's ``keys`` in ascending order, and each of its value columns in the same order."""

    keys: np.ndarray
    values: dict[str, np.ndarray]
    _derived: "HashArrays | None" = None

    @classmethod
    def of(cls, entries: pa.Table) -> "HashArrays":
        order = np.argsort(entries["key"].to_numpy())
        columns = {
            name: entries[name].to_numpy()[order] for name in entries.column_names
        }
        return cls(columns.pop("key"), columns)

    def find(self, keys: np.ndarray, **defaults: float) -> list[np.ndarray]:
        """Look up ``keys`` in each named value column, using that column's default for missing keys."""
        if not len(self.keys):
            return [np.full(len(keys), default) for default in defaults.values()]
        # Searching in ascending order improves CPU cache locality.
        order = np.argsort(keys)
        indices = np.empty(len(keys), np.int64)
        indices[order] = np.searchsorted(self.keys[:-1], keys[order])
        found = self.keys[indices] == keys
        return [
            np.where(found, self.values[name][indices].astype(float), value)
            for name, value in defaults.items()
        ]

    def lacks(self, keys: np.ndarray) -> np.ndarray:
        return self.keys.searchsorted(keys) == self.keys.searchsorted(keys, "right")

    def merged(self, other: "HashArrays") -> "HashArrays":
        indices = self.keys.searchsorted(other.keys)
        values = {
            name: np.insert(column, indices, other.values[name])
            for name, column in self.values.items()
        }
        return HashArrays(np.insert(self.keys, indices, other.keys), values)

    def derive(
        self, keys: np.ndarray, compute: Callable[[np.ndarray], np.ndarray]
    ) -> np.ndarray:
        """Return memoized model-derived values for distinct ``keys``. ``compute`` receives a mask of cache misses."""
        cache = self._derived or HashArrays(
            np.empty(0, np.int64), {"value": np.empty(0)}
        )
        (values,) = cache.find(keys, value=np.nan)
        is_miss = np.isnan(values)
        values[is_miss] = compute(is_miss)
        if len(cache.keys) < _MAX_DERIVED_ENTRIES:
            self._derived = cache.merged(
                HashArrays.of(
                    pa.table({"key": keys[is_miss], "value": values[is_miss]})
                )
            )
        return values


def map_with_model(
    df: DataFrame,
    model: DataFrame,
    extract_keys: KeyExtractor,
    score: BatchScorer,
    schema: str,
) -> DataFrame:
    """Apply ``score`` to chunks of rows with a ``text`` column, using a materialized model of ``key`` and float columns.

    A model within the broadcast budget is broadcast, so no text is shuffled. For a larger model, the hot entries are
    broadcast up to that budget, and each block of text gets the rest it needs from a join. The scores are identical.
    """
    max_entries = get_broadcast_budget(df.sparkSession) // (
        8 + 4 * (len(model.columns) - 1)
    )
    if model.count() > max_entries:
        return _map_with_model_subsets(
            _assign_blocks(df), model, max_entries, extract_keys, score, schema
        )
    broadcast_model = _broadcast_entries(model)

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        arrays = HashArrays(**broadcast_model.value)
        for chunk in split_batches(batches):
            yield score(chunk, arrays)

    return df.mapInArrow(score_batches, schema)


def _map_with_model_subsets(
    blocks: DataFrame,
    model: DataFrame,
    max_entries: int,
    extract_keys: KeyExtractor,
    score: BatchScorer,
    schema: str,
) -> DataFrame:
    hot_entries = _broadcast_entries(
        _select_hot_entries(blocks, model, max_entries, extract_keys)
    )

    def extract_cold_keys(chunk: pa.RecordBatch) -> Iterator[np.ndarray]:
        return (
            keys[HashArrays(**hot_entries.value).lacks(keys)]
            for keys in map(_distinct, extract_keys(chunk))
        )

    def score_block(block: pa.Table, entries: pa.Table) -> pa.Table:
        model_subset = HashArrays(**hot_entries.value).merged(
            HashArrays.of(entries.drop_columns("block"))
        )
        text_batches = block.drop_columns("block").to_batches()
        return pa.Table.from_batches(
            [score(chunk, model_subset) for chunk in split_batches(text_batches)]
        )

    cold_entries = _required_keys_by_block(blocks, extract_cold_keys).join(model, "key")
    return (
        blocks.groupBy("block")
        .cogroup(cold_entries.groupBy("block"))
        .applyInArrow(score_block, schema)
    )


def _broadcast_entries(entries: DataFrame) -> Broadcast:
    """Broadcast model entries that the caller has already checked against the broadcast budget.

    Spark sorts the entries and streams them by partition, so the driver holds little more than the final arrays.
    """

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            packed = [
                column.to_numpy(zero_copy_only=False).tobytes()
                for column in batch.columns
            ]
            yield pa.record_batch({"size": [len(batch)], "columns": [packed]})

    n_entries, offset = entries.count(), 0
    arrays = {
        field.name: np.empty(n_entries, field.type.to_pandas_dtype())
        for field in to_arrow_schema(entries.schema)
    }
    sorted_entries = entries.repartitionByRange(
        n_entries // _ENTRIES_PER_CHUNK + 1, "key"
    ).sortWithinPartitions("key")
    for size, columns in sorted_entries.mapInArrow(
        pack_batches, "size long, columns array<binary>"
    ).toLocalIterator(True):
        for array, packed in zip(arrays.values(), columns):
            array[offset : offset + size] = np.frombuffer(packed, array.dtype)
        offset += size
    return entries.sparkSession.sparkContext.broadcast(
        vars(HashArrays(arrays.pop("key"), arrays))
    )


def _assign_blocks(df: DataFrame) -> DataFrame:
    """Add a ``block`` id and materialize the result, so the ids are stable across readers and task retries."""

    def add_block_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block_id, block in enumerate(
            split_batches(batches, _BLOCK_BYTES), TaskContext.get().partitionId() << 32
        ):
            yield block.append_column("block", pa.repeat(block_id, len(block)))

    return materialize(
        df.mapInArrow(
            add_block_ids, df.withColumn("block", lit(None).cast("long")).schema
        )
    )


def _required_keys_by_block(blocks: DataFrame, extract_keys: KeyExtractor) -> DataFrame:
    """List each ``key`` that a ``block`` needs, without a shuffle. A block split across tasks may yield duplicates."""

    def list_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in rebatch_by_group(
            batches, "block", lambda batch: np.ones(len(batch), int), 1
        ):
            keys = np.empty(0, np.int64)
            for chunk in split_batches([block]):
                keys = _distinct(
                    np.concatenate([keys, *map(_distinct, extract_keys(chunk))])
                )
            yield pa.record_batch(
                {"block": pa.repeat(block["block"][0], len(keys)), "key": keys}
            )

    return blocks.mapInArrow(list_keys, "block long, key long")


def _select_hot_entries(
    blocks: DataFrame, model: DataFrame, max_entries: int, extract_keys: KeyExtractor
) -> DataFrame:
    """Select up to ``max_entries`` entries requested by the most sampled blocks, using a request count histogram."""
    sampled = (
        blocks.select("block")
        .distinct()
        .orderBy(xxhash64("block"))
        .limit(_SAMPLED_BLOCKS)
        .collect()
    )
    requests = _required_keys_by_block(
        blocks.where(col("block").isin([row.block for row in sampled])), extract_keys
    )
    requested_entries = materialize(
        model.join(requests.groupBy("key").agg(count("*").alias("demand")), "key")
    )
    return take_top_levels(requested_entries, "demand", max_entries).drop("demand")


def _distinct(keys: np.ndarray) -> np.ndarray:
    sorted_keys = np.sort(keys, axis=None)
    return sorted_keys[run_starts(sorted_keys)]
