"""Helpers for processing Arrow batches within a task, mainly to bound memory use."""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 4 * 2**20

# Added to each row's size so that chunks of empty texts are also bounded.
_ROW_OVERHEAD_BYTES = 64


def as_bytes(texts: pa.Array) -> list[bytes]:
    return texts.cast(pa.large_binary()).to_pylist()


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_start)


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Convert n lengths to n + 1 cumulative offsets, starting at zero."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)`` into a single array."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def is_code_point_start(utf8_bytes: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the UTF-8 bytes that start a code point."""
    return (utf8_bytes & 0xC0) != 0x80


def slice_by_weight(weights: np.ndarray, target_weight: int) -> Iterator[slice]:
    """Split the weights into consecutive slices. Only a slice's last element can push it over ``target_weight``."""
    starts = run_starts(lengths_to_offsets(weights)[:-1] // target_weight).tolist()
    return (slice(*bounds) for bounds in pairwise([*starts, len(weights)]))


def slice_by_text_size(
    texts: pa.Array, target_bytes: int = CHUNK_BYTES
) -> Iterator[slice]:
    yield from slice_by_weight(
        pc.binary_length(texts).fill_null(0).to_numpy() + _ROW_OVERHEAD_BYTES,
        target_bytes,
    )
    # Release explicitly: Arrow's pool retains freed memory, and Python workers are reused across tasks.
    pa.default_memory_pool().release_unused()


def split_batches(
    batches: Iterable[pa.RecordBatch], target_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches on row boundaries into chunks with about ``target_bytes`` of ``text`` each."""
    for batch in batches:
        yield from (
            batch[row_slice]
            for row_slice in slice_by_text_size(batch["text"], target_bytes)
        )


def coalesce_batches(
    batches: Iterable[pa.RecordBatch], target_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Merge small batches until they reach ``target_bytes``, for operations that benefit from larger batches."""

    def flush(parts: list[pa.RecordBatch]) -> pa.RecordBatch:
        merged = parts[0] if len(parts) == 1 else pa.concat_batches(parts)
        parts.clear()
        return merged

    buffer: list[pa.RecordBatch] = []
    for batch in batches:
        buffer.append(batch)
        if sum(part.nbytes for part in buffer) >= target_bytes:
            yield flush(buffer)
    if buffer:
        yield flush(buffer)


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch],
    key: str,
    weight_fn: Callable[[pa.RecordBatch], np.ndarray],
    target_weight: int,
) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by ``key`` into chunks of about ``target_weight`` without splitting any group.

    Unlike a grouped map, this passes many small groups to one vectorized call. The caller must bound the group size.
    """

    def split_on_groups(batch: pa.RecordBatch) -> list[pa.RecordBatch]:
        bounds = np.append(run_starts(batch[key].to_numpy()), len(batch))
        weights = np.diff(lengths_to_offsets(weight_fn(batch))[bounds])
        return [
            batch[bounds[groups.start] : bounds[groups.stop]]
            for groups in slice_by_weight(weights, target_weight)
        ]

    remainder: list[pa.RecordBatch] = []
    for batch in batches:
        chunks = split_on_groups(pa.concat_batches([*remainder, batch]))
        yield from chunks[:-1]
        remainder = chunks[-1:]
    yield from remainder


def replace_columns(
    batch: pa.RecordBatch, drop_col: str, new_cols: dict[str, np.ndarray | pa.Array]
) -> pa.RecordBatch:
    """Return the batch with ``drop_col`` removed and ``new_cols`` appended."""
    return pa.record_batch(
        {name: batch[name] for name in batch.schema.names if name != drop_col}
        | new_cols
    )
