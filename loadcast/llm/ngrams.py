"""Byte n-grams of whole texts, packed into longs with the last byte in the least significant position.

A text of length L has L + 1 n-grams: one ending at each byte and one ending in ``END``. Texts are left-padded with
``START``. Neither marker occurs in valid UTF-8.
"""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from loadcast.llm.batches import lengths_to_offsets, run_starts

START, END = 0xFE, 0xFF
MAX_ORDER = 7

_BLOCK_SIZE = 2**21


def iter_ngram_blocks(
    texts: Sequence[bytes], order: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield all n-grams with their text indices, in blocks of bounded size regardless of text length."""
    prefix = bytes([START] * (order - 1))
    suffix = bytes([END])
    buffer = b"".join(
        [
            *(part for text in texts for part in (prefix, text, suffix)),
            bytes([START] * 8),
        ]
    )
    offsets = lengths_to_offsets([len(text) + order for text in texts])
    windows = np.ndarray(max(offsets[-1] - order + 1, 0), ">u8", buffer, strides=1)
    for start in range(0, len(windows), _BLOCK_SIZE):
        ngrams = (windows[start : start + _BLOCK_SIZE] >> 8 * (8 - order)).view(
            np.int64
        )
        text_ids = np.repeat(
            np.arange(len(texts), dtype=np.int32),
            np.diff(offsets.clip(start, start + len(ngrams))),
        )
        # Drop windows that cross from one text into the next text's padding.
        is_valid = (ngrams & 0xFF) != START
        yield ngrams[is_valid], text_ids[is_valid]


def count_ngrams(
    texts: Sequence[bytes], order: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the distinct n-grams and their counts for each block."""
    for ngrams, _ in iter_ngram_blocks(texts, order):
        ngrams.sort()
        starts = run_starts(ngrams)
        yield ngrams[starts], np.diff(starts, append=len(ngrams))


def sum_over_ngrams(
    texts: Sequence[bytes], order: int, value_fn: Callable[[np.ndarray], np.ndarray]
) -> np.ndarray:
    """Sum ``value_fn`` over each text's n-grams, calling it only on the distinct n-grams of each block."""
    totals = np.zeros(len(texts))
    for ngrams, text_ids in iter_ngram_blocks(texts, order):
        encoded = pc.dictionary_encode(pa.array(ngrams))
        totals += np.bincount(
            text_ids,
            value_fn(encoded.dictionary.to_numpy())[encoded.indices.to_numpy()],
            len(texts),
        )
    return totals


def suffix_mask(length: int) -> int:
    """Return the bitmask that keeps the last ``length`` bytes of an n-gram."""
    return (1 << 8 * length) - 1


def validate_order(order: int) -> None:
    if not 1 <= order <= MAX_ORDER:
        raise ValueError(f"a gram holds 1 to {MAX_ORDER} bytes, not {order}")
