"""Two feature views for the document quality classifiers: text content, and page layout and metadata.

Features lie in [0, 1] and are quantized to one byte each.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, lit, pmod, xxhash64

from loadcast.llm.batches import as_bytes, split_batches
from loadcast.llm.corpus import sanitize_text
from loadcast.llm.ngrams import iter_ngram_blocks

_TRIGRAM_BITS = 9
_TAG_BINS = 64
_ENDING_BINS = 129
_MEASURES = 8
VIEW_WIDTHS = {
    "content": 2**_TRIGRAM_BITS,
    "page": _TAG_BINS + _ENDING_BINS + _MEASURES,
}

# Size features are log-scaled, then normalized so that this log value maps to 1.
_LOG_SIZE_UNIT = 16


def describe(docs_df: DataFrame, tag_cols: Sequence[str]) -> DataFrame:
    """Extract ``content`` and ``page`` features per ``doc_id``. ``tag_cols`` names the categorical metadata columns."""

    def extract_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in split_batches(batches, 2**20):
            texts = as_bytes(chunk["text"])
            views = _content_features(texts), np.array(
                [_page_features(*row) for row in zip(texts, chunk["tags"].to_pylist())]
            )
            packed = [
                [
                    row.tobytes()
                    for row in np.rint(view.clip(0, 1) * 255).astype(np.uint8)
                ]
                for view in views
            ]
            yield pa.record_batch(
                [chunk["doc_id"], *map(pa.array, packed)], ["doc_id", *VIEW_WIDTHS]
            )

    tag_bins = array(
        *(pmod(xxhash64(lit(name), name), _TAG_BINS) for name in tag_cols)
    ).cast("array<int>")
    input_df = docs_df.select(
        col("doc_id").cast("long"), sanitize_text(), tag_bins.alias("tags")
    )
    return input_df.mapInArrow(
        extract_features, "doc_id long, content binary, page binary"
    )


def to_feature_matrix(features: pa.RecordBatch | pa.Table, view: str) -> np.ndarray:
    packed = np.frombuffer(b"".join(features[view].to_pylist()), np.uint8)
    return packed.reshape(-1, VIEW_WIDTHS[view]) / np.float32(255)


def _content_features(texts: list[bytes]) -> np.ndarray:
    """Return the square roots of the relative frequencies of hashed byte trigrams, which don't encode text length."""
    counts = np.zeros(len(texts) << _TRIGRAM_BITS)
    for trigrams, row_idx in iter_ngram_blocks(texts, 3):
        bins = (trigrams * 0x9E3779B1 & 0xFFFFFFFF) >> 32 - _TRIGRAM_BITS
        counts += np.bincount(row_idx << _TRIGRAM_BITS | bins, minlength=len(counts))
    counts = counts.reshape(len(texts), -1)
    return np.sqrt(counts / counts.sum(axis=1, keepdims=True))


def _page_features(text: bytes, tag_bins: list[int]) -> np.ndarray:
    """Return hashed metadata features and line statistics: final characters, counts, lengths and duplicate ratios."""
    lines = [line for line in map(bytes.rstrip, text.splitlines()) if line] or [b"\n"]
    lengths = [len(line) for line in lines]
    distinct_lines = set(lines)
    ending_freqs = np.bincount(
        [min(line[-1], _ENDING_BINS - 1) for line in lines], lengths, _ENDING_BINS
    ) / sum(lengths)
    log_sizes = (
        np.log1p(
            [len(text), len(lines), lengths[0], max(lengths), sum(lengths) / len(lines)]
        )
        / _LOG_SIZE_UNIT
    )
    ratios = (
        1 - len(distinct_lines) / len(lines),
        1 - sum(map(len, distinct_lines)) / sum(lengths),
        max(lengths) / sum(lengths),
    )
    return np.concatenate(
        [
            np.bincount(np.array(tag_bins, int), minlength=_TAG_BINS),
            np.sqrt(ending_freqs),
            log_sizes,
            ratios,
        ]
    )
