"""Per-section token counts that are consistent with each document's total.

Tokenizing sections separately gives wrong counts because tokens can cross section boundaries. Instead, each text is
tokenized once and the token character spans are interval-joined with the section spans.
"""

import base64
import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from pathlib import Path
from typing import Literal, get_args

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, concat_ws, length, lit, struct
from tiktoken import Encoding

from loadcast.llm.batches import (
    as_bytes,
    split_batches,
    lengths_to_offsets,
    ranges,
    run_starts,
    is_code_point_start,
)
from loadcast.llm.corpus import sanitize_text

# Strategy for assigning a token that overlaps several sections: by largest overlap, first character or last character.
Allocation = Literal["largest_overlap", "first_character", "last_character"]

# Common pre-tokenization pattern for byte-level BPE: contractions, words, numbers, punctuation and whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# A sentence includes the whitespace that follows its terminal punctuation or newline.
_SENTENCE_END = re.compile(r"[.!?\n](?:(?<=\n)\s*|\s+)")

_SECTION_TYPE = "struct<name string, start long, end long>"
_COUNTS_SCHEMA = (
    "doc_id long, n_tokens long, n_crossing long, n_outside long, "
    "sections array<struct<name string, start long, end long, n_tokens long>>"
)


@dataclass(frozen=True)
class ByteVocabulary:
    """A byte-level BPE vocabulary: its merge ``ranks`` and pre-tokenization ``pattern``."""

    ranks: dict[bytes, int]
    pattern: str = SPLIT_PATTERN

    @classmethod
    def load(cls, path: str, pattern: str = SPLIT_PATTERN) -> "ByteVocabulary":
        """Load a vocabulary from a file with one Base64-encoded token and its rank per line."""
        lines = map(bytes.split, Path(path).read_bytes().splitlines())
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in lines}, pattern
        )


class OffsetEncoder:
    """Tokenizes whole texts and maps each token to its code point offsets."""

    def __init__(self, vocabulary: ByteVocabulary):
        self._vocabulary = vocabulary
        self._encoding = self._with_pattern(vocabulary.pattern)
        self._widths = np.zeros(max(vocabulary.ranks.values()) + 1, np.int32)
        self._widths[list(vocabulary.ranks.values())] = list(map(len, vocabulary.ranks))

    def spans(
        self, texts: Sequence[bytes]
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each token's text index and its start and end offsets in the concatenated texts.

        A token's span covers every character that it shares at least one byte with.
        """
        token_ids = [self._encode(text.decode()) for text in texts]
        byte_offsets = lengths_to_offsets(self._widths[np.concatenate(token_ids)])
        char_ends = np.cumsum(
            is_code_point_start(np.frombuffer(b"".join(texts), np.uint8)),
            dtype=np.int32,
        )
        return (
            np.repeat(np.arange(len(texts)), list(map(len, token_ids))),
            char_ends[byte_offsets[:-1]] - 1,
            char_ends[byte_offsets[1:] - 1],
        )

    def _encode(self, text: str) -> np.ndarray:
        try:
            return self._encoding.encode_to_numpy(text, disallowed_special=())
        except ValueError:
            # tiktoken's regex engine fails on runs of about a million characters. Fall back to the regex module, which
            # produces the same splits.
            piece_encoding = self._with_pattern(r"(?s).+")
            pieces = regex.findall(self._vocabulary.pattern, text)
            return np.concatenate(
                [
                    piece_encoding.encode_to_numpy(piece, disallowed_special=())
                    for piece in pieces
                ]
            )

    def _with_pattern(self, pattern: str) -> Encoding:
        return Encoding(
            "vocabulary",
            pat_str=pattern,
            mergeable_ranks=self._vocabulary.ranks,
            special_tokens={},
        )


def count_tokens(
    docs_df: DataFrame,
    vocabulary: ByteVocabulary,
    sections: Column | None = None,
    allocation: Allocation = "largest_overlap",
) -> DataFrame:
    """Return ``n_tokens`` for each ``doc_id`` and for each of its ``sections``.

    ``sections`` is an array of (name, start, exclusive end) structs with code point offsets, and defaults to sentences.
    Each token is assigned to one overlapping section according to ``allocation``; ties go to the section listed first.
    ``n_crossing`` counts tokens that extend beyond their assigned section, and ``n_outside`` those that overlap none.

    Sections may overlap, have gaps and be unordered. A section that is empty, is out of range or has a null bound gets
    no tokens, and a null array means no sections. An empty or null text has no tokens. No shuffle is required.
    """
    if allocation not in get_args(Allocation):
        raise ValueError(
            f"the allocation must be one of {get_args(Allocation)}, not {allocation}"
        )

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = None
        for chunk in split_batches(batches, 2**20):
            encoder = encoder or OffsetEncoder(vocabulary)
            yield _count_chunk(chunk, encoder, allocation)

    section_cols = (
        []
        if sections is None
        else [sections.cast(f"array<{_SECTION_TYPE}>").alias("sections")]
    )
    return docs_df.select(
        col("doc_id").cast("long"), sanitize_text(), *section_cols
    ).mapInArrow(count_partition, _COUNTS_SCHEMA)


def count_field_tokens(
    records_df: DataFrame,
    vocabulary: ByteVocabulary,
    fields: Sequence[str],
    separator: str = "\n",
    allocation: Allocation = "largest_overlap",
) -> DataFrame:
    """Run ``count_tokens`` on the fields joined by ``separator``, with one section per field. Nulls count as empty."""
    values = [sanitize_text(col(field).cast("string")) for field in fields]
    sections = []
    start = lit(0)
    for field, value in zip(fields, values):
        end = start + length(value)
        sections.append(
            struct(lit(field).alias("name"), start.alias("start"), end.alias("end"))
        )
        start = end + len(separator)
    docs_df = records_df.select(
        "doc_id",
        concat_ws(separator, *values).alias("text"),
        array(*sections).alias("fields"),
    )
    return count_tokens(docs_df, vocabulary, col("fields"), allocation)


def allocate_tokens(
    token_starts: np.ndarray,
    token_ends: np.ndarray,
    section_starts: np.ndarray,
    section_ends: np.ndarray,
    allocation: Allocation,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of the tokens that overlap any section, and the section assigned to each.

    Token starts and ends are sorted, so a section's tokens form a contiguous range found with two binary searches.
    """
    range_starts = token_ends.searchsorted(section_starts, "right")
    range_ends = token_starts.searchsorted(section_ends)
    range_sizes = np.where(section_ends > section_starts, range_ends - range_starts, 0)
    token_idx = ranges(range_starts, range_sizes)
    section_idx = np.repeat(np.arange(len(range_sizes)), range_sizes)
    assignments = np.empty(len(token_starts), int)
    n_overlaps = np.bincount(token_idx, minlength=len(token_starts))
    assignments[token_idx] = section_idx

    ambiguous_idx = np.flatnonzero(n_overlaps[token_idx] > 1)
    token_idx = token_idx[ambiguous_idx]
    section_idx = section_idx[ambiguous_idx]
    overlap_starts = np.maximum(token_starts[token_idx], section_starts[section_idx])
    overlap_ends = np.minimum(token_ends[token_idx], section_ends[section_idx])
    rank = {
        "largest_overlap": overlap_starts - overlap_ends,
        "first_character": overlap_starts,
        "last_character": -overlap_ends,
    }[allocation]
    order = np.lexsort((rank, token_idx))
    best_idx = order[run_starts(token_idx[order])]
    assignments[token_idx[best_idx]] = section_idx[best_idx]
    return np.flatnonzero(n_overlaps), assignments[n_overlaps > 0]


def _count_chunk(
    chunk: pa.RecordBatch, encoder: OffsetEncoder, allocation: Allocation
) -> pa.RecordBatch:
    row_idx, token_starts, token_ends = encoder.spans(as_bytes(chunk["text"]))
    sections = (
        chunk["sections"]
        if "sections" in chunk.schema.names
        else _split_sentences(chunk["text"].to_pylist())
    )
    n_sections, (name, start, end) = (
        sections.value_lengths().fill_null(0).to_numpy(),
        sections.flatten().flatten(),
    )

    text_lengths = pc.utf8_length(chunk["text"]).to_numpy()
    base_offsets = np.repeat(lengths_to_offsets(text_lengths)[:-1], n_sections)
    max_offsets = np.repeat(text_lengths, n_sections)
    section_starts = base_offsets + start.fill_null(
        np.iinfo(np.int64).max
    ).to_numpy().clip(0, max_offsets)
    section_ends = base_offsets + end.fill_null(0).to_numpy().clip(0, max_offsets)
    token_idx, section_idx = allocate_tokens(
        token_starts, token_ends, section_starts, section_ends, allocation
    )

    crosses_boundary = (token_starts[token_idx] < section_starts[section_idx]) | (
        token_ends[token_idx] > section_ends[section_idx]
    )
    n_tokens = np.bincount(row_idx, minlength=len(chunk))
    fields = {
        "name": name,
        "start": start,
        "end": end,
        "n_tokens": np.bincount(section_idx, minlength=len(name)),
    }
    section_counts = pa.StructArray.from_arrays(list(fields.values()), list(fields))
    return pa.record_batch(
        {
            "doc_id": chunk["doc_id"],
            "n_tokens": n_tokens,
            "n_crossing": np.bincount(
                row_idx[token_idx[crosses_boundary]], minlength=len(chunk)
            ),
            "n_outside": n_tokens
            - np.bincount(row_idx[token_idx], minlength=len(chunk)),
            "sections": pa.ListArray.from_arrays(
                lengths_to_offsets(n_sections).astype(np.int32), section_counts
            ),
        }
    )


def _split_sentences(texts: Sequence[str]) -> pa.ListArray:
    starts, ends, sentence_counts = [], [], []
    for text in texts:
        boundaries = [0, *map(re.Match.end, _SENTENCE_END.finditer(text))]
        if boundaries[-1] < len(text):
            boundaries.append(len(text))
        starts += boundaries[:-1]
        ends += boundaries[1:]
        sentence_counts.append(len(boundaries) - 1)
    fields = [
        pa.repeat("sentence", len(starts)),
        pa.array(starts, pa.int64()),
        pa.array(ends, pa.int64()),
    ]
    sentences = pa.StructArray.from_arrays(fields, ["name", "start", "end"])
    return pa.ListArray.from_arrays(
        lengths_to_offsets(sentence_counts).astype(np.int32), sentences
    )
