"""N-best tokenization and decoding with a SentencePiece model."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_prepend,
    arrow_udf,
    col,
    concat,
    posexplode,
    reverse,
    size,
    struct,
    transform,
)
from sentencepiece import SentencePieceProcessor

from loadcast.llm.batches import (
    as_bytes,
    lengths_to_offsets,
    slice_by_weight,
    slice_by_text_size,
)
from loadcast.llm.corpus import sanitize_text
from loadcast.llm.piece_lattice import SCORE_UNIT, Lattice, PieceTrie

N_BEST = 4

# SentencePiece's whitespace marker.
_SPACE_MARK = "▁".encode()

# Larger chunks have a lower proportion of distinct words. Lattices are kept small enough to fit in the CPU cache.
_CHUNK_BYTES, _LATTICE_BYTES = 6 * 2**20, 2**16
_DECODE_BATCH_SIZE = 2**18

_EDIT_TYPE = pa.struct(
    {"at": pa.int32(), "replaces": pa.int32(), "ids": pa.list_(pa.int32())}
)
_ALTERNATIVES_TYPE = pa.list_(
    pa.struct({"score": pa.float64(), "edits": pa.list_(_EDIT_TYPE)})
)
_ENCODING_SCHEMA = (
    "ids array<int>, score double, "
    "alternatives array<struct<score double, edits array<struct<at int, replaces int, ids array<int>>>>>, "
    "round_trip boolean"
)


@dataclass(frozen=True)
class PieceModel:
    """A SentencePiece model's normaliser, plus the decoded bytes and log probability of each piece id.

    Unigram models store these probabilities. BPE models only rank their pieces, so probabilities are estimated from the
    ranks using Zipf's law. The best path is then a very short segmentation, but may differ from the result of greedy
    BPE merges.
    """

    serialized: bytes
    surfaces: pa.Array
    scores: np.ndarray
    spellings: dict[bytes, int]
    byte_pieces: np.ndarray | None
    unknown: int
    adds_space: bool

    @classmethod
    def load(cls, path: str) -> "PieceModel":
        serialized = Path(path).read_bytes()
        processor = SentencePieceProcessor(model_proto=serialized)
        surfaces, vocab, byte_pieces = [], {}, {}
        for piece_id in range(processor.get_piece_size()):
            piece = processor.id_to_piece(piece_id)
            if processor.is_byte(piece_id):
                surfaces.append(bytes([int(piece[1:-1], 16)]))
                byte_pieces[surfaces[-1][0]] = piece_id
            elif (
                processor.is_control(piece_id)
                or processor.is_unknown(piece_id)
                or processor.is_unused(piece_id)
            ):
                surfaces.append(processor.decode([piece_id]).encode())
            else:
                surfaces.append(piece.encode().replace(_SPACE_MARK, b" "))
                vocab[surfaces[-1]] = piece_id

        scores = np.array(
            [processor.get_score(piece_id) for piece_id in range(len(surfaces))]
        )
        if (scores == np.rint(scores)).all():
            frequencies = 1 / np.arange(1, len(scores) + 1)
            scores = np.log(frequencies / frequencies.sum())
        # As in SentencePiece, unknown and byte-fallback pieces score 10 below the rarest piece.
        scores[[processor.unk_id(), *byte_pieces.values()]] = (
            scores[list(vocab.values())].min() - 10
        )
        fallback = (
            np.array([byte_pieces[byte] for byte in range(256)])
            if byte_pieces
            else None
        )
        adds_space = processor.normalize(b"a").startswith(_SPACE_MARK)
        return cls(
            serialized,
            pa.array(surfaces),
            scores,
            vocab,
            fallback,
            processor.unk_id(),
            adds_space,
        )

    def spell(self, id_lists: pa.ListArray) -> Iterator[bytes]:
        """Decode each list of piece ids to bytes."""
        sizes = id_lists.value_lengths().fill_null(0).to_numpy()
        for rows in slice_by_weight(sizes, _DECODE_BATCH_SIZE):
            ids = id_lists[rows].flatten().fill_null(self.unknown).to_numpy()
            pieces = self.surfaces.take(
                np.where((ids >= 0) & (ids < len(self.surfaces)), ids, self.unknown)
            )
            texts = pc.binary_join(
                pa.ListArray.from_arrays(
                    lengths_to_offsets(sizes[rows]).astype(np.int32), pieces
                ),
                b"",
            )
            yield from (
                text.removeprefix(b" " * self.adds_space) for text in texts.to_pylist()
            )


class Segmenter:
    """Computes the n-best segmentations of texts from the lattices of their distinct words.

    Pieces never cross word boundaries, so a text's best path concatenates the best paths of its words. The n-best paths
    differ from it only in the n - 1 words with the smallest score gap between their best and second-best paths, so only
    those words are searched.
    """

    def __init__(self, model: PieceModel):
        self._model = model
        self._processor = SentencePieceProcessor(model_proto=model.serialized)
        self._trie = PieceTrie.of(
            model.spellings, model.scores, model.byte_pieces, model.unknown
        )
        self._has_words = not any(
            b" " in piece.lstrip(b" ") for piece in model.spellings
        )

    def encode(self, texts: Sequence[bytes], n_best: int) -> pa.StructArray:
        words, text_offsets = self._words(
            [
                self._processor.normalize(text).replace(_SPACE_MARK, b" ")
                for text in texts
            ]
        )
        best_ids, best_scores, min_gaps = self._best_spellings(words.dictionary)
        word_ids = words.indices.to_numpy()
        word_pieces = best_ids.take(word_ids)
        piece_offsets = word_pieces.offsets.to_numpy()
        gaps = min_gaps[word_ids]
        scores = np.diff(lengths_to_offsets(best_scores[word_ids])[text_offsets])

        candidate_positions = [
            start + _smallest_indices(gaps[start:end], n_best - 1)
            for start, end in pairwise(text_offsets)
        ]
        candidate_ids = np.unique(word_ids[np.concatenate(candidate_positions)])
        phrases = [
            candidate_ids.searchsorted(word_ids[positions])
            for positions in candidate_positions
        ]
        paths = Lattice(words.dictionary.take(candidate_ids), self._trie).best_paths(
            phrases, n_best
        )
        alternatives = [
            _paths_to_edits(
                text_paths,
                (piece_offsets[positions] - piece_offsets[start]).tolist(),
                score,
            )
            for text_paths, positions, start, score in zip(
                paths, candidate_positions, text_offsets, scores
            )
        ]
        ids = pa.ListArray.from_arrays(
            piece_offsets[text_offsets].astype(np.int32), word_pieces.values
        )
        round_trips = [
            decoded == text for decoded, text in zip(self._model.spell(ids), texts)
        ]
        columns = [
            ids,
            scores * SCORE_UNIT,
            pa.array(alternatives, _ALTERNATIVES_TYPE),
            round_trips,
        ]
        return pa.StructArray.from_arrays(
            columns, ["ids", "score", "alternatives", "round_trip"]
        )

    def _best_spellings(
        self, words: pa.Array
    ) -> tuple[pa.Array, np.ndarray, np.ndarray]:
        chunks = [
            words[rows]
            for rows in slice_by_weight(
                pc.binary_length(words).to_numpy(), _LATTICE_BYTES
            )
        ]
        lattices = (Lattice(chunk, self._trie) for chunk in chunks or [words])
        ids, scores, gaps = zip(
            *(
                (lattice.best_ids, lattice.best_scores, lattice.least_losses)
                for lattice in lattices
            )
        )
        return pa.concat_arrays(ids), np.concatenate(scores), np.concatenate(gaps)

    def _words(self, texts: list[bytes]) -> tuple[pa.DictionaryArray, np.ndarray]:
        """Return the dictionary-encoded words, including leading spaces, and each text's offsets into them."""
        joined = b"".join(texts)
        text_offsets = lengths_to_offsets([len(text) for text in texts])
        is_boundary = np.zeros(len(joined) + 1, bool)
        if self._has_words:
            is_space = np.frombuffer(joined, np.uint8) == ord(" ")
            is_boundary[1:-1] = is_space[1:] & ~is_space[:-1]
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        buffers = [None, pa.py_buffer(word_offsets), pa.py_buffer(joined)]
        words = pa.Array.from_buffers(pa.large_binary(), len(word_offsets) - 1, buffers)
        return pc.dictionary_encode(words), word_offsets.searchsorted(text_offsets)


def encode_text(text: Column | str, model: PieceModel, n_best: int = N_BEST) -> Column:
    """Return a struct of the best segmentation's ``ids`` and ``score``, and up to ``n_best`` - 1 ``alternatives``.

    Alternatives are ordered by rank and differ in only a few pieces, so each is stored as a ``score`` and ``edits``. An
    edit substitutes its ``ids`` for ``replaces`` ids of the best segmentation, starting at index ``at``. Use
    ``explode_segmentations`` to expand them. Ties are broken deterministically. ``round_trip`` indicates whether
    decoding the ids reproduces the text. Empty or null text has no ids, a score of 0 and no alternatives.
    """
    if n_best < 1:
        raise ValueError("n_best must be at least 1")

    @arrow_udf(_ENCODING_SCHEMA)
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        segmenter = None
        for texts in batches:
            segmenter = segmenter or Segmenter(model)
            yield from (
                segmenter.encode(as_bytes(texts[rows]), n_best)
                for rows in slice_by_text_size(texts, _CHUNK_BYTES)
            )

    return encode(sanitize_text(text))


def decode_ids(ids: Column | str, model: PieceModel) -> Column:
    """Decode piece ids to the model-normalised text, with any U+2581 replaced by a space.

    A null array decodes to an empty string, null or out-of-vocabulary ids to the unknown piece, and byte pieces that
    form invalid UTF-8 to U+FFFD.
    """

    @arrow_udf("string")
    def decode(id_lists: pa.Array) -> pa.Array:
        return pa.array(
            [text.decode(errors="replace") for text in model.spell(id_lists)],
            pa.string(),
        )

    return decode((col(ids) if isinstance(ids, str) else ids).cast("array<int>"))


def encode_documents(
    docs: DataFrame, model: PieceModel, n_best: int = N_BEST
) -> DataFrame:
    """Return each ``doc_id`` with its ``n_pieces`` and the fields from ``encode_text``. No shuffle is required."""
    encoded = docs.select("doc_id", encode_text("text", model, n_best).alias("code"))
    return encoded.select(
        "doc_id", size("code.ids").cast("long").alias("n_pieces"), "code.*"
    )


def explode_segmentations(encodings: DataFrame) -> DataFrame:
    """Explode ``encode_documents`` output to one row per segmentation: 0-based ``rank``, ``score`` and full ``ids``."""

    def apply_edit(ids: Column, edit: Column) -> Column:
        suffix = F.slice(ids, edit["at"] + edit["replaces"] + 1, size(ids))
        return concat(F.slice(ids, 1, edit["at"]), edit["ids"], suffix)

    def expand_alternative(alternative: Column) -> Column:
        ids = aggregate(reverse(alternative["edits"]), col("ids"), apply_edit)
        return struct(alternative["score"].alias("score"), ids.alias("ids"))

    ranked = array_prepend(
        transform("alternatives", expand_alternative), struct("score", "ids")
    )
    return encodings.select("doc_id", posexplode(ranked).alias("rank", "path")).select(
        "doc_id", "rank", "path.*"
    )


def _smallest_indices(values: np.ndarray, count: int) -> np.ndarray:
    """Return the sorted indices of the ``count`` smallest values, breaking ties by lowest index."""
    if len(values) <= count:
        return np.arange(len(values))
    candidates = np.flatnonzero(values <= np.partition(values, count)[count])
    return np.sort(candidates[np.argsort(values[candidates], kind="stable")[:count]])


def _paths_to_edits(
    paths: list[tuple[int, list[list[int]]]], offsets: list[int], text_score: int
) -> list[tuple]:
    """Convert all but the first path through a text's candidate words into edits to the text's best path."""
    (best_score, best_path), *alternatives = paths
    return [
        (
            (text_score - best_score + score) * SCORE_UNIT,
            [
                (offset, len(old), new)
                for offset, old, new in zip(offsets, best_path, path)
                if old != new
            ],
        )
        for score, path in alternatives
    ]
