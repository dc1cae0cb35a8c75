from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from loadcast.llm.jobs import piece_encodings
from loadcast.llm.piece_lattice import SCORE_UNIT, Lattice, PieceTrie
from loadcast.llm.sentence_pieces import (
    PieceModel,
    Segmenter,
    decode_ids,
    encode_documents,
    explode_segmentations,
)
from tests.llm.texts import (
    EDGE_CASE_ROWS,
    make_documents,
    sort_rows,
    generate_text,
    read_sample_rows,
)
from tests.support import make_dataframe, collect_sorted_rows

PIECE_IDS = {
    b"a": 1,
    b"b": 2,
    b"aa": 3,
    b"ab": 4,
    b"ba": 5,
    b"aba": 6,
    "bé".encode(): 7,
}
SCORES = np.array([-20, -1, -2, -2, -2.5, -3, -3.5, -4])

# Appending these bytes to a model file sets its type to unigram (protobuf field 3 of the trainer spec in field 2).
UNIGRAM_TRAINER_SPEC = b"\x12\x02\x18\x01"


def enumerate_segmentations(
    text: bytes, piece_ids: dict[bytes, int]
) -> Iterator[list[int]]:
    if not text:
        yield []
    for length in range(1, len(text) + 1):
        if text[:length] in piece_ids:
            yield from (
                [piece_ids[text[:length]], *rest]
                for rest in enumerate_segmentations(text[length:], piece_ids)
            )


@settings(max_examples=150, deadline=None)
@given(
    st.lists(
        st.text("abé", min_size=1, max_size=6).map(str.encode), min_size=1, max_size=3
    ),
    st.integers(1, 9),
)
def test_lattice_returns_n_best_paths_in_score_order(words, n):
    lattice = Lattice(pa.array(words), PieceTrie.of(PIECE_IDS, SCORES, None, 0))
    paths = [[]]
    for word in words:
        paths = [
            [*path, ids]
            for path in paths
            for ids in enumerate_segmentations(word, PIECE_IDS | {"é".encode(): 0})
        ]
    (actual,) = lattice.best_paths([list(range(len(words)))], n)
    best_scores = sorted((SCORES[sum(path, [])].sum() for path in paths), reverse=True)[
        :n
    ]
    assert [score * SCORE_UNIT for score, _ in actual] == pytest.approx(best_scores)
    assert all(path in paths for _, path in actual) and len(
        {repr(path) for _, path in actual}
    ) == len(actual)
    assert actual[0][1] == lattice.best_ids.to_pylist()


def test_n_best_segmentations_match_brute_force(spark, piece_model):
    text = "to be  or not in an inn"
    segmentations = enumerate_segmentations(f" {text}".encode(), piece_model.spellings)
    expected = sorted(
        (piece_model.scores[ids].sum() for ids in segmentations), reverse=True
    )[:5]
    encodings = encode_documents(make_documents(spark, [(1, text)]), piece_model, 5)
    rows = collect_sorted_rows(explode_segmentations(encodings), "rank", "score", "ids")
    assert [score for _, score, _ in rows] == pytest.approx(expected, abs=1e-4)
    assert [piece_model.scores[ids].sum() for *_, ids in rows] == pytest.approx(
        expected, abs=1e-4
    )
    assert (
        SentencePieceProcessor(model_proto=piece_model.serialized).decode(
            [ids for *_, ids in rows]
        )
        == [text] * 5
    )


def test_segmenter_matches_sentencepiece_unigram_given_same_scores(piece_model):
    processor = SentencePieceProcessor(
        model_proto=piece_model.serialized + UNIGRAM_TRAINER_SPEC
    )
    scores = np.array(
        [processor.get_score(piece) for piece in range(len(piece_model.scores))]
    )
    segmenter = Segmenter(PieceModel(**vars(piece_model) | {"scores": scores}))
    for text in (
        "segmentation of words",
        "the quick brown fox",
        "internationalisation",
    ):
        (encoding,) = segmenter.encode([text.encode()], 6).to_pylist()
        expected = [scores[ids].sum() for ids in processor.nbest_encode_as_ids(text, 6)]
        assert [
            encoding["score"],
            *(alternative["score"] for alternative in encoding["alternatives"]),
        ] == pytest.approx(expected)


def test_encodings_round_trip_and_use_no_more_pieces_than_sentencepiece(
    spark, small_tables, piece_model
):
    texts = {doc_id: text for doc_id, text, *_ in read_sample_rows(small_tables)}
    processor = SentencePieceProcessor(model_proto=piece_model.serialized)
    encodings = piece_encodings(spark, small_tables)
    rows = collect_sorted_rows(explode_segmentations(encodings), "doc_id", "ids")
    assert len({(doc_id, tuple(ids)) for doc_id, ids in rows}) == 4 * len(texts)
    assert all(processor.decode(ids) == texts[doc_id] for doc_id, ids in rows)
    n_pieces, round_trips = zip(
        *collect_sorted_rows(encodings, "n_pieces", "round_trip")
    )
    assert all(round_trips) and sum(n_pieces) <= sum(
        len(processor.encode(text)) for text in texts.values()
    )


def test_edge_case_rows_and_multi_chunk_input_round_trip(spark, piece_model):
    rows = [
        *EDGE_CASE_ROWS,
        (20, generate_text(2000, 1) * 200),
        (21, "  two  spaces <s> "),
    ]
    encodings = encode_documents(make_documents(spark, rows).coalesce(1), piece_model)
    decoded = encodings.select("doc_id", decode_ids("ids", piece_model), "round_trip")
    assert collect_sorted_rows(decoded) == sort_rows(
        (row[0], row[1] or "", True) for row in rows
    )
    assert collect_sorted_rows(encodings.filter("doc_id = 1").drop("doc_id")) == [
        (0, [], 0.0, [], True)
    ]


def test_control_ids_invalid_ids_and_empty_input(spark, piece_model, no_docs):
    ids = make_dataframe(
        spark,
        [(1, None), (2, [1, 2]), (3, [None, 99_999]), (4, [3 + 0xC3])],
        "n int, ids array<int>",
    )
    assert collect_sorted_rows(ids.select("n", decode_ids("ids", piece_model))) == [
        (1, ""),
        (2, ""),
        (3, "⁇  ⁇ "),
        (4, "�"),
    ]
    assert encode_documents(no_docs, piece_model).collect() == []
