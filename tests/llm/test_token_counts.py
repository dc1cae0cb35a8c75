import random
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from tokenizers import Tokenizer

from loadcast.llm.jobs import sentence_token_counts, get_tokenizer_path
from loadcast.llm.token_counts import OffsetEncoder, count_field_tokens, count_tokens
from tests.llm.texts import EDGE_CASE_ROWS, sort_rows, generate_text, read_sample_rows
from tests.support import make_dataframe, collect_sorted_rows


@pytest.fixture(scope="module")
def other_tokenizer() -> Tokenizer:
    """Load the same vocabulary into a reference tokenizer that tracks offsets natively."""
    tokenizer = Tokenizer.from_file(get_tokenizer_path("byte_bpe_50k.json"))
    tokenizer.encode_special_tokens, tokenizer.post_processor = True, None
    return tokenizer


def reference_token_counts(
    offsets: list[tuple[int, int]], sections: list, allocation: str
) -> tuple:
    section_counts, n_crossing = Counter(), 0
    for start, end in offsets:
        candidates = []
        for index, section in enumerate(sections):
            if None not in (section.start, section.end):
                low = max(start, section.start)
                high = min(end, section.end)
                rank = {
                    "largest_overlap": low - high,
                    "first_character": low,
                    "last_character": -high,
                }[allocation]
                candidates += [(rank, index, high - low < end - start)] * (low < high)
        _, assigned_section, crosses_boundary = min(
            candidates, default=(0, None, False)
        )
        section_counts[assigned_section] += 1
        n_crossing += crosses_boundary
    return (
        len(offsets),
        n_crossing,
        section_counts[None],
        [section_counts[index] for index in range(len(sections))],
    )


def assert_counts(
    counts_df,
    texts: dict[int, str],
    tokenizer: Tokenizer,
    allocation: str = "largest_overlap",
) -> None:
    rows = counts_df.collect()
    assert len(rows) == len(texts)
    for row in rows:
        expected = reference_token_counts(
            tokenizer.encode(texts[row.doc_id]).offsets, row.sections, allocation
        )
        assert (
            row.n_tokens,
            row.n_crossing,
            row.n_outside,
            [section.n_tokens for section in row.sections],
        ) == expected


def test_sentence_token_counts_match_reference_implementation(
    spark, small_tables, other_tokenizer
):
    texts = {
        doc_id: text
        for doc_id, text, *_ in read_sample_rows(small_tables)
        if len(text) < 3000
    }
    counts_df = sentence_token_counts(spark, small_tables)
    assert_counts(
        counts_df.filter(col("doc_id").isin(list(texts))), texts, other_tokenizer
    )
    assert counts_df.agg(F.sum("n_crossing") > 0, F.sum("n_outside")).first()[:] == (
        True,
        0,
    )


@pytest.mark.parametrize(
    "allocation", ["largest_overlap", "first_character", "last_character"]
)
def test_handles_section_overlaps_gaps_and_out_of_range_bounds(
    spark, vocabulary, other_tokenizer, allocation
):
    rng = random.Random(1)
    texts = {n: f"{generate_text(4, n)} 漢😀 <|endoftext|>" for n in range(60)}
    bounds = [None, *range(-3, 60)]
    rows = [
        (n, text, [("s", *rng.choices(bounds, k=2)) for _ in range(n % 7)] or None)
        for n, text in texts.items()
    ]
    docs = make_dataframe(
        spark,
        rows,
        "doc_id long, text string, parts array<struct<name string, start int, end int>>",
    )
    assert_counts(
        count_tokens(docs, vocabulary, col("parts"), allocation),
        texts,
        other_tokenizer,
        allocation,
    )


def test_token_spanning_two_fields_follows_allocation_rule(spark, vocabulary):
    records = make_dataframe(
        spark,
        [(1, "in", None, "formation")],
        "doc_id long, head string, gap string, text string",
    )

    def count_per_field(allocation: str) -> list[int]:
        counts_df = count_field_tokens(
            records, vocabulary, ["head", "gap", "text"], "", allocation
        )
        return counts_df.select("sections.n_tokens").first()[0]

    assert (count_per_field("largest_overlap"), count_per_field("first_character")) == (
        [0, 0, 1],
        [1, 0, 0],
    )


def test_sentence_sections_cover_entire_text(spark, vocabulary):
    docs = make_dataframe(
        spark, [(1, "One. Pi is 3.14!  Line\n\nEnd")], "doc_id long, text string"
    )
    assert count_tokens(docs, vocabulary).select("sections.end").first()[0] == [
        5,
        18,
        24,
        27,
    ]


def test_handles_whitespace_run_exceeding_encoder_regex_limit(vocabulary):
    _, starts, ends = OffsetEncoder(vocabulary).spans([b" " * 1_200_000 + b"x"])
    assert (len(starts), starts[-1], ends[-1]) == (1_200_000, 1_199_999, 1_200_001)


def test_handles_edge_cases_and_empty_input(
    odd_docs, no_docs, vocabulary, other_tokenizer
):
    expected = sort_rows(
        (row[0], len(other_tokenizer.encode(row[1] or "")), 0) for row in EDGE_CASE_ROWS
    )
    assert (
        collect_sorted_rows(
            count_tokens(odd_docs, vocabulary), "doc_id", "n_tokens", "n_outside"
        )
        == expected
    )
    assert count_tokens(odd_docs.filter("doc_id IN (1, 2)"), vocabulary).first()[
        1:
    ] == (0, 0, 0, [])
    assert count_tokens(no_docs, vocabulary).collect() == []
