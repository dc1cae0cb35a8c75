import hashlib
import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from loadcast.llm.corpus import MAX_BROADCAST_BYTES, SCHEMAS
from loadcast.llm.jobs import repeat_report
from loadcast.llm.repeats import remove_repeats, repeated_word_spans
from loadcast.llm.run_length_index import RunLengthIndex
from tests.llm.texts import (
    EDGE_CASE_ROWS,
    make_documents,
    sort_rows,
    generate_text,
    read_sample_rows,
)
from tests.support import arrow_table, write_input_file, collect_sorted_rows


def reference_substring_dedup(rows: list[tuple], length: int) -> list[tuple]:
    """Return (id, size in bytes, removed spans, remaining bytes) for each row."""
    texts = [(row[1] or "").encode() for row in rows]
    window_counts = Counter(
        text[i : i + length] for text in texts for i in range(len(text) - length + 1)
    )
    results = []
    for row, text in zip(rows, texts):
        removed = np.zeros(len(text), bool)
        for i in range(len(text) - length + 1):
            if window_counts[text[i : i + length]] > 1:
                removed[i : i + length] = True
        spans = (
            np.flatnonzero(np.diff(removed, prepend=False, append=False))
            .reshape(-1, 2)
            .tolist()
        )
        results.append(
            (
                row[0],
                len(text),
                spans,
                np.frombuffer(text, np.uint8)[~removed].tobytes(),
            )
        )
    return sort_rows(results)


def reference_repeated_word_spans(
    rows: list[tuple], length: int
) -> list[list[list[int]]]:
    """Return each row's word spans covered by n-grams that occur more than once, in input order."""
    texts = [tuple((row[1] or "").encode().split()) for row in rows]
    ngram_counts = Counter(
        words[i : i + length] for words in texts for i in range(len(words) - length + 1)
    )
    results = []
    for words in texts:
        repeated = np.zeros(len(words), bool)
        for i in range(len(words) - length + 1):
            if ngram_counts[words[i : i + length]] > 1:
                repeated[i : i + length] = True
        results.append(
            np.flatnonzero(np.diff(repeated, prepend=False, append=False))
            .reshape(-1, 2)
            .tolist()
        )
    return results


def collect_dedup_results(docs, *args) -> list[tuple]:
    rows = remove_repeats(docs, *args).collect()
    return sort_rows(
        (row.doc_id, row.n_bytes, list(map(list, row.spans)), bytes(row.kept))
        for row in rows
    )


@settings(max_examples=200, deadline=None)
@given(
    st.lists(
        st.text("ab\0", min_size=1, max_size=40).map(str.encode), min_size=1, max_size=5
    ),
    st.integers(1, 20),
)
def test_matching_statistics_equal_longest_repeated_substring_lengths(
    passages, max_length
):
    substring_counts = Counter(
        p[a:b]
        for p in passages
        for a in range(len(p))
        for b in range(a + 1, len(p) + 1)
    )
    match_lengths = [
        sum(substring_counts[p[a:b]] > 1 for b in range(a + 1, len(p) + 1))
        for p in passages
        for a in range(len(p))
    ]
    combined_index = RunLengthIndex.side_by_side(
        [RunLengthIndex.build(passages, max_length)] * 2
    )
    assert (
        combined_index.matching_statistics(np.arange(2 * len(passages))).tolist()
        == [min(n, max_length) for n in match_lengths] * 2
    )


def test_duplicates_barely_increase_index_size():
    text = generate_text(300, 1).encode()
    assert (
        len(RunLengthIndex.build([text] * 50, 400).runs)
        < len(RunLengthIndex.build([text], 400).runs) + 5
    )


def test_report_matches_brute_force(spark, small_tables):
    rows = read_sample_rows(small_tables)
    n_words = {
        row[0]: sum(b - a for a, b in spans)
        for row, spans in zip(rows, reference_repeated_word_spans(rows, 51))
    }
    expected = [
        (
            doc_id,
            size,
            size - len(deduplicated),
            len(spans),
            hashlib.sha256(deduplicated).hexdigest(),
            n_words[doc_id],
        )
        for doc_id, size, spans, deduplicated in reference_substring_dedup(rows, 400)
    ]
    assert any(0 < row[2] < row[1] for row in expected)
    assert collect_sorted_rows(repeat_report(spark, small_tables)) == expected


def test_removal_threshold_uses_byte_length_not_word_count(spark, data_dir):
    short, long = (
        " ".join(f"{number:0{digits}}" for number in range(60)) for digits in (5, 6)
    )
    texts = [
        f"<{short}>",
        f"[{short}]",
        f"<{long}>",
        f"[{long}]",
        generate_text(200, 30),
    ]
    write_input_file(
        data_dir, "documents", arrow_table(enumerate(texts), SCHEMAS["documents"])
    )
    assert (len(short), len(long)) == (359, 419)
    expected = list(
        zip(range(5), (len(text.encode()) for text in texts), [0, 0, 419, 419, 0])
    )
    assert (
        collect_sorted_rows(
            repeat_report(spark, data_dir), "doc_id", "n_bytes", "n_removed"
        )
        == expected
    )


def test_reports_repeats_over_50_words_below_removal_threshold(spark, data_dir):
    over_limit, at_limit = (
        " ".join(f"{letter}{n}" for n in range(size))
        for letter, size in (("a", 51), ("b", 50))
    )
    rows = [
        (1, f"x {over_limit} y"),
        (None, over_limit.replace(" ", " \n")),
        (1, f"x {at_limit} y"),
        (2, f"z {at_limit}"),
        (3, None),
    ]
    write_input_file(data_dir, "documents", arrow_table(rows, SCHEMAS["documents"]))
    actual = collect_sorted_rows(
        repeat_report(spark, data_dir), "doc_id", "n_removed", "n_repeated_words"
    )
    assert actual == [(None, 0, 51), (1, 0, 0), (1, 0, 51), (2, 0, 0), (3, 0, 0)]


def test_edge_case_word_spans_match_reference(spark):
    rows = [
        *EDGE_CASE_ROWS,
        (
            100,
            EDGE_CASE_ROWS[5][1][30_000:31_000]
            + " apart "
            + EDGE_CASE_ROWS[5][1][500:900],
        ),
    ]
    digests = (hashlib.sha256((row[1] or "").encode()).digest()[:16] for row in rows)
    expected = {
        key: spans
        for key, spans in zip(digests, reference_repeated_word_spans(rows, 7))
        if spans
    }
    actual = repeated_word_spans(make_documents(spark, rows), 7).collect()
    assert sorted(
        (bytes(row.key), list(map(list, row.spans))) for row in actual
    ) == sorted(expected.items())


def test_edge_case_rows_and_repeat_boundaries(spark):
    exact = generate_text(99, 20).replace("ö", "o")[:400]
    short = generate_text(99, 21).replace("ö", "o")[:399]
    split = generate_text(200, 22)
    texts = [
        f"é{exact}é",
        f"©{exact}è",
        f"<{short}>",
        f"[{short}]",
        split[:300],
        split[300:600],
        split,
        "z" * 401,
    ]
    rows = EDGE_CASE_ROWS + list(
        enumerate([*texts, "y" * 400, EDGE_CASE_ROWS[5][1][30_000:70_000]], 100)
    )
    assert collect_dedup_results(
        make_documents(spark, rows)
    ) == reference_substring_dedup(rows, 400)


@pytest.mark.parametrize("shard_bytes", [2**20, 600])
def test_near_duplicate_results_are_independent_of_shard_size(
    spark, configure, shard_bytes
):
    configure({MAX_BROADCAST_BYTES: "0"})
    rng, rows = random.Random(1), []
    for doc_id in range(60):
        chars = list(generate_text(40, 1))
        for i in rng.sample(range(len(chars)), 4):
            chars[i] = rng.choice("XY")
        rows.append((doc_id, "".join(chars)))
    assert collect_dedup_results(
        make_documents(spark, rows), 24, shard_bytes
    ) == reference_substring_dedup(rows, 24)


def test_empty_input(no_docs):
    assert collect_dedup_results(no_docs) == []
