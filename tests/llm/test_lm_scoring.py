import math
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql.functions import lit, xxhash64

from loadcast.llm.context_tree import ContextTree, fit_context_tree
from loadcast.llm.corpus import MAX_BROADCAST_BYTES
from loadcast.llm.hash_arrays import HashArrays, hash_longs
from loadcast.llm.jobs import language_model_scores
from loadcast.llm.lm_scoring import every_tenth, score_documents
from loadcast.llm.ngrams import sum_over_ngrams
from tests.llm.texts import EDGE_CASE_ROWS, sort_rows, generate_text, read_sample_rows
from tests.support import (
    assert_frames_equal,
    make_dataframe,
    collect_sorted_rows,
    to_pandas,
)

BASE_COLUMNS = (
    "doc_id",
    "held_out",
    "n_tokens",
    "n_known",
    "train_tokens",
    "base_score",
)


def bits_with_context(text: str, depth: int) -> list[tuple[str, bytes, int]]:
    """Return (preceding bits in the byte, context bytes, bit) for each encoded bit."""
    data = b"\xfe" * depth + text.encode().lower() + b"\xff"
    bit_strings = (
        (f"{data[i]:08b}", data[i - depth : i]) for i in range(depth, len(data))
    )
    return [
        (bits[:bit_index], context, int(bits[bit_index]))
        for bits, context in bit_strings
        for bit_index in range(8)
    ]


def log_weighted(seen: list[tuple[bytes, int]]) -> float:
    """Compute the log weighted block probability from its definition, using sequential Krichevsky-Trofimov estimates."""
    counts = [0, 0]
    log_kt = 0.0
    children = defaultdict(list)
    for context, bit in seen:
        log_kt += math.log((counts[bit] + 0.5) / (sum(counts) + 1))
        counts[bit] += 1
        if context:
            children[context[-1]].append((context[:-1], bit))
    return (
        np.logaddexp(log_kt, sum(map(log_weighted, children.values()))) - math.log(2)
        if children
        else log_kt
    )


def reference_baseline(rows: list[tuple]) -> list[tuple]:
    held_out = [
        doc_id is None or zlib.crc32(str(doc_id).encode()) % 10 == 0
        for doc_id, *_ in rows
    ]
    tokens = [[*(text or "").encode().lower().split(), None] for _, text, *_ in rows]
    counts = Counter(
        token
        for doc_tokens, is_held_out in zip(tokens, held_out)
        if not is_held_out
        for token in doc_tokens
    )
    total = counts.total() + 0.1 * (len(counts) + 1)
    scores = (
        sum(math.log10((counts[token] + 0.1) / total) for token in doc_tokens)
        for doc_tokens in tokens
    )
    return sort_rows(
        (
            row[0],
            is_held_out,
            len(doc_tokens),
            sum(token in counts for token in doc_tokens),
            counts.total(),
            score,
        )
        for row, is_held_out, doc_tokens, score in zip(rows, held_out, tokens, scores)
    )


def assert_baseline(scored, rows: list[tuple]) -> None:
    actual = collect_sorted_rows(scored, *BASE_COLUMNS)
    expected = reference_baseline(rows)
    assert [row[:-1] for row in actual] == [row[:-1] for row in expected]
    np.testing.assert_allclose(
        [row[-1] for row in actual], [row[-1] for row in expected], rtol=1e-10
    )


def test_code_lengths_match_reference_context_tree_weighting(spark):
    train_texts = [generate_text(40, 1), "abab" * 10, ""]
    test_texts = ["Tarion el.", "", "abab☃"]
    tree = ContextTree(depth=2)
    events = defaultdict(list)
    for prefix, *event in (
        decision for text in train_texts for decision in bits_with_context(text, 2)
    ):
        events[prefix].append(event)
    expected = [
        sum(
            log_weighted(events[prefix]) - log_weighted([*events[prefix], event])
            for prefix, *event in bits_with_context(text, 2)
        )
        for text in test_texts
    ]
    model = HashArrays.of(
        fit_context_tree(
            make_dataframe(spark, zip(train_texts), "text string"), tree
        ).toArrow()
    )
    bits = tree.code_lengths(pa.record_batch({"text": test_texts}), model)
    np.testing.assert_allclose(bits * math.log(2), expected, rtol=1e-6)


def test_scores_match_baseline_and_model_compresses_held_out_text(spark, small_tables):
    scored = language_model_scores(spark, small_tables)
    assert_baseline(scored, read_sample_rows(small_tables))
    bits = to_pandas(scored).groupby("held_out").bits_per_byte.median()
    assert bits[False] < bits[True] < 3


def test_edge_case_scores_match_with_broadcast_disabled(odd_docs, configure):
    scored = score_documents(odd_docs, every_tenth(), ContextTree(depth=2))
    assert_baseline(scored, EDGE_CASE_ROWS)
    assert all(
        -math.inf < score < 0 for (score,) in collect_sorted_rows(scored, "score")
    )
    configure({MAX_BROADCAST_BYTES: "0"})
    assert_frames_equal(
        score_documents(odd_docs, every_tenth(), ContextTree(depth=2)), scored, 1e-6
    )


def test_empty_training_set_gives_eight_bits_per_byte(odd_docs, no_docs):
    scored = score_documents(odd_docs, lit(True), ContextTree(depth=1))
    assert set(
        collect_sorted_rows(scored, "n_known", "base_score", "bits_per_byte")
    ) == {(0, 0.0, 8.0)}
    assert score_documents(no_docs, every_tenth(), ContextTree(depth=1)).collect() == []


def test_hash_longs_matches_spark_xxhash64(spark):
    pairs = np.array([(0, 0), (-1, 2**63 - 1), (5, -(2**63))])
    hashed = make_dataframe(spark, pairs.tolist(), "a long, b long").select(
        xxhash64("a", "b")
    )
    assert [value for (value,) in collect_sorted_rows(hashed)] == sorted(
        hash_longs(*pairs.T)
    )


def test_counts_all_ngrams_across_block_boundaries():
    texts = [b"ab", b"xyz" * 1_500_000, b"", b"c"]
    assert sum_over_ngrams(texts, 5, np.ones_like).tolist() == [
        len(text) + 1 for text in texts
    ]
