import math
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from loadcast.llm.corpus import MAX_BROADCAST_BYTES
from loadcast.llm.hash_arrays import HashArrays
from loadcast.llm.jobs import quality_report
from loadcast.llm.kneser_ney import KneserNey, fit_kneser_ney
from loadcast.llm.quality_rules import (
    COUNT_COLUMNS,
    drop_low_quality,
    evaluate_quality,
    compute_word_stats,
)
from tests.llm.texts import (
    EDGE_CASE_ROWS,
    make_documents,
    sort_rows,
    generate_text,
    read_sample_rows,
)
from tests.support import (
    assert_frames_equal,
    make_dataframe,
    read_input,
    collect_sorted_rows,
    to_pandas,
)


def reference_counts(text: str | None) -> tuple:
    text, word_pattern = text or "", r"[^\x20\x09-\x0D]+"
    words = re.findall(word_pattern, text)
    lines = [line for line in text.split("\n") if re.search(word_pattern, line)]
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    window_counts = Counter(windows)
    n_repeated = len(
        {
            i + offset
            for i, window in enumerate(windows)
            if window_counts[window] > 1
            for offset in range(5)
        }
    )
    counts = (
        len(words),
        sum(map(len, words)),
        len(re.findall("[#*$%&|<>]", text)),
        len(lines) - len(set(lines)),
    )
    return *counts, n_repeated, len(words) < 10 or 100 * n_repeated > 20 * len(words)


class ReferenceKneserNey:
    """Dictionary-based reference implementation of the textbook Kneser-Ney recursion."""

    def __init__(self, texts: list[str], order: int):
        self.order = order
        counts = {order: Counter(ngram for text in texts for ngram in self.grams(text))}
        for n in range(order - 1, 0, -1):
            counts[n] = Counter()
            for ngram, count in counts[n + 1].items():
                counts[n][ngram[1:]] += count if ngram[1] == 0xFE else 1
        self.discounts = {}
        self.followers = defaultdict(dict)
        for n, ngrams in counts.items():
            t = Counter(ngrams.values())
            estimates = [
                k - (k + 1) * t[1] / (t[1] + 2 * t[2]) * t[k + 1] / t[k]
                for k in (1, 2, 3)
                if t[k] and t[1]
            ]
            is_valid = len(estimates) == 3 and all(
                0 < value < k for k, value in enumerate(estimates, 1)
            )
            self.discounts[n] = [0, *(estimates if is_valid else (0.5, 1, 1.5))]
            for ngram, count in ngrams.items():
                self.followers[ngram[:-1]][ngram[-1]] = count

    def grams(self, text: str) -> list[bytes]:
        data = b"\xfe" * (self.order - 1) + text.encode() + b"\xff"
        return [data[i : i + self.order] for i in range(len(data) - self.order + 1)]

    def probability(self, ngram: bytes) -> float:
        if not ngram:
            return 1 / 255
        lower_order_prob = self.probability(ngram[1:])
        next_counts = self.followers[ngram[:-1]]
        discounts = self.discounts[len(ngram)]
        count = next_counts.get(ngram[-1], 0)
        discount_mass = sum(discounts[min(n, 3)] for n in next_counts.values())
        return (
            (count - discounts[min(count, 3)] + discount_mass * lower_order_prob)
            / sum(next_counts.values())
            if next_counts
            else lower_order_prob
        )


def test_kneser_ney_matches_reference_per_language(spark, small_tables):
    train_texts = {
        1: [row[1] for row in read_sample_rows(small_tables)[:12]],
        -2: [generate_text(40, 1), ""],
    }
    train_df = make_dataframe(
        spark,
        [(n, text) for n, texts in train_texts.items() for text in texts],
        "language long, text string",
    )
    model = HashArrays.of(fit_kneser_ney(train_df, KneserNey(4)).toArrow())
    test_texts = [train_texts[1][0][:300], generate_text(30, 2), "", "unseen ☃"]
    for language in (1, -2, 3):
        reference = ReferenceKneserNey(train_texts.get(language, []), 4)
        assert sum(
            reference.probability(b" th" + bytes([byte]))
            for byte in {*range(256)} - {0xFE}
        ) == pytest.approx(1)
        assert (reference.discounts[4][1] != 0.5) or language != 1
        scores = KneserNey(4).log10_probabilities(
            pa.record_batch({"language": [language] * 4, "text": test_texts}), model
        )
        expected = [
            sum(
                math.log10(reference.probability(ngram))
                for ngram in reference.grams(text)
            )
            for text in test_texts
        ]
        np.testing.assert_allclose(scores, expected, rtol=1e-6)


@pytest.mark.parametrize(
    "text",
    ["a a a a a a", "a b c d e x a b c d e", "l\nl\n l\nl\r\n\n\n \n ", "<é>| #"],
)
def test_word_stats_edge_cases(text):
    assert compute_word_stats(text.encode()) == reference_counts(text)[:-1]


def test_report_matches_reference_counts_and_keeps_clean_documents(
    spark, medium_tables
):
    report = quality_report(spark, medium_tables)
    expected = [
        (doc_id, *reference_counts(text))
        for doc_id, text, *_ in read_sample_rows(medium_tables)
    ]
    assert collect_sorted_rows(
        report, "doc_id", *COUNT_COLUMNS, "base_failed"
    ) == sorted(expected)
    labels, docs, items = (
        read_input(medium_tables, name).to_pandas()
        for name in ("labels", "documents", "benchmark")
    )
    labelled = to_pandas(report).merge(labels).merge(docs)
    assert not labelled[labelled.base_failed | (labelled.quality == 0)].kept.any()
    # A quoted benchmark item in another language, or a long key, can push a good document above its perplexity bound.
    is_mixed = labelled.text.map(
        lambda text: bool(re.search(r"\d", text))
        or any(item in text for item in items.text)
    )
    assert labelled[
        ~labelled.base_failed & (labelled.quality == 1) & ~is_mixed
    ].kept.all()


def test_perplexity_bounds_are_per_language(spark):
    foreign_syllables = (
        "zy",
        "xw",
        "kh",
        "pf",
        "bj",
        "ggh",
        "wuz",
        "cc",
        "hy",
        "fö",
        "jx",
        "vv",
    )
    typical_rows = [(n, generate_text(200, n), "en") for n in range(150)] + [
        (n, generate_text(200, n, foreign_syllables), "xx") for n in range(150, 300)
    ]
    low_entropy_text = " ".join(
        np.random.default_rng(1).choice(["ta", "ri", "on", "el", "mu", "i"], 200)
    )
    test_rows = [
        (300, generate_text(200, 300, foreign_syllables), "en"),
        (301, generate_text(200, 300, foreign_syllables), "xx"),
        (302, low_entropy_text, "en"),
    ]
    rejected = evaluate_quality(make_documents(spark, typical_rows + test_rows)).where(
        "NOT kept"
    )
    assert collect_sorted_rows(rejected, "doc_id", "reason") == [
        (300, "high_perplexity"),
        (302, "low_perplexity"),
    ]


@pytest.mark.parametrize("copied", [0, 200], ids=["good", "junk"])
def test_heavily_duplicated_text_does_not_change_scores_or_bounds(spark, copied):
    # The junk is synthetic, built from syllables that do not occur in the other texts.
    noise = np.random.default_rng(1).choice(list("bcfghjpwxyz"), (4, 40, 2))
    junk = [
        (n, generate_text(200, n, ["".join(pair) for pair in pairs]), "en")
        for n, pairs in enumerate(noise, 200)
    ]
    originals = [(n, generate_text(200, n), "en") for n in range(200)] + junk
    duplicates = [(n, *originals[copied][1:]) for n in range(204, 306)]
    report = evaluate_quality(make_documents(spark, originals + duplicates))
    rejected = [
        (row[0], "high_perplexity")
        for row in junk + (duplicates if originals[copied] in junk else [])
    ]
    assert collect_sorted_rows(report.where("NOT kept"), "doc_id", "reason") == rejected
    columns = "doc_id", "log_perplexity", "band_lower", "band_upper"
    baseline = collect_sorted_rows(
        evaluate_quality(make_documents(spark, originals)), *columns
    )
    np.testing.assert_allclose(
        collect_sorted_rows(report, *columns),
        baseline + [(row[0], *baseline[copied][1:]) for row in duplicates],
    )


def test_edge_case_results_match_with_broadcast_disabled(odd_docs, configure):
    report = evaluate_quality(odd_docs)
    expected = sort_rows((row[0], *reference_counts(row[1])) for row in EDGE_CASE_ROWS)
    assert (
        collect_sorted_rows(report, "doc_id", *COUNT_COLUMNS, "base_failed") == expected
    )
    configure({MAX_BROADCAST_BYTES: "0"})
    assert_frames_equal(evaluate_quality(odd_docs), report)
    filtered_docs = drop_low_quality(odd_docs)
    assert filtered_docs.columns == odd_docs.columns
    assert collect_sorted_rows(filtered_docs, "doc_id") == collect_sorted_rows(
        report.where("kept"), "doc_id"
    )


def test_empty_input(no_docs):
    assert evaluate_quality(no_docs).collect() == []
