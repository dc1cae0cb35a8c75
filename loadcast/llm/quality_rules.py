"""Quality filters for documents that are too short, repetitive, or perplexity outliers for their language."""

import string
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expm1, greatest, lit, log1p, sqrt, when, xxhash64

from loadcast.llm.batches import as_bytes, replace_columns
from loadcast.llm.corpus import (
    broadcast_if_small,
    row_key,
    semi_join,
    anti_join,
    sanitize_text,
)
from loadcast.llm.hash_arrays import HashArrays, map_with_model
from loadcast.llm.kneser_ney import KneserNey, fit_kneser_ney
from loadcast.sinks.scratch import materialize

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

# Characters typical of markup and spam, counted as symbols.
SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 5

_PUNCTUATION = string.punctuation.encode()

# Relative bin width of the histogram used to estimate log10 perplexity quartiles.
_BIN_WIDTH = 0.0005


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for length (``min_words``), repeated words (``max_repeat_percent``) and perplexity.

    A language's accepted band extends ``fence`` interquartile ranges (IQRs) of log10 perplexity beyond its quartiles.
    Unlike fixed percentiles, this rejects almost nothing from a clean corpus. The IQR is floored at ``min_spread`` so
    that many near-duplicates can't collapse the band around themselves. A mean over few words is noisy, so for a text
    of n words the margin is scaled by sqrt(1 + ``noisy_words`` / (n + 1)).
    """

    min_words: int = 10
    max_repeat_percent: int = 20
    order: int = 5
    fence: float = 4.0
    min_spread: float = 0.15
    noisy_words: int = 80


def evaluate_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return each document's word statistics, perplexity, accepted perplexity band and ``kept`` flag.

    Texts are split into two folds per ``lang`` by hash, with a Kneser-Ney model trained on each. A document is scored
    by the other fold's model to prevent leakage from itself or its duplicates. ``log_perplexity`` is the log10 per-word
    perplexity, counting the end marker as a word and excluding punctuation-only tokens. Values above the band indicate
    noise or another language; values below it indicate boilerplate. ``reason`` names the first rule a document fails.

    A null language forms its own group. An empty or null text has no words and fails. The band's bounds are inclusive.
    Texts are deduplicated per language for training and for the quartiles, so duplicates can't shift the band. Every
    row is evaluated, and duplicates get the same result.
    """
    return _apply_rules(docs, rules).drop("key")


def drop_low_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows that pass ``evaluate_quality``, with all their original columns."""
    rejected_keys_df = materialize(
        _apply_rules(docs, rules).filter(~col("kept")).select("key").distinct()
    )
    return anti_join(docs, row_key(docs, "lang"), rejected_keys_df)


def compute_word_stats(text: bytes) -> tuple[int, ...]:
    """Return the ``COUNT_COLUMNS`` values for one text, splitting words on ASCII whitespace."""
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    n_symbols = len(text) - len(text.translate(None, SYMBOLS))
    return (
        len(words),
        len(b"".join(words).decode()),
        n_symbols,
        len(lines) - len(set(lines)),
        _count_repeated_words(words),
    )


def _count_repeated_words(words: list[bytes]) -> int:
    """Count the words covered by a repeated n-gram of ``REPEAT_WINDOW`` words."""
    ngrams = list(zip(*(words[shift:] for shift in range(REPEAT_WINDOW))))
    if len(set(ngrams)) == len(ngrams):
        return 0
    ngram_counts = Counter(ngrams)
    starts = [start for start, ngram in enumerate(ngrams) if ngram_counts[ngram] > 1]
    return REPEAT_WINDOW + int(np.minimum(np.diff(starts), REPEAT_WINDOW).sum())


def _apply_rules(docs: DataFrame, rules: QualityRules) -> DataFrame:
    is_short = col("n_words") < rules.min_words
    is_repetitive = 100 * col("n_repeat_words") > rules.max_repeat_percent * col(
        "n_words"
    )
    metrics_df = materialize(
        _compute_text_metrics(docs, KneserNey(rules.order)).withColumn(
            "base_failed", is_short | is_repetitive
        )
    )
    quartiles_df = materialize(
        _perplexity_quartiles(metrics_df.filter(~col("base_failed")))
    )
    iqr = greatest(col("third") - col("first"), lit(rules.min_spread))
    margin = rules.fence * iqr * sqrt(1 + rules.noisy_words / (col("n_words") + 1))
    lower = col("first") - margin
    upper = col("third") + margin
    reason = (
        when(is_short, "too_short")
        .when(is_repetitive, "repetitive")
        .when(col("log_perplexity") < lower, "low_perplexity")
        .when(col("log_perplexity") > upper, "high_perplexity")
    )
    return metrics_df.join(broadcast_if_small(quartiles_df), "band", "left").select(
        "key",
        "key.doc_id",
        *COUNT_COLUMNS,
        "base_failed",
        reason.isNull().alias("kept"),
        reason.alias("reason"),
        "log_perplexity",
        lower.alias("band_lower"),
        upper.alias("band_upper"),
    )


def _compute_text_metrics(docs: DataFrame, estimator: KneserNey) -> DataFrame:
    def compute_metrics(batch: pa.RecordBatch, model: HashArrays) -> pa.RecordBatch:
        texts = as_bytes(batch["text"])
        counts = np.array([compute_word_stats(text) for text in texts], np.int64).T
        n_tokens = [
            len(text.translate(None, _PUNCTUATION).split()) + 1 for text in texts
        ]
        log_perplexity = -estimator.log10_probabilities(batch, model) / n_tokens
        return replace_columns(
            batch,
            "text",
            dict(zip(COUNT_COLUMNS, counts)) | {"log_perplexity": log_perplexity},
        )

    def assign_folds(swap: bool) -> DataFrame:
        fold = (xxhash64(sanitize_text()) < 0) != swap
        keys = row_key(docs, "lang").alias("key"), xxhash64("lang").alias("band")
        return docs.select(
            *keys, xxhash64("lang", fold).alias("language"), sanitize_text()
        )

    count_fields = ", ".join(f"{name} long" for name in COUNT_COLUMNS)
    schema = f"key struct<doc_id long, content long>, band long, language long, {count_fields}, log_perplexity double"
    models = fit_kneser_ney(_deduplicate_texts(assign_folds(swap=False)), estimator)
    return map_with_model(
        assign_folds(swap=True), models, estimator.keys_needed, compute_metrics, schema
    )


def _deduplicate_texts(df: DataFrame) -> DataFrame:
    """Deduplicate ``text`` within each ``language``. Only texts with a duplicate hash are shuffled for comparison."""
    texts_df = df.select("language", "text")
    digest = xxhash64("language", "text")
    duplicates_df = materialize(
        texts_df.groupBy(digest.alias("digest"))
        .count()
        .filter(col("count") > 1)
        .select("digest")
    )
    return anti_join(texts_df, digest, duplicates_df).union(
        semi_join(texts_df, digest, duplicates_df).distinct()
    )


def _perplexity_quartiles(metrics_df: DataFrame) -> DataFrame:
    """Estimate each language's ``first`` and ``third`` log10 perplexity quartiles from a histogram of distinct texts."""
    texts_df = metrics_df.groupBy("band", "key.content").agg(
        F.min("log_perplexity").alias("log_perplexity")
    )
    nearest_bin = F.round(log1p("log_perplexity") / _BIN_WIDTH) * _BIN_WIDTH
    histogram_df = texts_df.groupBy("band", expm1(nearest_bin).alias("bin")).count()
    window = Window.partitionBy("band")
    cdf_df = histogram_df.withColumn(
        "share",
        F.sum("count").over(window.orderBy("bin")) / F.sum("count").over(window),
    )

    def quantile(probability: float) -> Column:
        return F.min(when(col("share") >= probability, col("bin")))

    return cdf_df.groupBy("band").agg(
        quantile(0.25).alias("first"), quantile(0.75).alias("third")
    )
