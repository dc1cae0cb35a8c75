"""Byte-level interpolated modified Kneser-Ney models (Chen and Goodman 1998), one per language.

Bytes need no vocabulary or word boundaries, and the number of distinct n-grams grows far more slowly than the corpus.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    get,
    least,
    lit,
    shiftleft,
    shiftright,
    try_divide,
    when,
    xxhash64,
)

from loadcast.llm.batches import as_bytes, split_batches, coalesce_batches, run_starts
from loadcast.llm.corpus import broadcast_if_small
from loadcast.llm.hash_arrays import HashArrays, hash_longs
from loadcast.llm.ngrams import (
    START,
    validate_order,
    count_ngrams,
    suffix_mask,
    sum_over_ngrams,
)
from loadcast.sinks.scratch import materialize

# Every byte except START can be predicted.
ALPHABET_SIZE = 255

# Discounts for counts of 1, 2 and 3+, used when an order has too few rare n-grams to estimate them.
FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)

# A key's top byte encodes its order, and whether it is a context rather than a full n-gram.
_TAG_SHIFT, _CONTEXT = 56, 8


@dataclass(frozen=True)
class KneserNey:
    """Byte n-gram models of the given ``order``, for rows with a ``text`` and a non-null long ``language`` id.

    A model stores a ``weight`` per n-gram (its discounted probability) and per context (the backoff weight for the
    next lower order): P(byte | context) = weight(n-gram) + weight(context) * P(byte | shorter context).
    """

    order: int = 5

    def __post_init__(self):
        validate_order(self.order)

    def log10_probabilities(
        self, chunk: pa.RecordBatch, model: HashArrays
    ) -> np.ndarray:
        """Return each text's log10 probability, including end-of-text. Unseen languages get a uniform distribution."""

        def interpolate(language: int, ngrams: np.ndarray) -> np.ndarray:
            probability = np.full(len(ngrams), 1 / ALPHABET_SIZE)
            for ngram_keys, context_keys in self._keys(language, ngrams):
                (discounted,), (backoff,) = model.find(
                    ngram_keys, weight=0.0
                ), model.find(context_keys, weight=1.0)
                probability = discounted + backoff * probability
            return np.log10(probability)

        def score_ngrams(language: int, ngrams: np.ndarray) -> np.ndarray:
            return model.derive(
                hash_longs(language, ngrams),
                lambda is_miss: interpolate(language, ngrams[is_miss]),
            )

        totals = np.zeros(len(chunk))
        for language, row_indices, texts in _group_by_language(chunk):
            totals[row_indices] = sum_over_ngrams(
                texts, self.order, partial(score_ngrams, language)
            )
        return totals

    def keys_needed(self, chunk: pa.RecordBatch) -> Iterator[np.ndarray]:
        """Yield the model keys required to score this chunk."""
        for language, _, texts in _group_by_language(chunk):
            for ngrams, _ in count_ngrams(texts, self.order):
                yield from (
                    keys for pair in self._keys(language, ngrams) for keys in pair
                )

    def _keys(
        self, language: int, ngrams: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for order in range(1, self.order + 1):
            suffixes = ngrams & suffix_mask(order)
            yield (
                hash_longs(language, order << _TAG_SHIFT | suffixes),
                hash_longs(language, (order + _CONTEXT) << _TAG_SHIFT | suffixes >> 8),
            )


def fit_kneser_ney(df: DataFrame, estimator: KneserNey) -> DataFrame:
    """Fit the model on all rows, and return it as a materialized DataFrame of ``key`` and ``weight``."""
    ngrams = materialize(_adjusted_counts(df, estimator.order))
    discounts = materialize(
        ngrams.groupBy("language", "order").agg(
            _estimate_discounts().alias("discounts")
        )
    )
    # A context is followed by at most ALPHABET_SIZE distinct bytes, so these window partitions are small.
    context = shiftright("gram", 8)
    context_window = Window.partitionBy("language", "order", context)
    discount = get("discounts", least("count", lit(3)).cast("int") - 1)
    total = F.sum("count").over(context_window)
    is_first = col("gram") == F.min("gram").over(context_window)
    weights = ngrams.join(broadcast_if_small(discounts), ["language", "order"]).select(
        _ngram_key(col("order"), col("gram")).alias("gram_key"),
        ((col("count") - discount) / total).alias("kept"),
        when(is_first, _ngram_key(col("order") + _CONTEXT, context)).alias(
            "context_key"
        ),
        (F.sum(discount).over(context_window) / total).alias("set_aside"),
    )
    entries = weights.selectExpr(
        "stack(2, gram_key, kept, context_key, set_aside) AS (key, weight)"
    )
    model = entries.filter(col("key").isNotNull()).select(
        "key", col("weight").cast("float")
    )
    return materialize(model.sortWithinPartitions("key"))


def _adjusted_counts(df: DataFrame, max_order: int) -> DataFrame:
    """Compute raw counts for highest-order and start-of-text n-grams, and continuation counts for all others."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in split_batches(coalesce_batches(batches, 4 * 2**20), 16 * 2**20):
            for language, _, texts in _group_by_language(chunk):
                for ngrams, counts in count_ngrams(texts, max_order):
                    yield pa.record_batch(
                        {
                            "language": np.full(len(ngrams), language),
                            "gram": ngrams,
                            "n": counts,
                        }
                    )

    partial_counts = df.select("language", "text").mapInArrow(
        count_partition, "language long, gram long, n long"
    )
    by_order = {
        max_order: materialize(
            partial_counts.groupBy("language", "gram").agg(F.sum("n").alias("count"))
        )
    }
    for order in range(max_order - 1, 0, -1):
        suffix = col("gram").bitwiseAND(suffix_mask(order))
        increment = when(
            shiftright(suffix, 8 * (order - 1)) == START, col("count")
        ).otherwise(1)
        by_order[order] = (
            by_order[order + 1]
            .groupBy("language", suffix.alias("gram"))
            .agg(F.sum(increment).alias("count"))
        )
    return reduce(
        DataFrame.union,
        (
            counts_df.withColumn("order", lit(order))
            for order, counts_df in by_order.items()
        ),
    )


def _estimate_discounts() -> Column:
    """Build the aggregate that estimates the three discounts from the number of n-grams with each count from 1 to 4."""
    count_of_counts = {k: count_if(col("count") == k) for k in (1, 2, 3, 4)}
    scale = try_divide(count_of_counts[1], count_of_counts[1] + 2 * count_of_counts[2])
    estimates = {
        k: k - (k + 1) * scale * try_divide(count_of_counts[k + 1], count_of_counts[k])
        for k in (1, 2, 3)
    }
    is_valid = reduce(
        lambda a, b: a & b,
        ((discount > 0) & (discount < k) for k, discount in estimates.items()),
    )
    return when(is_valid, array(*estimates.values())).otherwise(
        lit(list(FALLBACK_DISCOUNTS))
    )


def _ngram_key(tag: Column, ngram: Column) -> Column:
    return xxhash64(
        "language", shiftleft(tag.cast("long"), _TAG_SHIFT).bitwiseOR(ngram)
    )


def _group_by_language(
    chunk: pa.RecordBatch,
) -> Iterator[tuple[int, np.ndarray, list[bytes]]]:
    languages = chunk["language"].to_numpy()
    sort_order = np.argsort(languages, kind="stable")
    for row_indices in np.split(sort_order, run_starts(languages[sort_order])[1:]):
        yield languages[row_indices[0]], row_indices, as_bytes(
            chunk["text"].take(row_indices)
        )
