"""Document scoring with a byte-level context-tree model and a word-level unigram baseline."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    explode,
    floor,
    lit,
    log10,
    log2,
    monotonically_increasing_id,
    octet_length,
    size,
    zeroifnull,
)

from loadcast.llm.batches import split_batches, lengths_to_offsets, replace_columns
from loadcast.llm.context_tree import ContextTree, fit_context_tree
from loadcast.llm.corpus import get_broadcast_budget, take_top_levels, sanitize_text
from loadcast.llm.hash_arrays import HashArrays, map_with_model
from loadcast.sinks.scratch import materialize

# Additive smoothing constant for the baseline's token counts.
SMOOTHING = 0.1

# Maximum byte length of a common word that is broadcast for local lookup, and the broadcast budget charged per word.
# The charge leaves most of the budget for the context tree.
_COMMON_WORD_BYTES, _COMMON_WORD_CHARGE = 32, 384

_METRICS_SCHEMA = "doc_id long, held_out boolean, n_bytes long, bits double, n_words long, common_sum double, rare array<string>"


def every_tenth() -> Column:
    """Select about 10% of documents by the CRC-32 of the id string, so any tool can reproduce the split."""
    return crc32(col("doc_id").cast("string").cast("binary")) % 10 == 0


def score_documents(
    docs: DataFrame, held_out: Column, tree: ContextTree = ContextTree()
) -> DataFrame:
    """Train on the documents that aren't ``held_out``, then score every document.

    ``score`` is the context tree's log10 probability of the text and its end marker, and ``bits_per_byte`` expresses
    it as a code length. ``base_score`` is the log10 probability under the baseline, whose tokens are ASCII-lowercased
    words plus one end token per text. ``n_tokens`` counts a document's tokens, ``n_known`` those seen in training, and
    ``train_tokens`` all tokens in the training set.

    An empty or null text is scored on its end marker only. A null ``held_out`` is treated as true. Training rows are
    not deduplicated. With no training rows, each byte costs eight bits and the baseline score is zero.
    """
    is_held_out = coalesce(held_out, lit(True)).alias("held_out")
    input_df = docs.select(col("doc_id").cast("long"), is_held_out, sanitize_text())
    train_df = input_df.filter(~col("held_out"))
    vocab_df = materialize(_count_words(train_df))
    common_words_bc = docs.sparkSession.sparkContext.broadcast(
        _collect_common_words(vocab_df)
    )

    def compute_metrics(batch: pa.RecordBatch, model: HashArrays) -> pa.RecordBatch:
        metrics = {
            "n_bytes": pc.binary_length(batch["text"]).cast(pa.int64()),
            "bits": tree.code_lengths(batch, model),
        }
        return replace_columns(
            batch,
            "text",
            metrics | _score_common_words(batch["text"], common_words_bc.value),
        )

    metrics_df = map_with_model(
        input_df,
        fit_context_tree(train_df, tree),
        tree.keys_needed,
        compute_metrics,
        _METRICS_SCHEMA,
    )
    metrics_df = materialize(
        metrics_df.withColumn("row", monotonically_increasing_id())
    )
    # Only rare words are joined, which avoids skew from hot join keys.
    matched_df = metrics_df.select("row", explode("rare").alias("word")).join(
        vocab_df, "word"
    )
    rare_df = matched_df.groupBy("row").agg(
        F.count("*").alias("n_rare"),
        F.sum(_log_gain_over_unseen(col("n"))).alias("rare_sum"),
    )

    n_end_tokens = train_df.count()
    n_words, vocab_size = vocab_df.agg(
        coalesce(F.sum("n"), lit(0)), F.count("*")
    ).first()
    train_tokens = n_words + n_end_tokens
    end_token_seen = int(n_end_tokens > 0)
    unseen_log_prob = float(
        np.log10(
            SMOOTHING / (train_tokens + SMOOTHING * (vocab_size + end_token_seen + 1))
        )
    )
    n_tokens = col("n_words") + 1
    log_gain = (
        col("common_sum")
        + zeroifnull("rare_sum")
        + _log_gain_over_unseen(lit(n_end_tokens))
    )
    return metrics_df.join(rare_df, "row", "left").select(
        "doc_id",
        "held_out",
        n_tokens.alias("n_tokens"),
        (col("n_words") - size("rare") + zeroifnull("n_rare") + end_token_seen).alias(
            "n_known"
        ),
        lit(train_tokens).cast("long").alias("train_tokens"),
        (n_tokens * unseen_log_prob + log_gain).alias("base_score"),
        (-col("bits") * float(np.log10(2))).alias("score"),
        (col("bits") / (col("n_bytes") + 1)).alias("bits_per_byte"),
    )


def _log_gain_over_unseen(count: Column) -> Column:
    """Return the log10 probability ratio of a token with this count to an unseen token."""
    return log10(1 + count / SMOOTHING)


def _words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts on whitespace and return the ASCII-lowercased words in order, with their row indices."""
    word_lists = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    words = word_lists.flatten()
    is_word = pc.not_equal(words, "")
    return (
        words.filter(is_word),
        pc.list_parent_indices(word_lists).filter(is_word).to_numpy(),
    )


def _count_words(df: DataFrame) -> DataFrame:
    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, 8 * 2**20):
            word_counts = pc.value_counts(_words(batch["text"])[0])
            yield pa.record_batch(
                {"word": word_counts.field("values"), "n": word_counts.field("counts")}
            )

    return (
        df.select("text")
        .mapInArrow(count_partition, "word string, n long")
        .groupBy("word")
        .agg(F.sum("n").alias("n"))
    )


def _collect_common_words(vocab_df: DataFrame) -> pa.Table:
    """Collect the most frequent short words that fit the broadcast budget, using a histogram of word counts."""
    max_words = get_broadcast_budget(vocab_df.sparkSession) // _COMMON_WORD_CHARGE
    short_df = vocab_df.filter(octet_length("word") <= _COMMON_WORD_BYTES).withColumn(
        "band", floor(4 * log2("n"))
    )
    return (
        take_top_levels(short_df, "band", max_words)
        .select("word", "n")
        .toArrow()
        .combine_chunks()
    )


def _score_common_words(
    texts: pa.Array, common_words: pa.Table
) -> dict[str, np.ndarray | pa.Array]:
    words, row_indices = _words(texts)
    vocab_indices = pc.index_in(words, common_words["word"].cast(words.type))
    counts = common_words["n"].take(vocab_indices).fill_null(0).to_numpy()
    is_rare = counts == 0
    offsets = lengths_to_offsets(
        np.bincount(row_indices[is_rare], minlength=len(texts))
    ).astype(np.int32)
    return {
        "n_words": np.bincount(row_indices, minlength=len(texts)),
        "common_sum": np.bincount(
            row_indices, np.log10(1 + counts / SMOOTHING), len(texts)
        ).astype(float),
        "rare": pa.ListArray.from_arrays(offsets, words.filter(is_rare)),
    }
