"""Byte-level context-tree weighting (Willems, Shtarkov and Tjalkens 1995).

Each byte is encoded as eight binary decisions. Each decision, identified by the preceding bits of its byte, has a tree
of contexts of 0 to ``depth`` preceding bytes. A node's Krichevsky-Trofimov (KT) probability Pe depends only on its
counts, and its weighted probability is Pw = (Pe + the product of its children's Pw) / 2, or Pe at maximum depth. Input
order does not matter, so the trees can be built from distributed counts with one aggregation per depth.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, exp, explode, greatest, lit, log, log1p, xxhash64

from loadcast.llm.batches import as_bytes, split_batches
from loadcast.llm.hash_arrays import HashArrays, hash_longs
from loadcast.llm.ngrams import (
    validate_order,
    count_ngrams,
    suffix_mask,
    sum_over_ngrams,
)
from loadcast.sinks.scratch import materialize


@dataclass(frozen=True)
class ContextTree:
    """Predicts each byte from up to ``depth`` preceding bytes, lowercasing ASCII letters if ``folds_case`` is set.

    Each node is packed into a long: the context, then a low byte holding a 1 bit followed by the bits already encoded.
    """

    depth: int = 4
    folds_case: bool = True

    def __post_init__(self):
        validate_order(self.depth + 1)

    def code_lengths(self, chunk: pa.RecordBatch, model: HashArrays) -> np.ndarray:
        """Return each text's code length in bits under the fitted model, including the end-of-text marker."""

        def compute_code_lengths(ngrams: np.ndarray) -> np.ndarray:
            bits = np.zeros(len(ngrams))
            for bit in range(8):
                nodes, node_indices = np.unique(
                    _leaf_nodes(ngrams, bit), return_inverse=True
                )
                bits -= np.log2(
                    self._mixture(nodes, model)[ngrams >> bit & 1, node_indices]
                )
            return bits

        def score_ngrams(ngrams: np.ndarray) -> np.ndarray:
            return model.derive(
                ngrams, lambda is_new: compute_code_lengths(ngrams[is_new])
            )

        return sum_over_ngrams(self.texts(chunk), self.depth + 1, score_ngrams)

    def keys_needed(self, chunk: pa.RecordBatch) -> Iterator[np.ndarray]:
        """Yield the model lookup keys required to score this chunk."""
        for ngrams, _ in count_ngrams(self.texts(chunk), self.depth + 1):
            for bit in range(8):
                nodes = _leaf_nodes(ngrams, bit)
                yield from (
                    hash_longs(depth, nodes & suffix_mask(depth + 1))
                    for depth in range(self.depth + 1)
                )

    def _mixture(self, nodes: np.ndarray, model: HashArrays) -> np.ndarray:
        """Return P(0) and P(1) for the next bit at each leaf node. Unseen contexts contribute a uniform distribution."""
        probs = np.full((2, len(nodes)), 0.5)
        ancestor = np.arange(len(nodes))
        for depth in range(self.depth, -1, -1):
            nodes, parent = np.unique(
                nodes & suffix_mask(depth + 1), return_inverse=True
            )
            ancestor = parent[ancestor]
            log_odds, weight = model.find(
                hash_longs(depth, nodes), log_odds=0.0, trust=0.0
            )
            weighted_probs = weight / (1 + np.exp([log_odds, -log_odds]))
            probs = weighted_probs[:, ancestor] + (1 - weight)[ancestor] * probs
        return probs

    def texts(self, chunk: pa.RecordBatch) -> list[bytes]:
        texts = as_bytes(chunk["text"])
        return [text.lower() for text in texts] if self.folds_case else texts


def fit_context_tree(df: DataFrame, tree: ContextTree) -> DataFrame:
    """Fit the model on the ``text`` column and return it as a materialized table with one row per node.

    ``log_odds`` is the node's KT estimate of the log-odds that the next bit is 1. ``trust`` is Pe / 2Pw, the mixture
    weight of that estimate against all deeper contexts.
    """

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in split_batches(batches, 16 * 2**20):
            for ngrams, counts in count_ngrams(tree.texts(chunk), tree.depth + 1):
                yield pa.record_batch({"gram": ngrams, "n": counts})

    counts_df = (
        df.select("text")
        .mapInArrow(count_partition, "gram long, n long")
        .groupBy("gram")
        .agg(F.sum("n").alias("n"))
    )
    level_df = counts_df.withColumn("bit", explode(lit(list(range(8))))).selectExpr(
        "gram & -256 | shiftright(gram & 255 | 256, bit + 1) AS node",
        "n * (1 - bit_get(gram, bit)) AS zeros",
        "n * bit_get(gram, bit) AS ones",
        "0D AS log_weighted",
    )
    model_dfs = []
    for depth in range(tree.depth, -1, -1):
        level_df = materialize(
            _aggregate_to_parents(level_df, depth, is_leaf=depth == tree.depth)
        )
        model_dfs.append(
            level_df.select(
                xxhash64(lit(depth).cast("long"), "node").alias("key"),
                log((col("ones") + 0.5) / (col("zeros") + 0.5))
                .cast("float")
                .alias("log_odds"),
                col("trust").cast("float"),
            )
        )
    return reduce(DataFrame.union, model_dfs)


def _leaf_nodes(ngrams: np.ndarray, bit: int) -> np.ndarray:
    """Return the leaf nodes that predict the given bit of each n-gram's last byte. Bit 7 is encoded first."""
    return ngrams & -256 | (ngrams & 255 | 256) >> (bit + 1)


def _aggregate_to_parents(
    children_df: DataFrame, depth: int, is_leaf: bool
) -> DataFrame:
    parents_df = children_df.groupBy(
        col("node").bitwiseAND(suffix_mask(depth + 1)).alias("node")
    ).agg(
        F.sum("zeros").alias("zeros"),
        F.sum("ones").alias("ones"),
        F.sum("log_weighted").alias("log_split"),
    )
    zeros = col("zeros")
    ones = col("ones")
    log_kt = col("log_own")
    log_split = col("log_split")
    log_kt_expr = (
        _log_gamma(zeros + 0.5)
        + _log_gamma(ones + 0.5)
        - _log_gamma(zeros + ones + 1.0)
        - math.log(math.pi)
    )
    log_sum = greatest(log_kt, log_split) + log1p(exp(-F.abs(log_kt - log_split)))
    log_weighted, weight = (
        (log_kt, lit(1.0))
        if is_leaf
        else (log_sum - math.log(2), exp(log_kt - log_sum))
    )
    return parents_df.withColumn("log_own", log_kt_expr).select(
        "node",
        "zeros",
        "ones",
        log_weighted.alias("log_weighted"),
        weight.alias("trust"),
    )


def _log_gamma(x: Column) -> Column:
    """Approximate log-gamma using Stirling's series evaluated at x + 5, accurate to eight digits for x >= 0.5."""
    z = x + 5
    series = (1 / 12 - (1 / 360 - 1 / (1260 * z * z)) / (z * z)) / z
    rising_factorial = x * (x + 1) * (x + 2) * (x + 3) * (x + 4)
    return (
        (z - 0.5) * log(z)
        - z
        + math.log(2 * math.pi) / 2
        + series
        - log(rising_factorial)
    )
