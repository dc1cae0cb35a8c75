"""Corpus table schemas, and helpers for joining results back to documents without shuffling their text."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    struct,
    xxhash64,
)

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "benchmark": "item_id bigint, text string",
    "labels": "doc_id bigint, quality int, toxic int",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}

# Session config for the maximum size of a broadcast table or model. Larger ones fall back to a regular join.
MAX_BROADCAST_BYTES = "spark.loadcast.maxBroadcastBytes"
DEFAULT_MAX_BROADCAST_BYTES = 96 * 2**20

# Spark config for the maximum size of an Arrow batch sent to Python. A batch includes the row that reaches the
# limit, and its buffers grow by doubling, so the limit for text batches is slightly below a power of two.
MAX_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"
TEXT_BATCH_BYTES = 1_000_000

# Estimated size of a narrow row (a few numbers or digests) in a broadcast hash table.
_JOIN_ROW_BYTES = 128


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def sanitize_text(text: Column | str = "text") -> Column:
    """Return the text as non-null, valid UTF-8, the form that every operator expects."""
    return make_valid_utf8(coalesce(text, lit(""))).alias("text")


def row_key(docs: DataFrame, *extra_cols: str) -> Column:
    """Build a compact, non-null join key from ``doc_id`` and a hash of the text and any ``extra_cols``."""
    content_hash = xxhash64(*(docs[name] for name in ("text", *extra_cols)))
    return struct(
        docs["doc_id"].cast("long").alias("doc_id"), content_hash.alias("content")
    )


def limit_arrow_batch_size(docs: DataFrame) -> DataFrame:
    """Limit the Arrow batch size in bytes for the DataFrame's session, unless a limit is already set.

    Spark's default allows 64 MB of text per batch. Each task holds several off-heap copies of a batch, in the JVM and
    in its Python worker. Spark reads the limit at execution time, so it is left set on return.
    """
    if docs.sparkSession.conf.get(MAX_BATCH_BYTES, None) is None:
        docs.sparkSession.conf.set(MAX_BATCH_BYTES, TEXT_BATCH_BYTES)
    return docs


@contextmanager
def batch_limit_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, unset any limit that ``limit_arrow_batch_size`` set within this context."""
    was_set = spark.conf.get(MAX_BATCH_BYTES, None) is not None
    try:
        yield
    finally:
        if not was_set:
            spark.conf.unset(MAX_BATCH_BYTES)


def get_broadcast_budget(spark: SparkSession) -> int:
    return int(spark.conf.get(MAX_BROADCAST_BYTES, str(DEFAULT_MAX_BROADCAST_BYTES)))


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Count a materialized DataFrame of narrow rows, and add a broadcast hint if it fits the broadcast budget."""
    fits_budget = df.count() * _JOIN_ROW_BYTES <= get_broadcast_budget(df.sparkSession)
    return broadcast(df) if fits_budget else df


def take_top_levels(df: DataFrame, level_col: str, max_rows: int) -> DataFrame:
    """Return up to ``max_rows`` rows, taking whole groups in descending order of the low-cardinality ``level_col``."""
    levels = []
    for level, row_count in sorted(
        df.groupBy(level_col).count().collect(), reverse=True
    ):
        max_rows -= row_count
        if max_rows >= 0:
            levels.append(level)
    return df.filter(col(level_col).isin(levels))


def semi_join(df: DataFrame, key: Column, keys_df: DataFrame) -> DataFrame:
    """Return the rows whose ``key`` is in ``keys_df``, a materialized single-column DataFrame."""
    return df.join(broadcast_if_small(keys_df), key == keys_df[0], "left_semi")


def anti_join(df: DataFrame, key: Column, keys_df: DataFrame) -> DataFrame:
    """Return the rows whose ``key`` is not in ``keys_df``, a materialized single-column DataFrame."""
    return df.join(broadcast_if_small(keys_df), key == keys_df[0], "left_anti")
