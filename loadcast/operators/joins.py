"""Many-to-one joins that handle skewed join keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    pmod,
    shiftrightunsigned,
    xxhash64,
    zeroifnull,
)

# Spark config key for the maximum broadcast size of a lookup table of per-series models or statistics.
MAX_LOOKUP_BYTES = "spark.loadcast.maxLookupBytes"
DEFAULT_MAX_LOOKUP_BYTES = 128 * 2**20

# Estimated bytes in a broadcast hash table for a narrow numeric row, and for each array with one value per feature.
_ROW_BYTES, _ARRAY_BYTES = 96, 200

_KEY_HASH = "_key_hash"

# Maximum Bloom filter size in 64-bit words. The false positive rate reaches 10% at 3.5 million keys.
_FILTER_WORDS = 2**19


def join_dimension(
    fact_df: DataFrame, dim_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a fact table to a dimension table that has at most one row per join key.

    The dimensions here (series, weather, models, per-series statistics) grow with the data, so no broadcast is forced:
    Spark broadcasts automatically below its size threshold. Above it, adaptive query execution (AQE) splits skewed
    partitions across tasks, unless an aggregate before or after the join shares the join's partitioning. Adding a hash
    of the keys as an extra join key gives the join a distinct partitioning, so the skew optimization can always apply.
    """
    key_hash = xxhash64(*keys)
    joined_df = fact_df.withColumn(_KEY_HASH, key_hash).join(
        dim_df.withColumn(_KEY_HASH, key_hash), [*keys, _KEY_HASH], how
    )
    return joined_df.drop(_KEY_HASH)


def with_join_hint(dim_df: DataFrame) -> DataFrame:
    """Count a materialized table of models or statistics and add a join strategy hint for ``join_dimension``.

    The feature table is hundreds of times larger, so this table is broadcast if it fits within ``MAX_LOOKUP_BYTES``.
    Otherwise the feature rows must be shuffled, but a shuffle hash join still avoids sorting them.
    """
    n_arrays = sum(dtype.startswith("array") for _, dtype in dim_df.dtypes)
    max_bytes = int(
        dim_df.sparkSession.conf.get(MAX_LOOKUP_BYTES, str(DEFAULT_MAX_LOOKUP_BYTES))
    )
    can_broadcast = dim_df.count() * (_ROW_BYTES + n_arrays * _ARRAY_BYTES) <= max_bytes
    return dim_df.hint("broadcast" if can_broadcast else "shuffle_hash")


def split_by_match(
    df: DataFrame, other_df: DataFrame, keys: Sequence[Column | str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows whose ``keys`` may exist in ``other_df`` and rows whose keys definitely do not.

    Only the first set needs to be joined. The split broadcasts a Bloom filter of bounded size, so ``df`` is not
    shuffled. The keys must have the same types on both sides.
    """
    key_hash = xxhash64(*keys)
    word_index = pmod(key_hash, _FILTER_WORDS)
    bit_mask = call_function(
        "shiftleft", lit(1).cast("long"), shiftrightunsigned(key_hash, 58).cast("int")
    )
    bloom_filter = other_df.groupBy(word_index.alias("_word")).agg(
        bit_or(bit_mask).alias("_bits")
    )
    joined_df = df.join(broadcast(bloom_filter), word_index == col("_word"), "left")
    may_match = zeroifnull("_bits").bitwiseAND(bit_mask) != 0
    return joined_df.filter(may_match).drop(*bloom_filter.columns), joined_df.filter(
        ~may_match
    ).drop(*bloom_filter.columns)
