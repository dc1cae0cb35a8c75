"""Near-duplicate detection using the Hamming distance between SimHash fingerprints (Charikar 2002)."""

from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, col, min_by, struct
from xxhash import xxh64_intdigest

from loadcast.llm.batches import as_bytes, slice_by_text_size
from loadcast.llm.components import connected_components
from loadcast.llm.corpus import row_key, semi_join, anti_join, sanitize_text
from loadcast.llm.pigeonhole import BITS, link_near_fingerprints
from loadcast.operators.joins import join_dimension
from loadcast.sinks.scratch import materialize

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
HASH_SEED = 42


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each ``doc_id`` with its ``fingerprint`` and its group's minimum id as ``component_id``.

    Groups are the connected components formed by linking fingerprints that differ in at most ``max_distance`` bits. The
    search runs on distinct fingerprints, so exact duplicates add no search cost. Texts without words have fingerprint
    zero and are linked like any other. Null ids are ignored when choosing ``component_id``, so it is null only if every
    id in the group is null.
    """
    members = _assign_groups(docs, shingle_words, max_distance)
    component_ids = members.groupBy("root").agg(
        F.min("key.doc_id").alias("component_id")
    )
    return join_dimension(members, component_ids, ["root"]).select(
        "key.doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep one row per group from ``find_near_duplicate_groups``, preserving all columns.

    The row with the lowest id is kept, with nulls last. Ties are broken by a hash of the text, and among rows with the
    same id and text an arbitrary one is kept.
    """
    key_counts = (
        _assign_groups(docs, shingle_words, max_distance).groupBy("root", "key").count()
    )
    sort_key = struct(col("key.doc_id").isNull(), "key")
    canonical = key_counts.groupBy("root").agg(min_by("key", sort_key).alias("winner"))
    flagged = join_dimension(key_counts, canonical, ["root"]).select(
        "key", "count", (col("key") == col("winner")).alias("wins")
    )
    duplicates = materialize(flagged.filter(~col("wins") | (col("count") > 1)))

    unique_docs = anti_join(docs, row_key(docs), duplicates.select("key"))
    repeated_canonical_keys = duplicates.filter("wins").select("key")
    if repeated_canonical_keys.isEmpty():
        return unique_docs
    return unique_docs.union(
        semi_join(docs, row_key(docs), repeated_canonical_keys).dropDuplicates(
            ["doc_id", "text"]
        )
    )


def compute_fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Return the SimHash as a signed long, setting each bit that is set in over half of the word shingle hashes.

    ASCII letters are lowercased, and repeated shingles count once per occurrence. A text with fewer than
    ``shingle_words`` words is treated as a single shingle.
    """
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(*(words[shift:] for shift in range(min(shingle_words, len(words))))),
    )
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8")
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, BITS)
        .sum(axis=0, dtype=np.uint32)
    )
    return int.from_bytes(
        np.packbits(bit_counts > len(hashes) // 2), "little", signed=True
    )


def _assign_groups(docs: DataFrame, shingle_words: int, max_distance: int) -> DataFrame:
    """Return each row's ``key`` and ``fingerprint``, with its group's minimum fingerprint as ``root``."""

    @arrow_udf("long")
    def fingerprint_batch(texts: pa.Array) -> pa.Array:
        text_bytes = (
            text for rows in slice_by_text_size(texts) for text in as_bytes(texts[rows])
        )
        return pa.array(
            [compute_fingerprint(text, shingle_words) for text in text_bytes],
            pa.int64(),
        )

    fingerprinted = materialize(
        docs.select(
            row_key(docs).alias("key"),
            fingerprint_batch(sanitize_text()).alias("fingerprint"),
        )
    )
    distinct_fingerprints = materialize(fingerprinted.select("fingerprint").distinct())
    roots = connected_components(
        link_near_fingerprints(distinct_fingerprints, max_distance)
    ).withColumnRenamed("node", "fingerprint")
    members = join_dimension(fingerprinted, roots, ["fingerprint"], "left")
    return materialize(members.withColumn("root", coalesce("root", "fingerprint")))
