"""Exact substring deduplication (Lee et al. 2022) using a run-length index for each shard of the corpus.

A *window* is a substring of the minimum repeat length. The corpus is sharded by content, so identical windows are
co-located and the result matches that of a single index over the whole corpus:

1. Compute each window's *anchor* (minimizer): the minimum hash of its fixed-length substrings. Adjacent windows usually
   share an anchor.
2. Skip anchors that occur only once. Assign the rest to a bucket (the ``home`` column) derived from one of their
   positions, so that the anchors of a long repeat land in the same bucket.
3. Extract consecutive windows in the same bucket as a *passage*, and deduplicate the passages, keeping a copy count.
4. Pack whole buckets into shards and index each shard.
5. Split oversized buckets across several shards. Each of these emits digests of its distinct windows, which are
   compared to find repeats that occur only once within a shard.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    arrays_zip,
    bool_or,
    ceil,
    col,
    collect_list,
    collect_set,
    concat,
    explode,
    floor,
    get,
    inline,
    least,
    lit,
    pmod,
    sequence,
    sha2,
    sort_array,
    struct,
    substring,
    transform,
    unhex,
    xxhash64,
    zip_with,
)
from xxhash import xxh3_128_digest, xxh32_digest

from loadcast.llm.batches import (
    as_bytes,
    split_batches,
    lengths_to_offsets,
    ranges,
    run_starts,
    rebatch_by_group,
)
from loadcast.llm.corpus import broadcast_if_small, semi_join, anti_join, sanitize_text
from loadcast.llm.run_length_index import RunLengthIndex
from loadcast.operators.joins import join_dimension
from loadcast.sinks.scratch import materialize

MIN_BYTES = 400
MIN_WORDS = 51
SHARD_BYTES = 2**20

# Size of the hash that replaces each word when repeats are measured in words.
_WORD_BYTES = 4

# Target shard size when packing small buckets, chosen so that suffix sorting fits in the CPU cache.
_PACKED_BYTES = 2**15

# Maximum windows per passage. Bounds the number of steps needed to stream a passage through an index.
_PASSAGE_WINDOWS = 3600

# Maximum windows hashed at once, and the (odd) base of the polynomial rolling hash.
_HASHED_WINDOWS = 2**15
_HASH_BASE = 0x9E3779B97F4A7C15

# Texts are divided into blocks of this many bytes. Positions in the same block map to the same bucket.
_HOME_SPAN = 2**16


def remove_repeats(
    docs: DataFrame, min_bytes: int = MIN_BYTES, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Return each ``doc_id`` with its ``n_bytes``, the removed byte ``spans`` and the remaining bytes as ``kept``.

    A byte is removed if it lies in a substring of ``min_bytes`` that also occurs elsewhere, in the same document or
    another. All occurrences are removed, including overlapping ones, and matches never cross document boundaries.
    Spans are maximal and end-exclusive; they may split a character, so ``kept`` is binary. Nothing is removed from
    null, empty or short texts. Duplicate rows count as repeats of each other.

    Task memory is bounded at roughly 200 times ``shard_bytes``, which doesn't affect the result. ``key`` is a digest of
    the input text and serves as the join key for ``repeated_word_spans``.
    """
    if min_bytes < 1:
        raise ValueError("a repeat has at least one byte")
    texts = _with_text_key(docs)
    changed = materialize(_find_repeated_spans(texts, min_bytes, shard_bytes))

    # Shuffle only the texts that change, once per distinct text.
    unchanged = anti_join(texts, texts["key"], changed.select("key")).withColumn(
        "spans", array()
    )
    cleaned = join_dimension(
        texts.drop("text"), changed.withColumn("kept", _remove_spans("spans")), ["key"]
    )
    return cleaned.unionByName(unchanged.withColumn("kept", col("text"))).select(
        "doc_id", F.length("text").cast("long").alias("n_bytes"), "spans", "kept", "key"
    )


def repeated_word_spans(
    docs: DataFrame, min_words: int = MIN_WORDS, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Return the ``key`` and ``spans`` of each distinct text containing a repeated sequence of ``min_words`` words.

    This catches passages of many short words that fall below a byte threshold. Words are split on any run of ASCII
    whitespace. Spans use word offsets but otherwise follow ``remove_repeats``. Words are compared by hash, so two
    different words collide with a probability of about one in four billion.
    """
    if min_words < 1:
        raise ValueError("a repeat has at least one word")

    def to_word_span(span: Column) -> Column:
        start = ceil(span["start"] / _WORD_BYTES)
        end = floor(span["end"] / _WORD_BYTES)
        return struct(start.alias("start"), end.alias("end"))

    repeats = _find_repeated_spans(
        _with_text_key(docs), min_words * _WORD_BYTES, shard_bytes, by_words=True
    )
    return materialize(
        repeats.select("key", transform("spans", to_word_span).alias("spans"))
    )


def _with_text_key(docs: DataFrame) -> DataFrame:
    return docs.select(
        "doc_id", sanitize_text().cast("binary").alias("text")
    ).withColumn("key", _text_digest())


def _hash_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield chunks of rows with each ``text`` replaced by its concatenated word hashes."""
    for chunk in split_batches(batches):
        hashed = [
            b"".join(map(xxh32_digest, text.split()))
            for text in as_bytes(chunk["text"])
        ]
        yield chunk.set_column(
            chunk.schema.get_field_index("text"),
            "text",
            pa.array(hashed, chunk["text"].type),
        )


def _find_repeated_spans(
    texts: DataFrame, min_bytes: int, shard_bytes: int, by_words: bool = False
) -> DataFrame:
    """Return the ``key`` and ``text`` of each distinct text with repeated windows, and the ``spans`` they cover.

    With ``by_words``, the word hashes are searched and returned instead of the text.
    """
    routes = materialize(
        _route_candidate_ranges(materialize(_find_anchors(texts, min_bytes, by_words)))
    )
    routed = _deduplicate_texts(
        semi_join(texts, texts["key"], routes.select("key")).withColumn(
            "copies", lit(1)
        )
    )
    candidates = materialize(
        routed.mapInArrow(_hash_words, routed.schema) if by_words else routed
    )
    repeats = _find_repeated_windows(
        materialize(_extract_passages(candidates.join(routes, "key"), min_bytes)),
        min_bytes,
        shard_bytes,
    )

    # Sorting starts and ends independently covers the same bytes and eliminates nested ranges.
    starts, ends = (
        sort_array(collect_list(bound))
        for bound in (col("start"), col("end") + min_bytes - 1)
    )
    spans = repeats.groupBy("key").agg(
        arrays_zip(starts.alias("start"), ends.alias("end")).alias("spans")
    )
    return candidates.join(spans, "key").select(
        "key", "text", _merge_ranges("spans").alias("spans")
    )


def _find_repeated_windows(
    occurrences: DataFrame, min_bytes: int, shard_bytes: int
) -> DataFrame:
    """Return the ranges of start offsets of repeated windows for each text ``key``.

    Each window belongs to at most one passage occurrence, so it repeats among these if and only if it repeats among
    the texts.
    """
    passages = materialize(_deduplicate_texts(occurrences, "home"))
    n_shards = ceil(F.sum(F.length("text") * col("copies")) / shard_bytes).alias(
        "n_shards"
    )
    oversized = materialize(
        passages.groupBy("home").agg(n_shards).filter("n_shards > 1")
    )

    def partition_by_shard(how: str) -> DataFrame:
        shard = xxhash64("home", pmod(xxhash64("key"), "n_shards")).alias("shard")
        sharded = passages.join(broadcast_if_small(oversized), "home", how).select(
            shard, "key", "text", "copies"
        )
        # This stage is CPU-heavy for its input size. An explicit partition count stops AQE coalescing small partitions.
        n_partitions = int(
            passages.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        return sharded.repartition(n_partitions, "shard").sortWithinPartitions("shard")

    repeats = _search(partition_by_shard("left"), min_bytes, shard_bytes)
    if not oversized.isEmpty():
        repeats = repeats.union(
            _find_cross_shard_repeats(partition_by_shard("inner"), min_bytes)
        )
    with_origin = join_dimension(
        occurrences.select("key", "origin", "offset"), repeats, ["key"]
    )
    return with_origin.selectExpr(
        "origin AS key", "offset + start AS start", "offset + end AS end"
    )


def _text_digest() -> Column:
    return unhex(substring(sha2("text", 256), 1, 32))


def _deduplicate_texts(texts: DataFrame, *extra_keys: str) -> DataFrame:
    """Deduplicate texts, capping ``copies`` at 2 since it only matters whether a text is unique."""
    return texts.groupBy("key", "text", *extra_keys).agg(
        least(F.sum("copies"), lit(2)).cast("int").alias("copies")
    )


def _find_anchors(texts: DataFrame, min_bytes: int, by_words: bool) -> DataFrame:
    """Return one row per range of consecutive windows sharing an ``anchor``, flagged if it may repeat internally."""

    def find_anchor_ranges(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        finder = _AnchorFinder(min_bytes)
        for chunk in _hash_words(batches) if by_words else split_batches(batches):
            blocks = [
                (row, block)
                for row, text in enumerate(as_bytes(chunk["text"]))
                for block in finder.ranges(text)
            ]
            if not blocks:
                continue
            rows = np.repeat(
                [row for row, _ in blocks], [len(block[0]) for _, block in blocks]
            )
            anchor, start, end, recurs = map(
                np.concatenate, zip(*(block for _, block in blocks))
            )
            columns = [
                chunk["key"].take(rows),
                anchor,
                start.astype(np.int32),
                end.astype(np.int32),
                recurs,
            ]
            yield pa.record_batch(columns, ["key", "anchor", "start", "end", "recurs"])

    # A word has at least one byte.
    min_length = min_bytes // _WORD_BYTES if by_words else min_bytes
    eligible = texts.filter(F.length("text") >= min_length).select("key", "text")
    return eligible.mapInArrow(
        find_anchor_ranges,
        "key binary, anchor long, start int, end int, recurs boolean",
    )


class _AnchorFinder:
    """Computes each window's minimizer over substrings one third of the window length."""

    def __init__(self, min_bytes: int):
        self.min_bytes = min_bytes
        self.choices = min_bytes * 2 // 3 + 1
        self.powers, self.inverse_powers = (
            np.cumprod(
                np.full(
                    _HASHED_WINDOWS + min_bytes, pow(_HASH_BASE, sign, 2**64), np.uint64
                )
            )
            for sign in (1, -1)
        )

    def ranges(self, text: bytes) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield arrays of each range's anchor, start, end and whether its windows contain the anchor more than once."""
        for offset in range(0, len(text) - self.min_bytes + 1, _HASHED_WINDOWS):
            hashes = self._hashes(
                np.frombuffer(text, np.uint8)[
                    offset : offset + _HASHED_WINDOWS + self.min_bytes - 1
                ]
            )
            minima, width = hashes, 1
            while width < self.choices:
                step = min(width, self.choices - width)
                minima = np.minimum(minima[:-step], minima[step:])
                width = width + step
            starts = run_starts(minima)
            # If a range contains two identical windows, its anchor must occur at more than one position.
            ends = np.append(starts[1:], len(minima))
            anchors = minima[starts]
            candidates = np.sort(hashes[hashes <= anchors.max()])
            recurs = (
                candidates.searchsorted(anchors, "right")
                - candidates.searchsorted(anchors)
                > 1
            )
            yield anchors, offset + starts, offset + ends, recurs

    def _hashes(self, data: np.ndarray) -> np.ndarray:
        """Return the rolling hash of every substring. Collisions only cause extra windows to be indexed."""
        length = self.min_bytes - self.choices + 1
        sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(data * self.powers[: len(data)], out=sums[1:])
        hashes = (sums[length:] - sums[:-length]) * self.inverse_powers[
            : len(sums) - length
        ]
        return ((hashes ^ hashes >> 32) * np.uint64(_HASH_BASE)).view(np.int64)


def _route_candidate_ranges(anchors: DataFrame) -> DataFrame:
    """Return each text's ``ranges`` of windows with a non-unique anchor, each assigned to a ``home`` bucket."""
    block_hash = xxhash64("key", floor(col("start") / _HOME_SPAN))
    is_shared = (F.count("*") > 1) | bool_or("recurs")
    buckets = (
        anchors.groupBy("anchor")
        .agg(F.min(block_hash).alias("home"), is_shared.alias("is_shared"))
        .filter("is_shared")
    )
    sorted_ranges = sort_array(collect_set(struct("start", "end", "home")))
    ranges_by_key = (
        join_dimension(anchors, buckets, ["anchor"])
        .groupBy("key")
        .agg(sorted_ranges.alias("ranges"))
    )
    return ranges_by_key.select("key", _merge_ranges("ranges", "home").alias("ranges"))


def _extract_passages(routed: DataFrame, min_bytes: int) -> DataFrame:
    """Return one row per passage, with the source text's key as ``origin`` and its ``offset`` in that text."""
    exploded = routed.select("key", "text", "copies", inline("ranges"))
    offset = explode(sequence("start", col("end") - 1, lit(_PASSAGE_WINDOWS)))
    n_windows = least(col("end") - col("offset"), lit(_PASSAGE_WINDOWS))
    text = substring("text", col("offset") + 1, n_windows + min_bytes - 1)
    passages = exploded.withColumn("offset", offset).withColumnRenamed("key", "origin")
    return passages.select(
        "origin", "offset", "home", "copies", text.alias("text")
    ).withColumn("key", _text_digest())


def _indexed_bytes(passages: pa.RecordBatch) -> np.ndarray:
    return pc.binary_length(passages["text"]).to_numpy() * passages["copies"].to_numpy()


def _search(sharded: DataFrame, min_bytes: int, shard_bytes: int) -> DataFrame:
    """Index the shards and return the ranges in each passage where the matching statistics reach ``min_bytes``."""

    def build_index(shard: pa.RecordBatch) -> RunLengthIndex:
        with_copies = shard["text"].take(
            np.repeat(np.arange(len(shard)), shard["copies"])
        )
        return RunLengthIndex.build(as_bytes(with_copies), min_bytes)

    def find_repeated_ranges(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for passages in rebatch_by_group(
            batches, "shard", _indexed_bytes, 4 * shard_bytes
        ):
            packed_shards = rebatch_by_group(
                [passages], "shard", _indexed_bytes, min(shard_bytes, _PACKED_BYTES)
            )
            first_copies = lengths_to_offsets(passages["copies"].to_numpy())[:-1]
            match_lengths = RunLengthIndex.side_by_side(
                list(map(build_index, packed_shards))
            ).matching_statistics(first_copies)
            offsets = lengths_to_offsets(pc.binary_length(passages["text"]).to_numpy())
            starts = np.union1d(run_starts(match_lengths == min_bytes), offsets[:-1])
            is_repeat = match_lengths[starts] == min_bytes
            starts, ends = (
                starts[is_repeat],
                np.append(starts[1:], offsets[-1])[is_repeat],
            )
            rows = offsets.searchsorted(starts, "right") - 1
            relative_bounds = [
                (bound - offsets[rows]).astype(np.int32) for bound in (starts, ends)
            ]
            yield pa.record_batch(
                [passages["key"].take(rows), *relative_bounds], ["key", "start", "end"]
            )

    return sharded.mapInArrow(find_repeated_ranges, "key binary, start int, end int")


def _find_cross_shard_repeats(sharded: DataFrame, min_bytes: int) -> DataFrame:
    """Find windows that are unique within their shard but also occur in another, which per-shard indexes miss."""

    def hash_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in rebatch_by_group(batches, "shard", _indexed_bytes, 1):
            texts = as_bytes(shard["text"])
            counts = np.array([len(text) - min_bytes + 1 for text in texts])
            windows = (
                text[start : start + min_bytes]
                for text, count in zip(texts, counts)
                for start in range(count)
            )
            digests = pc.dictionary_encode(
                pa.array(map(xxh3_128_digest, windows), pa.binary())
            )
            digest_ids = digests.indices.to_numpy()
            rows = np.repeat(np.arange(len(texts)), counts)
            first_indices = np.unique(digest_ids, return_index=True)[1]
            is_unique = np.bincount(digest_ids, shard["copies"].to_numpy()[rows]) == 1
            starts = ranges(np.zeros_like(counts), counts)[first_indices].astype(
                np.int32
            )
            keys = shard["key"].take(pa.array(rows[first_indices], mask=~is_unique))
            yield pa.record_batch(
                [digests.dictionary, keys, starts], ["digest", "key", "start"]
            )

    windows = materialize(
        sharded.mapInArrow(hash_windows, "digest binary, key binary, start int")
    )
    shared_digests = materialize(
        windows.groupBy("digest").count().filter("count > 1").select("digest")
    )
    repeated = semi_join(windows, windows["digest"], shared_digests).filter(
        col("key").isNotNull()
    )
    return repeated.select("key", "start", (col("start") + 1).alias("end"))


def _merge_ranges(ranges_col: str, *match_fields: str) -> Column:
    """Merge overlapping or adjacent ranges with equal ``match_fields``. Starts and ends must both be ascending."""

    def is_boundary(left: Column, right: Column) -> Column:
        can_merge = left["end"] >= right["start"]
        for field in match_fields:
            can_merge &= left[field] == right[field]
        return ~can_merge.eqNullSafe(True)

    first_ranges = F.filter(
        ranges_col, lambda span, i: is_boundary(get(ranges_col, i - 1), span)
    )
    last_ranges = F.filter(
        ranges_col, lambda span, i: is_boundary(span, get(ranges_col, i + 1))
    )
    return zip_with(
        first_ranges,
        last_ranges,
        lambda first, last: first.withField("end", last["end"]),
    )


def _remove_spans(spans_col: str) -> Column:
    """Return the bytes of ``text`` with the spans removed."""
    starts = concat(array(lit(0)), col(spans_col)["end"])
    ends = concat(col(spans_col)["start"], array(F.length("text")))
    # Cast to string so the parts can be joined in linear time. The casts preserve arbitrary bytes.
    parts = zip_with(
        starts,
        ends,
        lambda start, end: substring("text", start + 1, end - start).cast("string"),
    )
    return array_join(parts, "").cast("binary")
