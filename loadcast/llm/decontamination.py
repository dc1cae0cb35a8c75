"""Finding benchmark items inside documents, with built-in functions only.

A document leaks an item if some window of as many words is similar to it. Similarity is the weighted Jaccard index of
word shingles, in which those that many items share, such as a question's template, weigh less. The steps are:

1. Skip the windows that provably can't be similar to any item, as too few of their shingles occur in the benchmark.
2. Give every other window a weighted SimHash fingerprint.
3. Find all items of its size within a Hamming radius by multi-index hashing (Norouzi, Punjani and Fleet 2012): two
   such fingerprints differ by at most radius // blocks bits in one of their blocks.
4. Verify these candidates on the shingles themselves.
"""

from dataclasses import dataclass
from functools import reduce
from itertools import combinations, pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_position,
    bit_count,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count_distinct,
    explode,
    expr,
    flatten,
    get,
    greatest,
    least,
    lit,
    log,
    lower,
    min_by,
    posexplode,
    regexp_extract_all,
    sequence,
    sha2,
    shiftrightunsigned,
    size,
    sort_array,
    struct,
    transform,
    unhex,
    when,
    xxhash64,
)

from loadcast.llm.corpus import (
    broadcast_if_small,
    row_key,
    semi_join,
    anti_join,
    sanitize_text,
)
from loadcast.operators.joins import join_dimension
from loadcast.sinks.scratch import materialize

BITS = 64

# Weights are whole numbers, so that sums are exact. This is that of a shingle found in at most one item.
MAX_SHINGLE_WEIGHT = 1000

_WINDOW_KEYS = ["key", "size", "start"]


@dataclass(frozen=True)
class LeakSearchConfig:
    """A window leaks an item if it is within ``radius`` bits of it and has ``min_similarity`` with it.

    An exact copy has distance 0. Fingerprints at similarity 0.8 differ in 10 bits on average, and in more than the
    default radius about once in 200 cases.
    """

    shingle_words: int = 5
    min_similarity: float = 0.8
    radius: int = 17
    blocks: int = 6

    def __post_init__(self):
        if not (
            self.shingle_words > 0
            and 0 < self.min_similarity <= 1
            and 2 <= self.blocks <= BITS
        ):
            raise ValueError(
                f"{self} needs a word per shingle, a similarity in (0, 1] and 2 to {BITS} blocks"
            )


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, search: LeakSearchConfig = LeakSearchConfig()
) -> DataFrame:
    """Each ``doc_id``, whether it is ``contaminated``, and its ``leaks`` by ``item_id``.

    A leak gives the most similar window, the earliest on a tie: its ``similarity``, the ``distance`` of its fingerprint
    and its ``first_word``, counted from 0. Words are runs of letters and digits in lower case, so case, punctuation and
    spacing hide nothing. An item shorter than a shingle must occur whole, and one without words is never found. Where
    a window reaches past the text's end, the missing words match nothing. Items of equal words are all reported.
    """
    leak = struct("item_id", "similarity", "distance", col("start").alias("first_word"))
    found = (
        _find_best_matches(docs, benchmark, search)
        .groupBy("key")
        .agg(sort_array(collect_list(leak)).alias("leaks"))
    )
    return join_dimension(
        docs.select(row_key(docs).alias("key")), found, ["key"], "left"
    ).select(
        "key.doc_id",
        col("leaks").isNotNull().alias("contaminated"),
        coalesce("leaks", array()).alias("leaks"),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, search: LeakSearchConfig = LeakSearchConfig()
) -> DataFrame:
    """The rows in which ``find_leaks`` finds nothing, with all their columns."""
    return anti_join(
        docs,
        row_key(docs),
        materialize(
            _find_best_matches(docs, benchmark, search).select("key").distinct()
        ),
    )


def join_within_radius(
    queries: DataFrame, indexed: DataFrame, search: LeakSearchConfig
) -> DataFrame:
    """All pairs of equal ``size`` whose ``fingerprint`` values are within the radius, once each, with the ``distance``.

    ``indexed`` is filed under every value near each of its blocks, so a query needs one exact probe per block.
    """
    bounds = list(
        pairwise(BITS * block // search.blocks for block in range(search.blocks + 1))
    )
    slack = search.radius // search.blocks

    def blocks_of(bits: Column) -> Column:
        return array(
            *(
                shiftrightunsigned(bits, low).bitwiseAND((1 << high - low) - 1)
                for low, high in bounds
            )
        )

    def flips(width: int) -> str:
        chosen = (
            bits
            for count in range(slack + 1)
            for bits in combinations(range(width), count)
        )
        return f"array({', '.join(f'{sum(1 << bit for bit in bits)}L' for bits in chosen)})"

    exploded = posexplode(blocks_of(col("fingerprint"))).alias("block", "value")
    flip = explode(
        array(*(expr(flips(high - low)) for low, high in bounds))[col("block")]
    ).alias("flip")
    filed = (
        indexed.select("*", exploded)
        .select("*", flip)
        .withColumn("value", expr("value ^ flip"))
        .drop("flip")
    )
    index = broadcast_if_small(
        materialize(filed.withColumnRenamed("fingerprint", "filed"))
    )

    differing = expr("fingerprint ^ filed")
    first_near = (
        array_position(
            transform(blocks_of(differing), lambda bits: bit_count(bits) <= slack), True
        )
        - 1
    )
    return (
        join_dimension(queries.select("*", exploded), index, ["size", "block", "value"])
        .withColumn("distance", bit_count(differing))
        .filter((col("distance") <= search.radius) & (col("block") == first_near))
        .drop("block", "value", "fingerprint", "filed")
    )


def _find_best_matches(
    docs: DataFrame, benchmark: DataFrame, search: LeakSearchConfig
) -> DataFrame:
    """The best window per row ``key`` and ``item_id``."""
    worded = (
        benchmark.select("item_id", _words().alias("words"))
        .withColumn("size", size("words"))
        .filter("size > 0")
    )
    named = materialize(
        worded.withColumn("item", unhex(sha2(array_join("words", " "), 256))).distinct()
    )
    item_shingles = _explode_shingles(named.drop("item_id").distinct(), search)
    rarity = ceil(MAX_SHINGLE_WEIGHT / (1 + log(count_distinct("item"))))
    weights = materialize(item_shingles.groupBy("hash").agg(rarity.alias("weight")))
    item_shingles = materialize(item_shingles.join(weights, "hash"))
    items = _compute_fingerprints(item_shingles, ["item", "size"]).withColumnRenamed(
        "total", "item_total"
    )

    windows = _find_candidate_windows(
        docs, materialize(item_shingles.select("hash", "size").distinct()), search
    )
    weighted = join_dimension(
        _explode_shingles(windows, search),
        broadcast_if_small(weights),
        ["hash"],
        "left",
    )
    candidates = join_within_radius(
        _compute_fingerprints(
            weighted.fillna({"weight": MAX_SHINGLE_WEIGHT}), _WINDOW_KEYS
        ),
        items,
        search,
    )

    similar = _compute_similarities(
        candidates.join(windows, _WINDOW_KEYS), item_shingles, search
    )
    best = min_by(
        struct("similarity", "distance", "start"), struct(-col("similarity"), "start")
    )
    leaks = (
        similar.filter(col("similarity") >= search.min_similarity)
        .groupBy("key", "item")
        .agg(best.alias("best"))
    )
    return leaks.join(named.select("item", "item_id"), "item").select(
        "key", "item_id", "best.*"
    )


def _words() -> Column:
    return regexp_extract_all(lower(sanitize_text()), lit(r"[\p{L}\p{M}\p{N}]+"), 0)


def _shingle_hash(position: Column, width: Column, search: LeakSearchConfig) -> Column:
    words = (
        when(width > shift, get("words", position + shift))
        for shift in range(search.shingle_words)
    )
    return xxhash64(width, *words)


def _explode_shingles(passages: DataFrame, search: LeakSearchConfig) -> DataFrame:
    """A row with the ``shingle`` and its ``hash`` for each place in passages of ``size`` ``words``."""
    width = least("size", lit(search.shingle_words))
    position = col("position")
    placed = passages.withColumn(
        "position", explode(sequence(lit(0), col("size") - width))
    )
    shingle = array_join(F.slice("words", position + 1, width), " ")
    shingled = placed.withColumns(
        {"shingle": shingle, "hash": _shingle_hash(position, width, search)}
    )
    return shingled.drop("words", "position")


def _compute_fingerprints(shingles: DataFrame, keys: list[str]) -> DataFrame:
    """Per passage the ``total`` weight, and as ``fingerprint`` the bits that over half of it votes for."""
    votes = [
        expr(f"sum(weight * bit_get(hash, {bit})) AS votes_{bit}")
        for bit in range(BITS)
    ]
    bits = " | ".join(
        f"shiftleft(bigint(2 * votes_{bit} > total), {bit})" for bit in range(BITS)
    )
    counted = shingles.groupBy(*keys).agg(F.sum("weight").alias("total"), *votes)
    return counted.select(*keys, "total", expr(bits).alias("fingerprint"))


def _find_candidate_windows(
    docs: DataFrame, sizes_by_hash: DataFrame, search: LeakSearchConfig
) -> DataFrame:
    """The ``words`` of each window that could be similar to an item of its ``size``.

    Shingles from outside the benchmark weigh the most and match nothing. So a window's similarity is at most the share
    of its shingles that the benchmark holds, and only the places of those leave the scan of the corpus.
    """
    width = least("size", lit(search.shingle_words))
    widths = {
        search.shingle_words,
        *(row[0] for row in sizes_by_hash.select(width).distinct().collect()),
    }
    known = broadcast_if_small(sizes_by_hash)
    worded = docs.select(row_key(docs).alias("key"), _words().alias("words"))

    def hits(n_words: int) -> DataFrame:
        last = size("words") - n_words
        placed = worded.withColumn(
            "position", explode(when(last >= 0, sequence(lit(0), last)))
        )
        shingle_hash = _shingle_hash(col("position"), lit(n_words), search)
        return placed.select("key", "position", shingle_hash.alias("hash")).join(
            known, "hash"
        )

    per_text = reduce(DataFrame.union, map(hits, widths)).groupBy(
        "key", width.alias("width")
    )
    gathered = per_text.agg(
        sort_array(collect_set("position")).alias("hits"),
        collect_set("size").alias("sizes"),
    )
    starts = _dense_window_starts(col("size") - col("width") + 1, search.min_similarity)
    sized = gathered.withColumn("size", explode("sizes")).select(
        "key", "size", starts.alias("starts")
    )
    dense = materialize(sized.filter(size("starts") > 0))

    suspects = semi_join(docs, row_key(docs), dense.select("key"))
    texts = materialize(
        suspects.select(row_key(docs).alias("key"), _words().alias("words")).distinct()
    )
    windows = texts.join(dense, "key").withColumn("start", explode("starts"))
    return windows.select(
        *_WINDOW_KEYS, F.slice("words", col("start") + 1, col("size")).alias("words")
    )


def _dense_window_starts(length: Column, share: float) -> Column:
    """The starts of all stretches of ``length`` places of which at least ``share`` are among the sorted ``hits``."""
    needed = greatest(ceil(length * share - 1e-9).cast("int"), lit(1))

    def starts_with_first_hit(hit: Column, number: Column) -> Column:
        last_hit = get("hits", number + needed - 1)
        earliest = greatest(last_hit - length + 1, get("hits", number - 1) + 1, lit(0))
        return when(last_hit - hit < length, sequence(earliest, hit)).otherwise(array())

    return flatten(transform("hits", starts_with_first_hit))


def _compute_similarities(
    candidates: DataFrame, item_shingles: DataFrame, search: LeakSearchConfig
) -> DataFrame:
    pair = [*_WINDOW_KEYS, "item", "distance", "total", "item_total"]
    in_window = (
        _explode_shingles(candidates, search)
        .groupBy(*pair, "shingle")
        .agg(F.count("*").alias("in_window"))
    )
    in_item = item_shingles.groupBy("item", "shingle", "weight").agg(
        F.count("*").alias("in_item")
    )
    shared = F.sum(col("weight") * least("in_window", "in_item"))
    similarity = shared / (col("total") + col("item_total") - shared)
    return (
        join_dimension(in_window, in_item, ["item", "shingle"])
        .groupBy(*pair)
        .agg(similarity.alias("similarity"))
    )
