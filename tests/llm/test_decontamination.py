"""Tests for benchmark decontamination. The benchmark items built here are synthetic."""

import math
import random
from collections import Counter

import pytest
import regex

from loadcast.llm.corpus import MAX_BROADCAST_BYTES, SCHEMAS
from loadcast.llm.decontamination import (
    LeakSearchConfig,
    drop_contaminated,
    find_leaks,
    join_within_radius,
)
from loadcast.llm.jobs import contamination_report
from tests.llm.texts import (
    EDGE_CASE_ROWS,
    make_documents,
    sort_rows,
    generate_text,
    read_sample_rows,
)
from tests.support import make_dataframe, read_input, collect_sorted_rows


def brute_force_leaks(rows: list[tuple], items: list[tuple]) -> list[tuple]:
    """Return (document id, item id, similarity, word offset) for each best-matching window with similarity >= 0.8."""

    def tokenize(text: str | None) -> list[str]:
        return regex.findall(r"[\p{L}\p{M}\p{N}]+", (text or "").lower())

    def make_shingles(passage: list[str], count: int, width: int) -> list[tuple]:
        return [(width, *passage[i : i + width]) for i in range(count)]

    def count_shingles(passage: list[str], size: int) -> Counter:
        return Counter(make_shingles(passage, max(size - 4, 1), min(size, 5)))

    def sum_weights(shingle_counts: Counter) -> int:
        return sum(
            n * math.ceil(1000 / (1 + math.log(item_frequency.get(shingle, 1))))
            for shingle, n in shingle_counts.items()
        )

    tokenized_items = [
        (item_id, tokenize(text)) for item_id, text in set(items) if tokenize(text)
    ]
    item_frequency = Counter(
        shingle
        for item in {tuple(item) for _, item in tokenized_items}
        for shingle in count_shingles(list(item), len(item))
    )
    leaks = []
    for doc_id, text, *_ in rows:
        text = tokenize(text)
        widths = {min(len(item), 5) for _, item in tokenized_items}
        doc_shingles = {
            shingle
            for width in widths
            for shingle in make_shingles(text, len(text), width)
        }
        for item_id, item in tokenized_items:
            item_shingles = count_shingles(item, len(item))
            windows = (
                [
                    count_shingles(text[i : i + len(item)], len(item))
                    for i in range(len(text))
                ]
                if doc_shingles & {*item_shingles}
                else []
            )
            similarities = [
                sum_weights(window & item_shingles)
                / sum_weights(window | item_shingles)
                for window in windows
            ]
            if (best := max(similarities, default=0)) >= 0.8:
                leaks.append((doc_id, item_id, best, similarities.index(best)))
    return sort_rows(leaks)


def collect_leaks(report) -> list[tuple]:
    return collect_sorted_rows(
        report.selectExpr("doc_id", "inline(leaks)").drop("distance")
    )


def test_report_matches_brute_force(spark, medium_tables):
    items = [
        tuple(item.values())
        for item in read_input(medium_tables, "benchmark").to_pylist()
    ]
    rows = read_sample_rows(medium_tables)
    report = contamination_report(spark, medium_tables)
    expected = brute_force_leaks(rows, items)
    assert expected and collect_leaks(report) == expected
    contaminated_ids = {leak[0] for leak in expected}
    assert collect_sorted_rows(report, "doc_id", "contaminated") == sorted(
        (row[0], row[0] in contaminated_ids) for row in rows
    )


@pytest.mark.parametrize("broadcast_bytes", ["100000000", "0"])
def test_edited_templated_and_edge_case_items_match_brute_force(
    spark, configure, broadcast_bytes
):
    configure(
        {
            MAX_BROADCAST_BYTES: broadcast_bytes,
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )
    long_item = generate_text(80, 50).split()
    template = generate_text(40, 51)
    items = [
        (1, " ".join(long_item)),
        (2, generate_text(12, 52)),
        (3, generate_text(12, 52)),
        (3, generate_text(12, 52)),
        (4, "çödé k 漢字"),
    ]
    items += [
        (5, None),
        (6, "?!"),
        (None, EDGE_CASE_ROWS[9][1][:200]),
        (7, "go on and on " * 3),
        (8, EDGE_CASE_ROWS[12][1]),
    ]
    items += [(10 + n, f"{template} {generate_text(4, 60 + n)}") for n in range(20)]
    texts = [
        generate_text(20, 1)
        + " "
        + " ".join(long_item).upper().replace(" ", " ,\n")
        + "!! "
        + generate_text(9, 2),
        " ".join([*long_item[:40], "changed", *long_item[41:]]),
        " ".join(long_item[:-2]),
        " ".join(long_item[:40]) + " " + generate_text(60, 3),
        generate_text(12, 52) + " twice " + generate_text(12, 52),
        f"{template} with an unknown answer",
        f"{template} {generate_text(4, 63)}",
    ]
    rows = EDGE_CASE_ROWS + list(enumerate(texts, 100))
    docs = make_documents(spark, rows)
    benchmark = make_dataframe(spark, items, SCHEMAS["benchmark"])
    expected = brute_force_leaks(rows, items)
    assert {leak[0] for leak in expected} == {
        None,
        -(2**62),
        5,
        10,
        100,
        101,
        102,
        104,
        106,
    }
    assert collect_leaks(find_leaks(docs, benchmark)) == expected
    clean_rows = [
        row for row in collect_sorted_rows(docs) if not brute_force_leaks([row], items)
    ]
    assert collect_sorted_rows(drop_contaminated(docs, benchmark)) == clean_rows


@pytest.mark.parametrize(
    "search", [LeakSearchConfig(), LeakSearchConfig(radius=3, blocks=4)]
)
def test_join_within_radius_returns_each_match_once(spark, search):
    rng = random.Random(1)
    item_fingerprints = [rng.getrandbits(64) for _ in range(20)]
    flips = (
        rng.sample(range(64), search.radius + rng.randint(-3, 1)) for _ in range(600)
    )
    query_fingerprints = [
        rng.choice(item_fingerprints) ^ sum(1 << bit for bit in bits) for bits in flips
    ]
    ddl = "int, size int, fingerprint long"
    queries, indexed = (
        make_dataframe(
            spark,
            [(n, n % 2, value - 2**63) for n, value in enumerate(values)],
            f"{name} {ddl}",
        )
        for name, values in (("query", query_fingerprints), ("item", item_fingerprints))
    )
    pairs = (
        (q, i, (a ^ b).bit_count())
        for q, a in enumerate(query_fingerprints)
        for i, b in enumerate(item_fingerprints)
        if q % 2 == i % 2
    )
    expected = [pair for pair in pairs if pair[2] <= search.radius]
    assert (
        collect_sorted_rows(
            join_within_radius(queries, indexed, search), "query", "item", "distance"
        )
        == expected
    )


def test_empty_benchmark_and_empty_input(spark, odd_docs, no_docs):
    no_items, one_item = (
        make_dataframe(spark, items, SCHEMAS["benchmark"])
        for items in ([], [(1, generate_text(9, 1))])
    )
    assert collect_sorted_rows(
        find_leaks(odd_docs, no_items), "contaminated", "leaks"
    ) == [(False, [])] * len(EDGE_CASE_ROWS)
    assert find_leaks(no_docs, one_item).collect() == []
