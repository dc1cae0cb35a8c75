import random
import re
from itertools import product

import numpy as np
import pytest
import xxhash

from loadcast.llm.components import connected_components, local_connected_components
from loadcast.llm.jobs import near_duplicate_report
from loadcast.llm.pigeonhole import (
    SearchPlan,
    allocate_thresholds,
    group_bits,
    link_near_fingerprints,
)
from loadcast.llm.simhash import drop_near_duplicates, find_near_duplicate_groups
from tests.llm.texts import EDGE_CASE_ROWS, sort_rows, read_sample_rows
from tests.support import make_dataframe, collect_sorted_rows


def reference_fingerprint(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = (
        [words[i : i + 4] for i in range(max(len(words) - 3, 1))] if words else []
    )
    hashes = [
        xxhash.xxh64(" ".join(shingle).encode(), seed=42).intdigest()
        for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def brute_force_components(fingerprints: list[int], radius: int = 4) -> list[int]:
    """Return the smallest index in each fingerprint's connected component."""
    values = np.array([value % 2**64 for value in fingerprints], np.uint64)
    adjacency = np.bitwise_count(values[:, None] ^ values) <= radius
    labels = np.arange(len(values))
    while (
        (next_labels := np.where(adjacency, labels, len(values)).min(axis=1)) != labels
    ).any():
        labels = next_labels
    return labels.tolist()


def make_clustered_fingerprints(
    n_points: int, n_centers: int, max_flips: int
) -> list[int]:
    rng = random.Random(n_points)
    centers = [rng.getrandbits(64) for _ in range(n_centers)]
    flip_masks = (
        sum(1 << bit for bit in rng.sample(range(64), rng.randint(0, max_flips)))
        for _ in range(n_points)
    )
    return sorted({(rng.choice(centers) ^ mask) - 2**63 for mask in flip_masks})


def test_report_matches_brute_force(spark, medium_tables):
    rows = sorted(read_sample_rows(medium_tables))
    fingerprints = [reference_fingerprint(row[1]) for row in rows]
    groups = brute_force_components(fingerprints)
    expected = [
        (row[0], f"{value:016x}", rows[i][0])
        for row, value, i in zip(rows, fingerprints, groups)
    ]
    assert collect_sorted_rows(near_duplicate_report(spark, medium_tables)) == expected


@pytest.mark.parametrize(
    "radius, n_partitions, tile_rows",
    [(4, None, 512), (4, 2, 16), (3, 6, 16), (0, None, 512)],
)
def test_search_preserves_components_with_few_edges(
    spark, radius, n_partitions, tile_rows
):
    points = make_clustered_fingerprints(1500, 20, 6)
    fingerprints_df = make_dataframe(spark, zip(points), "fingerprint long")
    edges = np.array(
        collect_sorted_rows(
            link_near_fingerprints(fingerprints_df, radius, n_partitions, tile_rows)
        ),
        np.int64,
    ).reshape(-1, 2)
    roots = dict(zip(*local_connected_components(*edges.T)))
    assert [roots.get(point, point) for point in points] == [
        points[i] for i in brute_force_components(points, radius)
    ]
    assert len(edges) < 20 * len(points)


def test_thresholds_sum_to_budget_and_skip_skewed_partition(spark):
    rng = random.Random(1)
    points = list(
        {rng.getrandbits(41) << 22 | rng.choice([0, 2**22 - 1]) for _ in range(60_000)}
    )
    plan = SearchPlan.of(
        make_dataframe(spark, zip(points), "fingerprint long"), radius=4
    )
    thresholds = plan.thresholds(np.array(points, np.uint64))
    assert sorted(np.concatenate(plan.partitions[0])) == list(range(22))
    assert (thresholds.sum(axis=0) == 4 - 3 + 1).all()
    assert (thresholds[0] == -1).all()


def test_threshold_allocation_minimizes_cost():
    costs = np.random.default_rng(1).random((3, 6, 50)).cumsum(axis=1)
    allocations = [units for units in product(range(6), repeat=3) if sum(units) == 5]
    expected = [
        min(allocations, key=lambda units: costs[range(3), units, query].sum())
        for query in range(50)
    ]
    assert list(map(tuple, allocate_thresholds(costs).T)) == expected


def test_correlated_bits_are_grouped():
    same_parity = np.equal.outer(np.arange(8) % 2, np.arange(8) % 2)
    assert sorted(map(sorted, group_bits(np.where(same_parity, -0.9, 0.1), 2))) == [
        [0, 2, 4, 6],
        [1, 3, 5, 7],
    ]


def test_connected_components_maps_long_chain_to_single_root(spark):
    nodes = random.Random(1).sample(range(200), 200)
    edges = [(max(pair), min(pair)) for pair in zip(nodes, nodes[1:])] + [
        (501, 500)
    ] * 2
    components = connected_components(
        make_dataframe(spark, edges, "node long, root long")
    )
    assert collect_sorted_rows(components) == [(node, 0) for node in range(1, 200)] + [
        (501, 500)
    ]


def test_groups_edge_case_rows(odd_docs):
    groups = [
        (1, 1),
        (2, 1),
        (3, 1),
        (9, 8),
        *((n, n) for n in (None, None, 4, 5, 6, 7, 8, 10, 10, 10)),
    ]
    result = find_near_duplicate_groups(odd_docs)
    assert collect_sorted_rows(result, "doc_id", "component_id") == sort_rows(
        [*groups, (-(2**62), -(2**62))]
    )
    fingerprints = [
        value % 2**64 for (value,) in collect_sorted_rows(result, "fingerprint")
    ]
    assert sorted(fingerprints) == sorted(
        reference_fingerprint(row[1]) for row in EDGE_CASE_ROWS
    )


def test_deduplication_keeps_one_row_per_group_with_all_columns(odd_docs):
    expected = {row for row in collect_sorted_rows(odd_docs) if row[0] not in (2, 3, 9)}
    assert collect_sorted_rows(drop_near_duplicates(odd_docs)) == sort_rows(expected)


def test_empty_input(no_docs):
    assert find_near_duplicate_groups(no_docs).collect() == []
