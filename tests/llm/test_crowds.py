"""Candidate pruning preserves connected components and leaves no pairs to compare for a template with unique values."""

from collections import defaultdict
from itertools import combinations
from random import Random

from scanledger.llm.crowds import (
    group_by_shared_shingles,
    rare_shingle_buckets,
    link_to_representatives,
)
from scanledger.llm.frames import store
from tests.llm.support import find_connected_components
from tests.support import collect_sorted_rows

TEMPLATE = range(40)


def run_find_twins(spark, shingle_sets: list[set[int]]):
    df = spark.createDataFrame(
        list(enumerate(map(list, shingle_sets))), "node long, shingles array<long>"
    )
    return group_by_shared_shingles(df.coalesce(2), store)


def test_components_match_all_pairs_comparison(spark):
    def make_variant(node: int) -> set[int]:
        unique_shingles = range(
            100 * node + 100, 100 * node + 100 + rng.choice([0, 2, 5, 6, 10, 11])
        )
        omitted = rng.sample(TEMPLATE, rng.choice([0, 0, 1, 5, 8]))
        return {
            *TEMPLATE,
            *unique_shingles,
            *rng.sample(range(50, 70), rng.choice([0, 0, 3, 6])),
        } - set(omitted)

    def filter_similar(pairs) -> list[tuple[int, int]]:
        return [
            (a, b)
            for a, b in pairs
            if 5 * len(sets[a] & sets[b]) >= 4 * len(sets[a] | sets[b])
        ]

    rng = Random(0)
    sets = [make_variant(node) for node in range(300)]
    groups_df = run_find_twins(spark, sets)
    buckets = defaultdict(list)
    for key, node in collect_sorted_rows(
        rare_shingle_buckets(groups_df, 0.8, store), "key", "node"
    ):
        buckets[key].append(node)
    edges = filter_similar(
        {pair for nodes in buckets.values() for pair in combinations(nodes, 2)}
    )
    representatives = [
        node
        for (node,) in collect_sorted_rows(groups_df.filter("node = other"), "node")
    ]
    assert (
        sorted(edges) == filter_similar(combinations(representatives, 2))
        and len(representatives) < 270
    )

    edges += collect_sorted_rows(
        link_to_representatives(
            groups_df,
            spark.createDataFrame(edges, "node long, other long").coalesce(2),
            0.8,
        )
    )
    expected = find_connected_components(
        range(len(sets)), filter_similar(combinations(range(len(sets)), 2))
    )
    assert find_connected_components(range(len(sets)), edges) == expected
    assert 10 < len(set(map(frozenset, expected.values()))) < 200


def test_template_with_unique_values_forms_one_group(spark):
    groups_df = run_find_twins(
        spark,
        [{*TEMPLATE, *range(100 * node, 100 * node + 6)} for node in range(1, 2001)],
    )
    assert collect_sorted_rows(groups_df.groupBy("other").count()) == [(0, 2000)]
    assert rare_shingle_buckets(groups_df, 0.8, store).isEmpty()


def test_template_with_recurring_values_produces_small_buckets(spark):
    rng = Random(0)
    sets = [
        {*TEMPLATE, *(1000 * slot + rng.randrange(200) for slot in range(1, 7))}
        for _ in range(2000)
    ]
    bucket_sizes_df = (
        rare_shingle_buckets(run_find_twins(spark, sets), 0.8, store)
        .groupBy("key")
        .count()
    )
    assert max(size for _, size in bucket_sizes_df.collect()) < 30
