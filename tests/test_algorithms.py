"""Check the distributed algorithms against brute force on inputs with hot keys, ties and extreme distributions."""

import statistics
from collections import Counter, defaultdict
from decimal import Decimal
from itertools import accumulate, combinations
from random import Random

import pytest
from pyspark.sql.functions import col, desc, lit

from scanledger.operators import components, product_sets, ranking, similarity
from tests.support import assert_same_rows, collect_sorted_rows, table

pytestmark = pytest.mark.usefixtures("like_a_cluster")


def skewed_rows(spark):
    random = Random(0)
    keys = ["hot"] * 6 + ["a", "b", "c", None]
    rows = [
        (random.choice(keys), i, Decimal(random.randrange(-50, 300)) / 8)
        for i in range(900)
    ]
    rows += [
        ("single", 900, Decimal("999999999999999.999")),
        ("pair", 901, Decimal("0.001")),
        ("pair", 902, Decimal("0.002")),
    ]
    groups = defaultdict(list)
    for row in rows:
        groups[row[0]].append(row)
    return (
        spark.createDataFrame(rows, "key string, at int, amount decimal(18,3)"),
        groups,
    )


@pytest.mark.parametrize("by", [[], ["key"]])
def test_running_totals_accumulate_across_partitions(spark, by):
    df, groups = skewed_rows(spark)
    expected = []
    for group in groups.values() if by else [sum(groups.values(), [])]:
        sorted_rows = sorted(group, key=lambda row: (-row[2], row[1]))
        sums = list(accumulate(row[2] for row in sorted_rows))
        expected += [
            (*row, rank, cumsum, len(sums), sums[-1])
            for rank, (row, cumsum) in enumerate(zip(sorted_rows, sums), 1)
        ]
    totals_df = ranking.running_totals(
        df, [desc("amount"), "at"], {"place": lit(1), "sum": col("amount")}, by
    )
    assert_same_rows(totals_df.collect(), expected)


def test_rows_are_sorted_and_ranked_across_partitions(spark):
    ranked = ranking.sort_by_measure(skewed_rows(spark)[0], "amount", "at").collect()
    assert ranked == sorted(ranked, key=lambda row: (-row.amount, row.at))
    assert [row.rank for row in ranked] == list(range(1, 904))


def test_medians_are_exact(spark):
    df, groups = skewed_rows(spark)
    expected = [
        (
            key,
            len(rows),
            statistics.median(row[2] for row in rows),
            sum(row[1] for row in rows),
        )
        for key, rows in groups.items()
    ]
    assert_same_rows(
        ranking.compute_exact_medians(df, ["key"], "amount", "at").collect(), expected
    )


def test_medians_of_large_and_small_groups_are_exact(spark):
    base_values = list(range(3_000))
    groups = {
        "even": base_values,
        "odd": [*base_values, 7],
        "mostly lowest": base_values + [0] * 4_000,
        "mostly highest": base_values + [2_999] * 4_000,
        "half highest": base_values + [5_000] * 3_000,
        None: base_values[1:],
        "": [1, 1, 2, 2],
        "repeated middle": [1, 2, 2, 9],
        "single": [4],
    }
    rows = [
        (key, None, Decimal(value) / 1_000, value or None)
        for key, values in groups.items()
        for value in values
    ]
    df = spark.createDataFrame(
        [*rows, ("blank", 1, Decimal(1), None)],
        "a string, b int, x decimal(18,3), n int",
    )
    expected = [
        (
            key,
            None,
            len(values),
            statistics.median(map(Decimal, values)) / 1_000,
            sum(values),
        )
        for key, values in groups.items()
    ]
    medians_df = ranking.compute_exact_medians(df, ["a", "b"], "x", "n")
    assert_same_rows(medians_df.collect(), [*expected, ("blank", 1, 1, 1, None)])


def reference_component_labels(edges: list[tuple[int, int]]) -> list[tuple[int, int]]:
    component_by_node = {}
    for edge in edges:
        merged = set().union(*(component_by_node.get(node, {node}) for node in edge))
        component_by_node |= dict.fromkeys(merged, merged)
    return sorted(
        (node, min(members))
        for node, members in component_by_node.items()
        if node != min(members)
    )


def test_connected_components_converge_quickly_on_chains_stars_and_random_graphs(
    spark, monkeypatch
):
    random = Random(0)
    shuffled_nodes = random.sample(range(1000, 1500), 500)
    edges = [(node, node + 1) for node in range(500)] + list(
        zip(shuffled_nodes, shuffled_nodes[1:])
    )
    edges += [(2999, node) for node in range(2000, 2500)] + [
        (7000, 7000),
        (7001, 7002),
        (7002, 7001),
    ]
    edges += [
        (random.randrange(3000, 3400), random.randrange(3000, 3400)) for _ in range(260)
    ]
    checkpoint_calls = []
    monkeypatch.setattr(
        components,
        "checkpoint",
        lambda df, original=components.checkpoint: checkpoint_calls.append(1)
        or original(df),
    )
    assert collect_sorted_rows(
        components.connected_components(spark.createDataFrame(edges))
    ) == reference_component_labels(edges)
    assert len(checkpoint_calls) <= 12


def test_grouping_ignores_keys_shared_by_too_many_entities(spark):
    keys_df = spark.createDataFrame(
        [*zip("abc", "xxx"), *zip("ccd", "yyy"), ("a", None), ("e", None)],
        "name string, key string",
    )
    groups_df = components.group_by_shared_keys(
        keys_df.select("name").distinct(), keys_df, "name", max_holders=2
    )
    assert collect_sorted_rows(groups_df) == list(zip("abcde", "abcce"))


def make_purchase_lines(spark, baskets: dict[str, set[str]]):
    return table(
        spark,
        "achat",
        [
            {"num_facture": invoice_no, "ref": ref}
            for invoice_no, refs in baskets.items()
            for ref in [*refs, min(refs), "", None]
        ],
    )


@pytest.mark.parametrize("threshold", [0.8, 0.5, 1.0])
def test_finds_all_invoice_pairs_meeting_jaccard_threshold(
    spark, monkeypatch, threshold
):
    monkeypatch.setattr(similarity, "ROWS_PER_TILE", 4)
    random, products, baskets = Random(0), [f"P{i}" for i in range(150)], {}
    for size in [*range(4, 46), 90]:
        base_refs = random.sample(products, size - 1)
        for _ in range(5):
            sampled_refs = random.sample(
                base_refs, len(base_refs) - random.randint(0, size // 5)
            )
            baskets[f"N{random.random()}"] = {
                "hot",
                *sampled_refs,
                *random.sample(products, random.randint(0, 2)),
            }
    baskets |= {f"copy{i}": set("abcdef"[: 5 + i % 2]) for i in range(22)}
    suppliers = {
        invoice_no: random.choice(["A"] * 8 + ["B", None]) for invoice_no in baskets
    }

    expected = [
        (a, b, suppliers[a], jaccard)
        for a, b in combinations(sorted(baskets), 2)
        if suppliers[a]
        and suppliers[a] == suppliers[b]
        and min(len(baskets[a]), len(baskets[b])) >= 5
        if (jaccard := len(baskets[a] & baskets[b]) / len(baskets[a] | baskets[b]))
        >= threshold
    ]
    invoices_df = table(
        spark,
        "facture",
        [
            {"num_facture": invoice_no, "fournisseur": name}
            for invoice_no, name in suppliers.items()
        ],
    )
    assert_same_rows(
        similarity.find_similar_invoices(
            make_purchase_lines(spark, baskets), invoices_df, threshold
        ).collect(),
        expected,
    )


@pytest.mark.parametrize("long_baskets", [0, 3, 12])
def test_frequent_itemsets_are_exact_regardless_of_long_basket_count(
    spark, long_baskets
):
    random = Random(0)
    products = [f"P{i}" for i in range(22)]
    weights = [1 / (rank + 1) for rank in range(len(products))]
    baskets = {
        f"N{i}": set(random.choices(products, weights, k=random.randint(1, 7)))
        for i in range(400)
    }
    baskets |= {
        f"L{i}": set(random.sample(products, 22 - i // 2)) for i in range(long_baskets)
    }

    itemset_counts = Counter(
        refs
        for basket in baskets.values()
        for size in (2, 3, 4)
        for refs in combinations(sorted(basket), size)
    )
    expected = [
        (*(*refs, None, None)[:4], count, count / len(baskets))
        for refs, count in itemset_counts.items()
        if count >= 10
    ]
    assert_same_rows(
        product_sets.find_frequent_product_sets(
            make_purchase_lines(spark, baskets)
        ).collect(),
        expected,
    )


def test_min_support_count_scales_with_invoice_count(spark):
    baskets = {
        str(i): set("ab" if i < 4 else "cd" if i < 7 else "e") for i in range(31)
    }
    itemsets_df = product_sets.find_frequent_product_sets(
        make_purchase_lines(spark, baskets), min_invoices=2, one_in=10
    )
    assert collect_sorted_rows(itemsets_df, "ref_1", "ref_2", "invoice_count") == [
        ("a", "b", 4)
    ]
