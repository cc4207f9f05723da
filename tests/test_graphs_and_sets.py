"""Test graph, itemset and similarity reports against brute-force reference implementations."""

import random
from collections import Counter
from itertools import combinations, permutations

import numpy as np
import pytest

from shelfline.operators import itemsets, similarity
from shelfline.reports.baskets import (
    bought_together_all,
    frequent_product_sets,
    product_basket_centrality,
)
from shelfline.reports.members import member_identity_clusters
from shelfline.reports.stock import similar_store_ranges
from tests.support.compare import run_sql
from tests.support.tables import make_basket_lines, make_id_rows


def test_identity_clusters_handle_long_chains_and_skewed_contacts(spark, dataset):
    # All contact details are synthetic.
    ids = random.Random(0).sample(range(-50, 10**12), 400)
    chain_ids = ids[:150]
    shared_email_ids = ids[150:390]
    isolated_ids = ids[390:]
    members = [
        {
            "customer_id": member_id,
            "customer_phone": f"+1 ({i // 2})" if i % 2 else f"1-{i // 2}",
            "customer_email": (
                f" M{(i + 1) // 2}@A.example" if i % 2 else f"m{i // 2}@a.example"
            ),
        }
        for i, member_id in enumerate(chain_ids)
    ]
    members += [
        {"customer_id": member_id, "customer_email": "desk@a.example"}
        for member_id in shared_email_ids
    ]
    invalid_contacts = [
        ("000-00", "none"),
        ("", " "),
        ("１２", None),
        (None, ""),
        ("none", "a.example"),
    ]
    members += [
        {"customer_id": member_id, "customer_phone": phone, "customer_email": email}
        for member_id, (phone, email) in zip(isolated_ids, invalid_contacts * 2)
    ]
    clusters = [
        chain_ids,
        shared_email_ids,
        *([member_id] for member_id in isolated_ids),
    ]
    actual = member_identity_clusters(spark, dataset(loyalty_member=members)).collect()
    assert sorted(actual) == sorted(
        (member_id, min(cluster), len(cluster))
        for cluster in clusters
        for member_id in cluster
    )


def test_frequent_itemsets_match_brute_force(spark, dataset):
    rng = random.Random(0)
    baskets = [rng.sample(range(14), rng.randint(1, 4)) for _ in range(150)]
    baskets += [range(3, 9)] * 5 + [range(20, 24)] * 4 + [range(14)]
    lines = make_basket_lines(*baskets)
    lines += lines[::7] + [
        {"sale_id": 999, "product_id": key, "quantity": 0} for key in (20, 21)
    ]
    support_counts = Counter(
        itemset
        for basket in baskets
        for size in range(2, len(basket) + 1)
        for itemset in combinations(sorted(basket), size)
    )
    actual = frequent_product_sets(spark, dataset(sale_item=lines)).collect()
    assert sorted(actual) == sorted(
        (list(itemset), len(itemset), count)
        for itemset, count in support_counts.items()
        if count >= 5
    )


@pytest.mark.parametrize("largest_quantity", [9, 2**56])
def test_pair_counts_for_long_and_short_baskets(
    spark, dataset, monkeypatch, largest_quantity
):
    monkeypatch.setattr(itemsets, "CELLS_IN_MEMORY", 500)
    rng = random.Random(0)
    threshold = itemsets.LONG_BASKET_THRESHOLD
    products = range(-20, 180)
    baskets = [
        rng.sample(products, size)
        for size in (1, 2, threshold - 1, threshold, threshold + 1, 150, 200)
    ]
    lines = [
        line | {"quantity": rng.randint(-2, largest_quantity)}
        for line in make_basket_lines(*baskets)
    ]
    quantities = {
        (line["sale_id"], line["product_id"]): line["quantity"] for line in lines
    }
    pair_counts, pair_units = Counter(), Counter()
    for sale_id, basket in enumerate(baskets, start=1):
        for pair in permutations(basket, 2):
            pair_counts[pair] += 1
            pair_units[pair] += quantities[sale_id, pair[1]]

    source = dataset(sale_item=lines * 2, product=make_id_rows("product_id", *products))
    actual = bought_together_all(spark, source, limit=1000).drop("ranking").collect()
    assert sorted(actual) == sorted(
        (*pair, pair_units[pair], pair_counts[pair]) for pair in pair_counts
    )


def test_centrality_matches_exact_pagerank(spark, dataset):
    rng = random.Random(0)
    baskets = [{0, *rng.sample(range(20), 2)} for _ in range(200)] + [[20, 21], [22]]
    source = dataset(
        sale_item=make_basket_lines(*baskets),
        product=make_id_rows("product_id", *range(23)),
    )
    weights = np.zeros((22, 22))
    for basket in baskets:
        for pair in permutations(basket, 2):
            weights[pair] += 1
    scores = np.linalg.solve(
        np.eye(22) - 0.85 * weights / weights.sum(0), np.full(22, 0.15 / 22)
    )

    actual = sorted(product_basket_centrality(spark, source).collect())
    assert [row.neighbour_count for row in actual] == list((weights > 0).sum(0))
    assert [row.total_weight for row in actual] == list(weights.sum(0))
    assert [row.score for row in actual] == pytest.approx(scores, rel=1e-3)


def test_similar_ranges_with_identical_stores_across_tiles(spark, dataset, monkeypatch):
    monkeypatch.setattr(similarity, "TILE_SIZE", 3)
    monkeypatch.setattr(similarity, "ITEMS_PER_CHUNK", 16)
    assortments = [set(range(50))] * 8 + [
        set(range(shift, 50 + shift)) for shift in range(1, 6)
    ]
    assortments += [set(range(2, 51))] * 4 + [set(range(40, 90)), {10**12}]
    source = dataset(
        chain_store=make_id_rows("store_id", *range(len(assortments))),
        inventory=[
            {"store_id": store, "product_id": product}
            for store, products in enumerate([*assortments, set(range(50))])
            for product in products
        ],
    )
    expected = [
        (
            store_a,
            store_b,
            len(items_a & items_b),
            len(items_a & items_b) / len(items_a | items_b),
        )
        for (store_a, items_a), (store_b, items_b) in combinations(
            enumerate(assortments), 2
        )
    ]
    actual = similar_store_ranges(spark, source).collect()
    assert sorted(actual) == [pair for pair in expected if pair[3] >= 0.6]


def test_similar_ranges_have_high_recall_on_sample_data(spark, sample_data):
    exact_pairs_sql = """
        WITH listed AS (
            SELECT *, count(*) OVER (PARTITION BY store_id) AS size
            FROM inventory SEMI JOIN chain_store USING (store_id)
        )
        SELECT a.store_id AS a, b.store_id AS b, count(*) AS shared
        FROM listed a JOIN listed b ON a.product_id = b.product_id AND a.store_id < b.store_id
        GROUP BY a.store_id, b.store_id, a.size, b.size
        HAVING 5 * shared >= 3 * (a.size + b.size - shared)
    """
    expected = {
        tuple(row.values()) for row in run_sql(sample_data(0.1), exact_pairs_sql)
    }
    actual = {
        tuple(row[:3])
        for row in similar_store_ranges(spark, sample_data(0.1)).collect()
    }
    assert actual <= expected and len(actual) >= 0.98 * len(expected)
