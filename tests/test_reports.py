"""Test report parameters and edge cases against hand-calculated results."""

from decimal import Decimal

import pytest

from shelfline import Dataset
from shelfline.reports.baskets import bought_together
from shelfline.reports.catalog import (
    product_detail,
    search_products,
    search_request_results,
)
from shelfline.reports.replenishment import stock_transfer_plan
from shelfline.reports.sales import (
    brand_head_to_head,
    top_products_by_store,
    top_stores_by_sales,
)
from tests.support.tables import make_basket_lines, make_id_rows


def test_same_name_products_rank_separately_with_ties_broken_by_lowest_id(
    spark, dataset
):
    source = dataset(
        chain_store=[{}],
        product=make_id_rows("product_id", 7, 8, 9),
        sale=[{}],
        sale_item=make_basket_lines([9, 8, 7]),
    )
    top_products_df = top_products_by_store(spark, source, limit=2).select(
        "ranking", "product_id"
    )
    assert sorted(top_products_df.collect()) == [(1, 7), (2, 8)]


def test_revenue_is_the_exact_sum_of_header_totals(spark, dataset):
    sales = [{"sale_id": sale_id, "total_amount": "0.10"} for sale_id in range(10)]
    source = dataset(chain_store=[{}], sale=sales, sale_item=[{"unit_price": 999}])
    repartitioned = Dataset(
        lambda name: spark.read.parquet(f"{source}/{name}.parquet").repartition(3)
    )
    assert top_stores_by_sales(spark, repartitioned).first().total_sales == Decimal(
        "1.00"
    )


def test_head_to_head_groups_brands_by_name_and_excludes_ties(spark, dataset):
    source = dataset(
        chain_store=make_id_rows("store_id", 1, 2),
        product=[
            {"product_id": key, "brand": {"brand_id": key, "brand_name": name}}
            for key, name in ((1, "New"), (2, "New"), (3, "Old"))
        ],
        sale=[{"sale_id": key, "store_id": key} for key in (1, 2)],
        sale_item=make_basket_lines([1, 2, 3], [1, 3]),
    )
    pairs = [("New", "Old"), ("Old", "New"), ("New", "Absent"), ("New", "New")]
    assert [brand_head_to_head(spark, source, *pair).first()[0] for pair in pairs] == [
        1,
        0,
        2,
        0,
    ]


def test_co_purchased_product_counts_once_per_matching_line(spark, dataset):
    names = {1: "milk A", 2: "MILK B", 3: "bread"}
    source = dataset(
        product=[
            {"product_id": key, "product_name": name} for key, name in names.items()
        ],
        sale_item=[
            {"product_id": key, "quantity": units}
            for key, units in zip(names, (1, 1, 3))
        ],
    )
    actual = bought_together(spark, source).collect()
    assert actual == [(3, "bread", 6), (1, "milk A", 1), (2, "MILK B", 1)]


def test_categories_are_deduplicated_and_sorted_by_id(spark, dataset):
    entries = [
        (2, "Tea"),
        (1, "Warm"),
        (2, "Tea"),
        (3, "Tea"),
        (None, "Odd"),
        (4, None),
    ]
    categories = [{"category_id": key, "category_name": name} for key, name in entries]
    source = dataset(
        product=[{"categories": categories}, {"product_id": 2, "categories": []}]
    )
    details_df = product_detail(spark, source).select("product_id", "categories")
    assert sorted(details_df.collect()) == [(1, "Warm, Tea, Tea"), (2, None)]


def test_single_and_bulk_keyword_search_are_consistent(spark, dataset):
    names = [
        "KF94",
        "a\\b",
        "Éclair",
        "바나나 우유",
        "x\ny",
        "x😀y",
        "(a+)",
        "a" * 3000 + "end",
    ]
    matches = {
        "kf": ["KF94"],
        "a\\b": ["a\\b"],
        "éclair": [],
        "우유": ["바나나 우유"],
        "x_y": ["x\ny", "x😀y"],
        "😀y": ["x😀y"],
        "(a+": ["(a+)"],
        "9%f": [],
        "": names,
        "%_______%": names[-1:],
        "aaa%" * 40 + "END": names[-1:],
        "aaa%" * 40 + "end_": [],
    }
    source = dataset(
        chain_store=[{}],
        product=[
            {"product_id": key, "product_name": name} for key, name in enumerate(names)
        ],
        inventory=make_id_rows("product_id", *range(len(names))),
        request_log=[
            {"request_id": key, "request_type": "search", "search_text": keyword}
            for key, keyword in enumerate(matches)
        ],
    )
    for keyword, expected in matches.items():
        actual = sorted(search_products(spark, source, keyword).collect())
        assert [row.product_name for row in actual] == expected
    counts_df = search_request_results(spark, source).select(
        "search_text", "product_count"
    )
    assert dict(counts_df.collect()) == {
        keyword: len(hits) for keyword, hits in matches.items()
    }


def test_bulk_search_handles_very_long_keywords(spark, dataset):
    # These synthetic keywords simulate a stuck keyboard key.
    expected_counts = {"_" * 200_000: 0, "a%" * 100_000: 0, "%" * 200_000: 1}
    source = dataset(
        chain_store=[{}],
        product=[{}],
        inventory=[{}],
        request_log=[
            {"request_id": key, "request_type": "search", "search_text": keyword}
            for key, keyword in enumerate(expected_counts)
        ],
    )
    counts_df = search_request_results(spark, source).select(
        "search_text", "product_count"
    )
    assert dict(counts_df.collect()) == expected_counts


def test_transfers_fill_shortfalls_sequentially(spark, dataset):
    policy = {"reorder_level": 2, "reorder_quantity": 10}
    stock = {1: 0, 2: 16, 3: 2, 4: 18, 5: 12, 6: 15, 7: 1}
    source = dataset(
        chain_store=[{"store_id": key, "province": "North"} for key in stock],
        inventory=[
            {"store_id": key, "stock_quantity": stock[key]} | policy for key in stock
        ],
    )
    plan_df = stock_transfer_plan(spark, source).select(
        "from_store_id", "to_store_id", "quantity"
    )
    assert sorted(plan_df.collect()) == [(2, 1, 4), (4, 1, 6), (6, 3, 3)]
