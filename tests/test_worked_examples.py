"""Small test cases with expected results computed by hand, independently of the jobs and their SQL."""

from datetime import date, datetime, timedelta

import pytest

from shelfline.defaults import SNAPSHOT_TIME
from shelfline.jobs import JOBS
from tests.support.tables import make_basket_lines, make_id_rows, write_dataset


def days_ago(days):
    return SNAPSHOT_TIME - timedelta(days)


def rows(columns, *values):
    return [dict(zip(columns.split(), row)) for row in values]


def assert_rows(result_df, columns, expected):
    actual = sorted(map(tuple, result_df.select(columns.split()).collect()), key=str)
    assert len(actual) == len(expected)
    for row in expected:
        assert (
            tuple(pytest.approx(v) if isinstance(v, float) else v for v in row)
            in actual
        )


@pytest.fixture(scope="module")
def shop(tmp_path_factory):
    """Write a dataset with three stores, three products, two suppliers, four sales and four orders."""
    return write_dataset(
        tmp_path_factory.mktemp("shop"),
        chain_store=rows(
            "store_id province opening_time closing_time",
            (1, "North", "07:00", "22:00"),
            (2, "North", "22:00", "02:00"),
            (3, None, None, None),
        ),
        loyalty_member=make_id_rows("customer_id", 1, 2),
        product=[
            {"product_id": 1, "food_beverage": {"expiration_date": date(2025, 3, 31)}},
            {"product_id": 2, "daily_goods": {}, "health": {}},
            {"product_id": 3},
        ],
        wholesaler=rows("supplier_id brand_ids", (1, [1, 1, 9]), (2, [])),
        supplier_product=rows(
            "supplier_id product_id supply_price", (1, 1, 4), (2, 1, 6), (2, 2, 8)
        ),
        inventory=rows(
            "store_id product_id stock_quantity selling_price reorder_level reorder_quantity",
            (1, 1, 10, 10, 2, 5),
            (1, 2, 2, 20, 2, 5),
            (2, 1, 0, 11, 2, 5),
            (3, 1, -1, 110, 0, 5),
            (3, 3, 4, 30, 0, 5),
        ),
        sale=rows(
            "sale_id store_id customer_id sale_datetime total_amount",
            (1, 1, 1, days_ago(34.5), 40),
            (2, 1, 1, days_ago(6.5), 90),
            (3, 2, 2, days_ago(6.5), 100),
            (4, 3, None, days_ago(6.5), 7),
        )
        * 2,
        sale_item=rows(
            "sale_id product_id quantity unit_price",
            (1, 1, 2, 10),
            (1, 2, 1, 20),
            (2, 1, 5, 12),
            (2, 3, 1, 30),
            (3, 2, 4, 20),
            (9, 1, 1, 10),
        )
        * 2,
        purchase_order=rows(
            "po_id store_id supplier_id order_datetime status",
            (1, 1, 1, days_ago(72), "FULFILLED"),
            (2, 1, 1, days_ago(10), "ORDERED"),
            (3, 2, 2, days_ago(9), "ORDERED"),
            (4, 1, 2, days_ago(8), "CANCELLED"),
        ),
        purchase_order_item=rows(
            "po_id product_id order_quantity",
            (1, 1, 8),
            (2, 1, 6),
            (3, 1, 5),
            (4, 2, 5),
        ),
        stock_receipt_item=rows(
            "receipt_id po_id received_datetime received_quantity",
            (1, 1, days_ago(70), 9),
            (2, 2, days_ago(6), 1),
            (3, 2, days_ago(5), 3),
        )
        * 2,
    )


FEBRUARY = date(2025, 2, 1)
MARCH = date(2025, 3, 1)

# Job name -> (columns to compare, expected rows for the shop fixture).
EXPECTED_SHOP_RESULTS = {
    "top_products_by_region": (
        "province ranking product_id total_quantity",
        [("North", 1, 1, 7), ("North", 2, 2, 5), ("North", 3, 3, 1)],
    ),
    "sales_rollup": (
        "sale_month rollup_level province total_sales",
        [(FEBRUARY, level, "North", 40) for level in ("store", "city", "province")]
        + [(MARCH, level, None, 7) for level in ("store", "city", "province")]
        + [(MARCH, "store", "North", 90), (MARCH, "store", "North", 100)]
        + [(MARCH, "city", "North", 190), (MARCH, "province", "North", 190)]
        + [(FEBRUARY, "chain", None, 40), (MARCH, "chain", None, 197)],
    ),
    "product_margin": (
        "product_id sale_month revenue margin",
        [(1, FEBRUARY, 20, 12), (2, FEBRUARY, 20, 12)]
        + [(1, MARCH, 60, 40), (2, MARCH, 80, 48), (3, MARCH, 30, None)],
    ),
    "revenue_bridge": (
        "store_id earlier_revenue volume_effect price_effect gained_products lost_products",
        [(1, 40, 30, 10, 30, -20), (2, 0, 0, 0, 80, 0)],
    ),
    "abc_classes_by_store": (
        "store_id product_id abc_class",
        [(1, 1, "A"), (1, 3, "A"), (1, 2, "B"), (2, 2, "A")],
    ),
    "price_history": (
        "store_id product_id unit_price valid_to",
        [(1, 1, 10, days_ago(6.5)), (1, 1, 12, None)]
        + [(1, 2, 20, None), (1, 3, 30, None), (2, 2, 20, None)],
    ),
    "assortment_gaps": (
        "store_id product_id gap",
        [
            (1, 3, "not_listed"),
            (2, 1, "out_of_stock"),
            (2, 2, "not_listed"),
            (2, 3, "not_listed"),
        ],
    ),
    "bought_together_all": (
        "product_id ranking companion_id together_quantity",
        [(1, 1, 2, 1), (1, 2, 3, 1), (2, 1, 1, 2), (3, 1, 1, 5)],
    ),
    "customer_purchase_history": (
        "customer_id sale_id product_id total_amount",
        [(1, 1, 1, 40), (1, 1, 2, 40), (1, 2, 1, 90), (1, 2, 3, 90), (2, 3, 2, 100)],
    ),
    "member_rfm_scores": (
        "customer_id recency_days recency_score frequency_score monetary_score",
        [(1, 7, 1, 3, 3), (2, 7, 1, 1, 1)],
    ),
    "member_cohort_retention": (
        "cohort_week weeks_since retention",
        [
            (date(2025, 2, 17), 0, 1),
            (date(2025, 2, 17), 4, 1),
            (date(2025, 3, 17), 0, 1),
        ],
    ),
    "product_subclasses": (
        "product_id product_subclass",
        [(1, "FoodBeverageProduct"), (2, "DailyGoodsProduct"), (3, "GeneralProduct")],
    ),
    "product_availability": (
        "product_id stock_quantity",
        [(1, 10), (1, 0), (1, -1), (2, 2), (3, 4)],
    ),
    "store_inventory": (
        "store_id selling_price",
        [(1, 10), (1, 20), (2, 11), (3, 110), (3, 30)],
    ),
    "low_stock": ("store_id product_id", [(1, 2), (2, 1), (3, 1)]),
    "reorder_candidates": (
        "store_id product_id supplier_id",
        [(1, 2, 2), (2, 1, 1), (3, 1, 1)],
    ),
    "net_reorder_plan": (
        "store_id product_id on_order supplier_id",
        [(1, 2, 0, 2), (3, 1, 0, 1)],
    ),
    "reorder_level_proposal": (
        "store_id product_id daily_mean lead_days",
        [(1, 1, 7 / 56, 11 / 3), (1, 2, 1 / 56, None)]
        + [(2, 1, 0, 11 / 3), (3, 1, 0, 11 / 3), (3, 3, 0, None)],
    ),
    "stock_cover": (
        "store_id product_id days_of_cover is_dead",
        [(1, 1, 56, False), (1, 2, None, True)]
        + [(2, 1, None, False), (3, 1, None, False), (3, 3, None, True)],
    ),
    "inventory_valuation": (
        "store_id retail_value cost_value uncosted_units",
        [(1, 140, 56, 0), (2, 0, 0, 0), (3, 120, 0, 4)],
    ),
    "expiring_stock": ("store_id product_id days_left retail_value", [(1, 1, 7, 100)]),
    "stock_ledger": (
        "product_id units_received units_sold closing_stock",
        [
            (1, 9, 0, 13),
            (1, 0, 2, 11),
            (1, 0, 5, 6),
            (1, 1, 0, 7),
            (1, 3, 0, 10),
            (2, 0, 1, 2),
        ],
    ),
    "stock_aging": (
        "store_id product_id untraced_units stale_units oldest_days mean_days",
        [(1, 1, 0, 6, 70, 44.1), (1, 2, 2, 0, None, None), (3, 3, 4, 0, None, None)],
    ),
    "price_outliers": ("store_id selling_price typical_price", [(3, 110, 11)]),
    "open_purchase_orders": ("po_id", [(2,), (3,)]),
    "order_fulfillment": (
        "po_id received_quantity remaining_quantity",
        [(1, 9, -1), (2, 4, 2), (3, 0, 5), (4, 0, 5)],
    ),
    "supplier_orders": (
        "supplier_id po_id received_quantity",
        [(1, 1, 9), (1, 2, 4), (2, 3, 0), (2, 4, 0)],
    ),
    "supplier_prices": (
        "product_id supplier_id supply_price",
        [(1, 1, 4), (1, 2, 6), (2, 2, 8)],
    ),
    "supplier_brands": ("supplier_id brand_id", [(1, 1)]),
    "supplier_scorecard": (
        "supplier_id order_count fill_rate median_lead_hours",
        [(1, 2, 12 / 14, 72), (2, 1, 0, None)],
    ),
    "overdue_order_lines": (
        "po_id supplier_id outstanding_units waited_days usual_days",
        [(2, 1, 2, 10, 3), (3, 2, 5, 9, 3)],
    ),
    "procurement_overspend": (
        "store_id spend overspend",
        [(1, 32, 0), (1, 24, 0), (2, 30, 10)],
    ),
    "supplier_dependency": (
        "supplier_id sole_products revenue_at_risk switching_cost",
        [(1, 0, 0, 10), (2, 1, 80, 0)],
    ),
    "sale_total_reconciliation": (
        "sale_id finding difference",
        [(3, "mismatch", 20), (4, "no_lines", None), (9, "no_header", None)],
    ),
    "order_status_reconciliation": (
        "po_id derived_status outstanding_units",
        [(2, "PARTIAL", 2)],
    ),
    "receipt_exceptions": ("receipt_id finding", [(1, "over_delivery")]),
    "after_hours_sales": ("sale_id", [(3,)]),
}


@pytest.mark.parametrize("name", EXPECTED_SHOP_RESULTS)
def test_job_matches_hand_computed_results(spark, shop, name):
    assert_rows(JOBS[name](spark, shop), *EXPECTED_SHOP_RESULTS[name])


@pytest.fixture(scope="module")
def faulty_shop(tmp_path_factory):
    tea_category = {
        "category_id": 1,
        "category_name": "Tea",
        "parent_category_id": None,
    }
    return write_dataset(
        tmp_path_factory.mktemp("faulty"),
        chain_store=[{"store_name": None, "retailer": {"retailer_id": 1}}],
        loyalty_member=[{"consent_phone": "y", "consent_email": None}],
        product=rows(
            "product_id barcode categories",
            (1, "", [tea_category, tea_category]),
            (2, "", [tea_category | {"parent_category_id": 4}]),
            (3, None, [None]),
            (4, None, []),
        ),
        wholesaler=[{"brand_ids": [1, None, 2]}],
        inventory=[{"stock_quantity": 0, "selling_price": 0}],
        sale=[{"total_amount": None, "customer_id": None}] * 3,
        sale_item=[{"sale_id": 2, "discount_amount": -1}],
    )


EXPECTED_VIOLATIONS = {
    "check_not_null": [
        ("chain_store", "store_name", "1"),
        ("sale", "total_amount", "1"),
    ],
    "check_primary_keys": [("sale", "primary_key", "1")],
    "check_unique": [("product", "barcode", "1"), ("product", "barcode", "2")],
    "check_foreign_keys": [
        ("sale_item", "sale_id", "2:1"),
        ("product", "categories", "2"),
        ("wholesaler", "brand_ids", "1"),
    ],
    "check_domains": [
        ("loyalty_member", "consent_phone", "1"),
        ("inventory", "selling_price", "1:1"),
        ("sale_item", "discount_amount", "2:1"),
    ],
    "check_folded_relations": [
        ("chain_store", "null_name", "1"),
        ("product", "repeated", "1"),
        ("product", "conflict", "1"),
        ("product", "conflict", "2"),
        ("product", "null_id", "3"),
        ("product", "null_name", "3"),
        ("wholesaler", "null_id", "1"),
    ],
}


@pytest.mark.parametrize("name", EXPECTED_VIOLATIONS)
def test_each_audit_reports_only_its_own_violations(spark, faulty_shop, name):
    assert_rows(
        JOBS[name](spark, faulty_shop),
        "table_name rule row_key",
        EXPECTED_VIOLATIONS[name],
    )


def test_flags_long_store_sales_gaps_and_chain_wide_gaps(spark, dataset):
    zero_sales_days = {(3, age) for age in range(1, 61)} | {
        (store_id, 100) for store_id in (1, 2, 3)
    }
    active_days = {
        (store_id, age) for store_id in (1, 2, 3) for age in range(1, 141)
    } - zero_sales_days
    sales = [(1, 400), *sorted(active_days) * 20]
    source = dataset(
        chain_store=make_id_rows("store_id", 1, 2, 3, 4),
        sale=[
            {"sale_id": sale_id, "store_id": store_id, "sale_datetime": days_ago(age)}
            for sale_id, (store_id, age) in enumerate(sales)
        ],
    )
    zero_sales_days |= {(4, age) for age in range(1, 141)}
    expected = [
        (store_id, days_ago(age).date(), 0, 20) for store_id, age in zero_sales_days
    ]
    result_df = JOBS["unusual_store_days"](spark, source)
    assert_rows(result_df, "store_id sale_date sale_count expected_count", expected)


def test_flags_zero_sales_day_before_large_backfill(spark, dataset):
    active_days = {(store_id, age) for store_id in (1, 2) for age in range(1, 141)} - {
        (2, 120)
    }
    # The backfill raises both stores' means from 10 to 15, so a normal day has a factor of 2/3.
    sales = [*sorted(active_days) * 10, *[(1, 30)] * 700, *[(2, 30)] * 695]
    source = dataset(
        chain_store=make_id_rows("store_id", 1, 2),
        sale=[
            {"sale_id": sale_id, "store_id": store_id, "sale_datetime": days_ago(age)}
            for sale_id, (store_id, age) in enumerate(sales)
        ],
    )
    expected = [(2, days_ago(120).date(), 0, 10.0)]
    result_df = JOBS["unusual_store_days"](spark, source)
    assert_rows(result_df, "store_id sale_date sale_count expected_count", expected)


def test_phantom_stock_confidence_increases_with_days_without_sales(spark, dataset):
    gap_days = {1: 0, 2: 49, 3: 120}
    sales = [
        (product_id, gap + age)
        for product_id, gap in gap_days.items()
        for age in range(1, 29)
    ]
    source = dataset(
        inventory=make_id_rows("product_id", *gap_days),
        sale=[
            {"sale_id": sale_id, "sale_datetime": days_ago(age)}
            for sale_id, (_, age) in enumerate(sales, 1)
        ],
        sale_item=make_basket_lines(*[[product_id] for product_id, _ in sales]),
    )
    expected = [(2, 49, (28 / 77) ** 27), (3, 120, (28 / 148) ** 27)]
    assert_rows(
        JOBS["phantom_stock"](spark, source), "product_id silent_days chance", expected
    )


def test_flags_card_as_shared_when_used_in_two_provinces_within_minutes(spark, dataset):
    start = datetime(2025, 3, 1, 9)
    transactions = [(1, 1, 0), (1, 2, 15), (2, 1, 0), (2, 2, 16), (3, 1, 0), (3, 1, 1)]
    source = dataset(
        chain_store=rows("store_id province", (1, "North"), (2, "South")),
        sale=rows(
            "sale_id customer_id store_id sale_datetime",
            *[
                (sale_id, *txn[:2], start + timedelta(minutes=txn[2]))
                for sale_id, txn in enumerate(transactions)
            ],
        ),
    )
    assert_rows(JOBS["shared_cards"](spark, source), "customer_id hop_count", [(1, 1)])


def test_elasticity_is_minus_two_when_doubling_price_quarters_demand(spark, dataset):
    source = dataset(
        sale=rows(
            "sale_id sale_datetime", *[(week, days_ago(7 * week)) for week in range(8)]
        ),
        sale_item=rows(
            "sale_id quantity unit_price",
            *[(week, 2, 2) if week % 2 else (week, 8, 1) for week in range(8)],
        ),
    )
    assert_rows(
        JOBS["price_elasticity"](spark, source), "week_count elasticity", [(8, -2.0)]
    )


def test_association_rules_require_minimum_support_of_five_baskets(spark, dataset):
    source = dataset(
        sale_item=make_basket_lines(*[[1, 2]] * 5, *[[1, 3]] * 3, [3], [3])
    )
    assert_rows(
        JOBS["basket_association_rules"](spark, source),
        "antecedent_id consequent_id support confidence lift",
        [(1, 2, 0.5, 0.625, 1.25), (2, 1, 0.5, 1.0, 1.25)],
    )


def test_rollup_counts_product_once_per_ancestor_category(spark, dataset):
    root, child = rows("category_id parent_category_id", (1, None), (2, 1))
    source = dataset(
        product=rows(
            "product_id categories", (1, [root, child]), (2, [child]), (3, [root])
        ),
        sale_item=make_basket_lines([1, 2], [2, 3]) * 2,
    )
    assert_rows(
        JOBS["category_sales_rollup"](spark, source),
        "category_id product_count total_quantity revenue",
        [(1, 3, 4, 400), (2, 2, 3, 300)],
    )


def test_profile_includes_duplicates_and_does_not_count_empty_values_as_null(
    spark, faulty_shop
):
    counts = {
        row[:2]: row[2:] for row in JOBS["load_tables"](spark, faulty_shop).collect()
    }
    assert counts["sale", "total_amount"] == (3, 3)
    assert counts["product", "barcode"] == (4, 2)
    assert counts["product", "categories"] == (4, 0)


def test_new_ids_continue_from_max_id_ordered_by_timestamp_then_request_id(
    spark, dataset
):
    requests = [
        (1, days_ago(1), "purchase"),
        (3, days_ago(2), "purchase"),
        (2, days_ago(2), "purchase"),
    ]
    source = dataset(
        sale=make_id_rows("sale_id", 7),
        request_log=rows(
            "request_id ts request_type", *requests * 2, (4, days_ago(3), "PURCHASE")
        ),
    )
    assert_rows(
        JOBS["assign_ids"](spark, source),
        "request_id sale_id",
        [(2, 8), (3, 9), (1, 10)],
    )
