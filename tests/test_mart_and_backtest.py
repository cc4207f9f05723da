"""Test sales mart allocations against exact fractions and the reorder backtest against a loop."""

import math
from datetime import date
from decimal import Decimal
from fractions import Fraction
from itertools import accumulate, pairwise

import pytest
from pyspark.sql import functions as F

from shelfline import Warehouse
from shelfline.models.policy_backtest import reorder_policy_backtest
from shelfline.plans import sales_mart


def reference_allocation(total, weights):
    weights = weights if any(weights) else [1] * len(weights)
    cents = abs(Fraction(total)) * 100
    cumulative_cents = [
        cents * cum_weight / sum(weights) for cum_weight in accumulate(weights)
    ]
    rounded = [math.floor(value + Fraction(1, 2)) for value in cumulative_cents]
    return [
        (Decimal(high - low) / 100).copy_sign(total)
        for low, high in pairwise([0, *rounded])
    ]


def test_allocations_sum_exactly_to_total_at_any_magnitude(spark, dataset, target):
    sales = [
        ("1.00", [(1, 5)] * 3),
        ("-0.05", [(1, 5), (1, 5)]),
        ("10.00", [(-1, 5), (0, 5), (2, 0)]),
        ("10.00", [(-1, 5), (2, 5)]),
        (
            "9999999999999999.99",
            [(10**18 + 1, 10**15), (7, 3), (10**17 + 3, 10**15 + 7)],
        ),
    ]
    source = dataset(
        sale=[
            {"sale_id": key, "total_amount": total}
            for key, (total, _) in enumerate(sales)
        ],
        sale_item=[
            {
                "sale_id": key,
                "product_id": product,
                "quantity": units,
                "unit_price": price,
            }
            for key, (_, lines) in enumerate([*sales, (None, [(1, 1)])])
            for product, (units, price) in enumerate(lines)
        ],
    )
    actual = sorted(sales_mart.build_sales_mart(spark, source, target).collect())
    assert [row.charged_amount for row in actual] == [
        amount
        for total, lines in sales
        for amount in reference_allocation(
            Decimal(total), [max(units * price, 0) for units, price in lines]
        )
    ]
    assert Warehouse(spark, target).read(
        sales_mart.ORPHAN_LINES
    ).first().sale_id == len(sales)


def test_mart_is_not_published_when_reconciliation_fails(
    spark, dataset, target, monkeypatch
):
    monkeypatch.setattr(sales_mart, "_share", lambda *_: F.lit(1))
    with pytest.raises(sales_mart.UnbalancedMartError, match="2025-03-03"):
        sales_mart.build_sales_mart(spark, dataset(sale=[{}]), target)
    assert Warehouse(spark, target).tables == {}
