"""Test the accuracy of sketch-based estimates against exact results."""

from datetime import date
from decimal import Decimal

import pytest

from shelfline.reports.estimates import (
    approx_basket_value_quantiles,
    approx_brand_overlap,
    approx_product_reach,
    product_reach_between,
)

MEMBER_LINES_SQL = """
    FROM sale_item JOIN (SELECT DISTINCT * FROM sale) USING (sale_id)
    SELECT DISTINCT *, date_trunc('month', sale_datetime)::DATE AS month
    WHERE quantity > 0 AND customer_id IS NOT NULL
"""


def test_quantiles_preserve_precision_for_large_amounts(spark, dataset):
    small, large, huge = map(
        Decimal, ["0.07", "99999999999999.99", "9999999999999999.99"]
    )
    sales = [
        {"sale_id": key, "store_id": key, "total_amount": amount}
        for key, amount in enumerate([small, large, huge])
    ]
    result_df = approx_basket_value_quantiles(spark, dataset(sale=sales)).orderBy(
        "store_id"
    )
    assert result_df.collect() == [
        (None, 3, large, huge, huge),
        (0, 1, small, small, small),
        (1, 1, large, large, large),
        (2, 1, huge, huge, huge),
    ]
