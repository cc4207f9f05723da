"""Display sort order for reports.

Reports are returned unsorted because a global sort requires a shuffle and downstream processing
would discard the order. Sorting is applied only when a report is published or displayed.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Sort columns per report; a leading minus means descending.
REPORT_SORT_COLUMNS = {
    "top_products_by_store": ["store_name", "ranking"],
    "top_products_by_region": ["province", "ranking"],
    "top_stores_by_sales": ["-total_sales"],
    "bought_together": ["-together_quantity"],
    "low_stock": ["store_name", "stock_quantity"],
    "open_purchase_orders": ["order_datetime"],
    "order_fulfillment": ["po_id", "product_name"],
    "supplier_prices": ["product_name", "supply_price"],
    "product_subclasses": ["product_id"],
    "reorder_candidates": ["store_name", "supplier_name", "product_name"],
    "supplier_brands": ["supplier_name", "brand_name"],
    "search_products": ["product_name", "store_name"],
    "product_availability": ["store_name"],
    "customer_purchase_history": ["-sale_datetime"],
    "store_inventory": ["product_name"],
    "supplier_orders": ["-order_datetime"],
}


def sort_report(report_name: str, df: DataFrame) -> DataFrame:
    """Apply the report's sort order, if any. ID columns break ties, which also reduces skew."""
    if report_name not in REPORT_SORT_COLUMNS:
        return df
    sort_columns = REPORT_SORT_COLUMNS[report_name]
    sort_exprs = [
        F.desc(name[1:]) if name.startswith("-") else F.asc(name)
        for name in sort_columns
    ]
    id_columns = [
        name for name in df.columns if name.endswith("_id") and name not in sort_columns
    ]
    return df.orderBy(*sort_exprs, *id_columns)
