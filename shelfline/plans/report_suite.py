"""Publish the twelve standard reports together."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfline.operators.joins import union_all
from shelfline.reports import baskets, catalog, procurement, replenishment, sales, stock
from shelfline.reports.reading_order import sort_report
from shelfline.sources.dataset import Source, open_dataset
from shelfline.sources.editions import publish_results

STANDARD_REPORTS = [
    sales.top_products_by_store,
    sales.top_products_by_region,
    sales.top_stores_by_sales,
    sales.brand_head_to_head,
    baskets.bought_together,
    stock.low_stock,
    procurement.open_purchase_orders,
    procurement.order_fulfillment,
    procurement.supplier_prices,
    catalog.product_subclasses,
    replenishment.reorder_candidates,
    procurement.supplier_brands,
]


def run_report_suite(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Write each standard report in display order and return the row count per report.

    Each report is written as plain Parquet to `<target>/<report>`. All twelve read the same data
    snapshot and replace the previous output only after all are written.
    """
    data = open_dataset(spark, source)
    reports = {
        report.__name__: sort_report(report.__name__, report(spark, data))
        for report in STANDARD_REPORTS
    }
    # Cache the totals shared by both best-seller reports, the most expensive step in the suite.
    cached_totals = sales.get_units_by_store_product(data).persist()
    try:
        published = publish_results(spark, target, reports)
    finally:
        cached_totals.unpersist()
    return union_all(
        published[name].agg(
            F.lit(report_number).cast("bigint").alias("report_number"),
            F.lit(name).alias("report_name"),
            F.count("*").alias("row_count"),
        )
        for report_number, name in enumerate(reports, start=1)
    )
