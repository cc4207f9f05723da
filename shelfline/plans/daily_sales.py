"""Incremental daily sales per store, built from uploads with late-arriving and duplicate rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfline.functions.amounts import money_sum
from shelfline.functions.times import day_of
from shelfline.operators.joins import join_null_safe
from shelfline.scratch import materialize_with_metrics
from shelfline.sources.inbox import Inbox
from shelfline.sources.schema import TABLES
from shelfline.sources.warehouse import Append, Upsert, Warehouse

DAILY_SALES = "daily_store_sales"
# Sales merged so far, used to tell duplicates from late arrivals and keep member counts exact.
MERGED_SALES = "merged_sale"
STORE_DAY_KEY = ["store_id", "sale_date"]


def daily_store_sales_merge(
    spark: SparkSession, inbox: Inbox, target: str | None = None
) -> DataFrame:
    """Merge all unprocessed sales uploads, in any order, and return the daily sales table."""
    warehouse = Warehouse(spark, target)
    reader = spark.read.schema(TABLES["sale"].schema)
    empty_sales = _with_sale_date(spark.createDataFrame([], TABLES["sale"].schema))
    warehouse.declare(MERGED_SALES, empty_sales.schema)
    warehouse.declare(DAILY_SALES, _aggregate_daily_totals(empty_sales).schema)
    for name, path in inbox.uploads(spark, "sale").items():
        if (commit_marker := f"merged upload {name}") not in warehouse.notes:
            _merge_upload(warehouse, reader.parquet(path), commit_marker)
    return warehouse.read(DAILY_SALES)


def _merge_upload(warehouse: Warehouse, upload: DataFrame, commit_marker: str) -> None:
    """Append the upload's new sales and upsert totals for only the affected store-days.

    Merged sales are stored in date order, so filtering on the upload's dates enables data skipping.
    """
    sales, metrics = materialize_with_metrics(
        _with_sale_date(upload).dropDuplicates(["sale_id"]),
        days=F.collect_set(F.unix_date("sale_date")),
    )
    upload_dates = [F.date_from_unix_date(F.lit(day)) for day in metrics["days"]]
    existing = warehouse.read(MERGED_SALES).filter(
        F.col("sale_date").isin(upload_dates)
    )
    affected_keys = sales.select(STORE_DAY_KEY).distinct()
    affected = join_null_safe(existing, affected_keys, STORE_DAY_KEY, "left_semi")
    inserts = sales.join(existing, "sale_id", "left_anti")
    changes = {
        MERGED_SALES: Append(inserts.sortWithinPartitions("sale_date")),
        DAILY_SALES: Upsert(
            _aggregate_daily_totals(affected.unionByName(inserts)), STORE_DAY_KEY
        ),
    }
    warehouse.commit(changes, {commit_marker: True})


def _with_sale_date(sales: DataFrame) -> DataFrame:
    return sales.withColumn("sale_date", day_of("sale_datetime")).drop("sale_datetime")


def _aggregate_daily_totals(sales: DataFrame) -> DataFrame:
    return sales.groupBy(STORE_DAY_KEY).agg(
        F.count("*").alias("sale_count"),
        money_sum("total_amount").alias("total_sales"),
        F.count_if(F.col("customer_id").isNull()).alias("guest_sales"),
        F.count_distinct("customer_id").alias("member_count"),
    )
