"""Streaming jobs for point-of-sale feeds of sales and line items. Rows may arrive out of order."""

from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from shelfline.functions.amounts import money_sum
from shelfline.functions.times import day_of, hour_start, week_start
from shelfline.operators.joins import flag_known_ids, flag_matches, union_all
from shelfline.reports.sales import rank_best_sellers
from shelfline.scratch import checkpoint
from shelfline.sources import facts
from shelfline.sources.dataset import Dataset, Source, open_dataset
from shelfline.sources.inbox import Inbox
from shelfline.sources.schema import TEXT
from shelfline.sources.warehouse import Append, Changes, Upsert, Warehouse, key_bounds
from shelfline.streaming.runner import run_stream

REJECTED_SALES_TABLE = "refused_sale"
HOURLY_SALES_TABLE = "hourly_store_sales"
SALE_WEEKS_TABLE = "sale_week"
PENDING_LINES_TABLE = "waiting_sale_item"
WEEKLY_UNITS_TABLE = "weekly_province_units"
WEEKLY_BEST_SELLERS_TABLE = "weekly_best_sellers"
VISITS_TABLE = "member_visit"

PROVINCE_WEEK_KEY = ["province", "week_start"]
VISITOR_KEY = ["customer_id", "store_id"]


def stream_sale_ingest(
    spark: SparkSession, inbox: Inbox, source: Source, target: str | None = None
) -> DataFrame:
    """Write deduplicated valid sales to `sale` and invalid ones, with a reason, to `refused_sale`.

    Stores and members are reloaded from `source` for every batch. Returns the sale count and total
    amount per day and outcome.
    """
    warehouse = Warehouse(spark, target)
    sales = inbox.stream(spark, "sale")
    warehouse.declare("sale", sales.schema)
    warehouse.declare(
        REJECTED_SALES_TABLE, sales.withColumn("outcome", F.lit(None).cast(TEXT)).schema
    )

    def process_batch(batch_df: DataFrame) -> Changes:
        validated_sales = checkpoint(
            _validate_sales(open_dataset(spark, source).around(batch_df), batch_df)
        )
        is_valid = F.col("outcome") == "stored"
        return {
            "sale": Append(validated_sales.filter(is_valid)),
            REJECTED_SALES_TABLE: Append(validated_sales.filter(~is_valid)),
        }

    run_stream(warehouse, "sale_ingest", inbox, sales, process_batch)
    return (
        warehouse.read("sale")
        .withColumn("outcome", F.lit("stored"))
        .unionByName(warehouse.read(REJECTED_SALES_TABLE))
        .groupBy(day_of("sale_datetime").alias("sale_date"), "outcome")
        .agg(
            F.count("*").alias("sale_count"),
            money_sum("total_amount").alias("total_sales"),
        )
    )


def stream_hourly_store_sales(
    spark: SparkSession, inbox: Inbox, target: str | None = None
) -> DataFrame:
    """Maintain sale counts and revenue per store and event-time hour, including late sales."""
    warehouse = Warehouse(spark, target)
    hourly_sales = (
        inbox.stream(spark, "sale", unused=["customer_id"])
        .groupBy("store_id", hour_start("sale_datetime").alias("hour_start"))
        .agg(
            F.count("*").alias("sale_count"),
            money_sum("total_amount").alias("total_sales"),
            F.max("total_amount").alias("largest_sale"),
        )
    )
    warehouse.declare(HOURLY_SALES_TABLE, hourly_sales.schema)

    def process_batch(batch_df: DataFrame) -> Changes:
        return {HOURLY_SALES_TABLE: Upsert(batch_df, ["store_id", "hour_start"])}

    run_stream(
        warehouse,
        "hourly_store_sales",
        inbox,
        hourly_sales,
        process_batch,
        output_mode="update",
    )
    return warehouse.read(HOURLY_SALES_TABLE)


def stream_weekly_best_sellers(
    spark: SparkSession,
    inbox: Inbox,
    source: Source,
    target: str | None = None,
    limit: int = 20,
) -> DataFrame:
    """Maintain weekly best sellers per province from the separate sale and line item feeds.

    Lines that arrive before their sale are buffered in a table and joined when it arrives, because
    a stream-stream join without a watermark would keep every line in state indefinitely. Each batch
    adds its units to the stored totals and re-ranks only the affected province-weeks.
    """
    sales = inbox.stream(spark, "sale", unused=["total_amount", "customer_id"]).select(
        "sale_id", "store_id", week_start("sale_datetime").alias("week_start")
    )
    lines = inbox.stream(spark, "sale_item", unused=["unit_price", "discount_amount"])
    warehouse = Warehouse(spark, target)
    warehouse.declare(SALE_WEEKS_TABLE, sales.schema)
    warehouse.declare(PENDING_LINES_TABLE, lines.schema)
    key_ddl = "province string, week_start date"
    units_ddl = "product_id bigint, total_quantity bigint"
    warehouse.declare(WEEKLY_UNITS_TABLE, f"{key_ddl}, {units_ddl}")
    warehouse.declare(
        WEEKLY_BEST_SELLERS_TABLE, f"{key_ddl}, ranking bigint, {units_ddl}"
    )
    is_line = F.col("product_id").isNotNull()
    bounds = {
        "sale_bounds": key_bounds("sale_id", among=~is_line),
        "line_bounds": key_bounds("sale_id", among=is_line),
    }

    def process_batch(
        batch_df: DataFrame, sale_bounds: Row, line_bounds: Row
    ) -> Changes:
        new_sales = batch_df.filter(~is_line).select(sales.columns)
        new_lines = batch_df.filter(is_line).select(lines.columns)
        # Each sale arrives only once, so its pending lines are never double-counted.
        pending_lines = warehouse.read_touched(
            PENDING_LINES_TABLE, new_sales, ["sale_id"], [sale_bounds]
        )
        existing_sales = warehouse.read_touched(
            SALE_WEEKS_TABLE, new_lines, ["sale_id"], [line_bounds]
        )
        candidate_lines = new_lines.unionByName(pending_lines)
        joined_lines = checkpoint(
            candidate_lines.join(
                new_sales.unionByName(existing_sales), "sale_id", "left"
            )
        )
        totals = _compute_weekly_totals(
            open_dataset(spark, source), joined_lines, warehouse
        )
        return {
            SALE_WEEKS_TABLE: Append(new_sales, order=["sale_id"]),
            PENDING_LINES_TABLE: Append(
                joined_lines.filter(F.isnull("week_start")), order=["sale_id"]
            ),
            WEEKLY_UNITS_TABLE: Upsert(totals, PROVINCE_WEEK_KEY),
            WEEKLY_BEST_SELLERS_TABLE: Upsert(
                rank_best_sellers(totals, PROVINCE_WEEK_KEY, limit), PROVINCE_WEEK_KEY
            ),
        }

    combined_stream = union_all([sales, lines])
    run_stream(
        warehouse,
        "weekly_best_sellers",
        inbox,
        combined_stream,
        process_batch,
        measures=bounds,
    )
    return warehouse.read(WEEKLY_BEST_SELLERS_TABLE)


def stream_member_visits(
    spark: SparkSession, inbox: Inbox, target: str | None = None, gap_minutes: int = 30
) -> DataFrame:
    """Sessionize sales into visits per member and store, splitting on gaps over `gap_minutes`.

    A late sale may extend a visit or merge two. Sales are pre-aggregated into `gap_minutes` time
    buckets, so even a hot customer key contributes at most one row per bucket to the merge.
    """
    warehouse = Warehouse(spark, target)
    has_visitor_key = F.col("customer_id").isNotNull() & F.col("store_id").isNotNull()
    sales = inbox.stream(spark, "sale", where=has_visitor_key)
    warehouse.declare(
        VISITS_TABLE, _aggregate_visits_by_time_bucket(sales, gap_minutes).schema
    )

    def process_batch(batch_df: DataFrame) -> Changes:
        buckets = _aggregate_visits_by_time_bucket(batch_df, gap_minutes)
        partial_visits = buckets.unionByName(
            warehouse.read_touched(VISITS_TABLE, batch_df, VISITOR_KEY)
        )
        return {
            VISITS_TABLE: Upsert(
                _merge_visits(partial_visits, gap_minutes), VISITOR_KEY
            )
        }

    run_stream(warehouse, "member_visits", inbox, sales, process_batch)
    return warehouse.read(VISITS_TABLE)


def _validate_sales(dataset: Dataset, sales: DataFrame) -> DataFrame:
    outcome = (
        F.when(
            F.col("store_id").isNull() | F.col("total_amount").isNull(), "missing_value"
        )
        .when(F.col("total_amount") < 0, "negative_total")
        .when(~F.col("has_store"), "unknown_store")
        .when(
            F.col("customer_id").isNotNull() & ~F.col("has_member"), "unknown_customer"
        )
        .otherwise("stored")
    )
    flagged = flag_matches(sales, dataset.keys("chain_store"), "has_store")
    flagged = flag_known_ids(
        flagged, dataset.keys("loyalty_member"), "has_member", ["sale_id"]
    )
    return flagged.select(*sales.columns, outcome.alias("outcome"))


def _compute_weekly_totals(
    dataset: Dataset, lines: DataFrame, warehouse: Warehouse
) -> DataFrame:
    """Return updated totals for all products in the province-weeks affected by `lines`."""
    increments = checkpoint(
        dataset.known(lines, "product")
        .join(facts.get_store_provinces(dataset), "store_id")
        .groupBy(*PROVINCE_WEEK_KEY, "product_id")
        .agg(F.sum("quantity").alias("total_quantity"))
    )
    return checkpoint(
        increments.unionByName(
            warehouse.read_touched(WEEKLY_UNITS_TABLE, increments, PROVINCE_WEEK_KEY)
        )
        .groupBy(*PROVINCE_WEEK_KEY, "product_id")
        .agg(F.sum("total_quantity").alias("total_quantity"))
    )


def _aggregate_visits_by_time_bucket(sales: DataFrame, gap_minutes: int) -> DataFrame:
    minute_of_day = F.hour("sale_datetime") * 60 + F.minute("sale_datetime")
    bucket_columns = {
        "day": day_of("sale_datetime"),
        "slot": F.floor(minute_of_day / gap_minutes),
    }
    return (
        sales.withColumns(bucket_columns)
        .groupBy(*VISITOR_KEY, *bucket_columns)
        .agg(
            F.min("sale_datetime").alias("visit_start"),
            F.max("sale_datetime").alias("visit_end"),
            F.count("*").alias("sale_count"),
            money_sum("total_amount").alias("total_spend"),
        )
        .drop(*bucket_columns)
    )


def _merge_visits(partial_visits: DataFrame, gap_minutes: int) -> DataFrame:
    window = Window.partitionBy(VISITOR_KEY).orderBy("visit_start")
    max_prior_end = F.max("visit_end").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_visit = F.col("visit_start") > max_prior_end + F.make_dt_interval(
        mins=F.lit(gap_minutes)
    )
    return (
        partial_visits.withColumn("after_gap", is_new_visit)
        .withColumn("visit", F.count_if("after_gap").over(window))
        .groupBy(*VISITOR_KEY, "visit")
        .agg(
            F.min("visit_start").alias("visit_start"),
            F.max("visit_end").alias("visit_end"),
            F.sum("sale_count").alias("sale_count"),
            money_sum("total_spend").alias("total_spend"),
        )
        .drop("visit")
    )
