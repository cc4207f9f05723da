"""Streaming jobs that apply the request feed to a working copy of the inventory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfline.scratch import checkpoint
from shelfline.sources.dataset import Dataset, open_working_copy
from shelfline.sources.inbox import Inbox
from shelfline.sources.schema import INVENTORY_KEY, TABLES
from shelfline.sources.warehouse import Append, Changes, Upsert, Warehouse
from shelfline.streaming.runner import run_stream
from shelfline.workflows.corrections import corrected_shelves, decide_corrections
from shelfline.workflows.requests import (
    CORRECTION,
    PROCESSING_ORDER,
    PURCHASE,
    has_type,
    is_accepted,
    get_latest_accepted,
    parse_requests,
)
from shelfline.workflows.timeline import closing_shelves, stock_timeline

DECISIONS_TABLE = "purchase_decision"
LAST_CORRECTIONS_TABLE = "last_correction"
REJECTED_CORRECTIONS_TABLE = "refused_correction"
ALERTS_TABLE = "low_stock_alert"

_REQUEST_SCHEMA = (
    "request_id bigint, ts timestamp_ntz, store_id bigint, product_id bigint"
)


def stream_purchases(
    spark: SparkSession, inbox: Inbox, source: str, target: str | None = None
) -> DataFrame:
    """Accept or reject purchases based on current stock. Batches must arrive in event-time order.

    Decisions are appended to `purchase_decision`. Returns the remaining stock and the accepted and
    rejected request counts for each inventory record.
    """
    warehouse = open_working_copy(spark, source, target)
    warehouse.declare(
        DECISIONS_TABLE,
        f"{_REQUEST_SCHEMA}, customer_id bigint, quantity bigint, outcome string",
    )

    def process_batch(batch_df: DataFrame) -> Changes:
        timeline = stock_timeline(_load_referenced_rows(warehouse, batch_df), batch_df)
        return {DECISIONS_TABLE: Append(timeline), **closing_shelves(timeline)}

    run_stream(
        warehouse,
        "purchases",
        inbox,
        _read_request_stream(spark, inbox, PURCHASE),
        process_batch,
    )
    count_conditions = {
        "accepted_count": is_accepted(),
        "refused_count": ~is_accepted(),
    }
    decision_counts = (
        warehouse.read(DECISIONS_TABLE)
        .groupBy(INVENTORY_KEY)
        .agg(
            *[
                F.count_if(condition).alias(name)
                for name, condition in count_conditions.items()
            ]
        )
    )
    inventory = warehouse.read("inventory").select(
        *INVENTORY_KEY, "stock_quantity", "last_updated"
    )
    return inventory.join(decision_counts, INVENTORY_KEY, "left").fillna(
        0, list(count_conditions)
    )


def stream_inventory_updates(
    spark: SparkSession, inbox: Inbox, source: str, target: str | None = None
) -> DataFrame:
    """Upsert the latest stock and price corrections by event time, regardless of arrival order.

    Invalid requests go to `refused_correction`. Returns inventory with the last applied request ID.
    """
    warehouse = open_working_copy(spark, source, target)
    warehouse.declare(LAST_CORRECTIONS_TABLE, _REQUEST_SCHEMA)
    warehouse.declare(
        REJECTED_CORRECTIONS_TABLE,
        f"{_REQUEST_SCHEMA}, quantity bigint, price bigint, outcome string",
    )

    def process_batch(batch_df: DataFrame) -> Changes:
        decisions = checkpoint(
            decide_corrections(_load_referenced_rows(warehouse, batch_df), batch_df)
        )
        sort_key = F.struct(*PROCESSING_ORDER)
        applied_sort_key = F.col("applied")
        last_applied = warehouse.read_touched(
            LAST_CORRECTIONS_TABLE, batch_df, INVENTORY_KEY
        )
        updates = checkpoint(
            get_latest_accepted(decisions, INVENTORY_KEY)
            .join(
                last_applied.select(*INVENTORY_KEY, sort_key.alias("applied")),
                INVENTORY_KEY,
                "left",
            )
            .filter(applied_sort_key.isNull() | (sort_key > applied_sort_key))
        )
        return {
            LAST_CORRECTIONS_TABLE: Upsert(updates, INVENTORY_KEY),
            REJECTED_CORRECTIONS_TABLE: Append(decisions.filter(~is_accepted())),
            **corrected_shelves(updates),
        }

    run_stream(
        warehouse,
        "inventory_updates",
        inbox,
        _read_request_stream(spark, inbox, CORRECTION),
        process_batch,
    )
    return (
        warehouse.read("inventory")
        .join(warehouse.read(LAST_CORRECTIONS_TABLE), INVENTORY_KEY, "left")
        .withColumnRenamed("request_id", "last_request_id")
        .select(
            *INVENTORY_KEY,
            "stock_quantity",
            "selling_price",
            "last_updated",
            "last_request_id",
        )
    )


def stream_low_stock_alerts(
    spark: SparkSession, inbox: Inbox, source: str, target: str | None = None
) -> DataFrame:
    """Emit an alert when a purchase or correction reduces stock to its reorder level or below.

    Alerts fire only when the threshold is crossed. Batches must arrive in event-time order.
    """
    warehouse = open_working_copy(spark, source, target)
    warehouse.declare(
        ALERTS_TABLE, f"{_REQUEST_SCHEMA}, stock_quantity bigint, reorder_level bigint"
    )

    def process_batch(batch_df: DataFrame) -> Changes:
        dataset = _load_referenced_rows(warehouse, batch_df)
        corrections = decide_corrections(dataset, batch_df.filter(has_type(CORRECTION)))
        timeline = stock_timeline(
            dataset, batch_df.filter(has_type(PURCHASE)), corrections
        )
        threshold = F.col("reorder_level")
        crossings = timeline.filter(
            (F.col("stock_before") > threshold) & (F.col("stock_after") <= threshold)
        )
        alerts = crossings.withColumnRenamed("stock_after", "stock_quantity")
        return {ALERTS_TABLE: Append(alerts), **closing_shelves(timeline)}

    requests = _read_request_stream(spark, inbox, PURCHASE, CORRECTION)
    run_stream(warehouse, "low_stock_alerts", inbox, requests, process_batch)
    return warehouse.read(ALERTS_TABLE)


def _read_request_stream(
    spark: SparkSession, inbox: Inbox, *request_types: str
) -> DataFrame:
    request_log = inbox.stream(spark, "request_log", where=has_type(*request_types))
    return parse_requests(request_log, request_types)


def _load_referenced_rows(warehouse: Warehouse, requests: DataFrame) -> Dataset:
    """Return a dataset limited to the inventory and member rows referenced by the requests."""
    return Dataset(
        lambda name: checkpoint(
            warehouse.read_touched(name, requests, TABLES[name].key)
        )
    )
