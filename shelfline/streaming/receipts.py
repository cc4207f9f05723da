"""Streaming job for the goods receipt feed. Rows may arrive out of order."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfline.functions.amounts import sum_or_zero
from shelfline.operators.joins import filter_by_batch_keys
from shelfline.operators.ordering import SortedGroups
from shelfline.scratch import checkpoint
from shelfline.sources.dataset import Dataset, Source, open_dataset
from shelfline.sources.inbox import Inbox
from shelfline.sources.schema import ORDER_LINE_KEY
from shelfline.sources.warehouse import Append, Changes, Upsert, Warehouse
from shelfline.streaming.runner import run_stream

ARRIVALS_TABLE = "order_line_arrival"
PROGRESS_TABLE = "order_progress"


def stream_order_completion(
    spark: SparkSession, inbox: Inbox, source: Source, target: str | None = None
) -> DataFrame:
    """Track each order's received quantities and completion time, regardless of its status.

    A late receipt can move the completion time earlier, so each batch recomputes the affected
    orders from their full receipt history. Only lines and receipts with a positive quantity count.
    """
    warehouse = Warehouse(spark, target)
    receipts = inbox.stream(
        spark, "stock_receipt_item", where=F.col("received_quantity") > 0
    )
    warehouse.declare(ARRIVALS_TABLE, receipts.schema)
    warehouse.declare(
        PROGRESS_TABLE,
        "po_id bigint, line_count bigint, complete_lines bigint, received_units bigint,"
        " completed_at timestamp_ntz",
    )

    def process_batch(batch_df: DataFrame) -> Changes:
        dataset = open_dataset(spark, source)
        lines = filter_by_batch_keys(
            batch_df, _get_positive_order_lines(dataset), ["po_id"]
        )
        lines = checkpoint(dataset.around(batch_df).known(lines, "purchase_order"))
        history = batch_df.unionByName(
            warehouse.read_touched(ARRIVALS_TABLE, batch_df, ["po_id"])
        )
        return {
            ARRIVALS_TABLE: Append(batch_df, order=["po_id"]),
            PROGRESS_TABLE: Upsert(_compute_order_progress(lines, history), ["po_id"]),
        }

    run_stream(warehouse, "order_completion", inbox, receipts, process_batch)
    dataset = open_dataset(spark, source)
    orders = (
        _get_positive_order_lines(dataset)
        .groupBy("po_id")
        .agg(F.count("*").alias("line_count"))
    )
    return (
        dataset.known(orders, "purchase_order")
        .join(warehouse.read(PROGRESS_TABLE).drop("line_count"), "po_id", "left")
        .fillna(0, ["complete_lines", "received_units"])
    )


def _get_positive_order_lines(dataset: Dataset) -> DataFrame:
    return dataset.table("purchase_order_item", where=F.col("order_quantity") > 0)


def _compute_order_progress(lines: DataFrame, receipts: DataFrame) -> DataFrame:
    matched_receipts = receipts.join(lines, ORDER_LINE_KEY)
    is_complete = F.col("so_far") >= F.col("order_quantity")
    line_progress = (
        SortedGroups.of(
            matched_receipts, ORDER_LINE_KEY, ["received_datetime", "receipt_id"]
        )
        .with_running_sum("so_far", F.col("received_quantity"))
        .rows.groupBy(ORDER_LINE_KEY)
        .agg(
            F.sum("received_quantity").alias("units"),
            F.min(F.when(is_complete, F.col("received_datetime"))).alias("completed"),
        )
    )
    return (
        lines.join(line_progress, ORDER_LINE_KEY, "left")
        .groupBy("po_id")
        .agg(
            F.count("*").alias("line_count"),
            F.count("completed").alias("complete_lines"),
            sum_or_zero("units").alias("received_units"),
            F.when(F.count("completed") == F.count("*"), F.max("completed")).alias(
                "completed_at"
            ),
        )
    )
