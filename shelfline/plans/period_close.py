"""Close a trading period in resumable stages."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from shelfline import defaults
from shelfline.sources.dataset import open_dataset, open_working_copy
from shelfline.sources.warehouse import Warehouse
from shelfline.workflows.corrections import CORRECTIONS
from shelfline.workflows.deliveries import DELIVERIES
from shelfline.workflows.purchases import PURCHASES
from shelfline.workflows.reorders import run_scheduled_reorder

REQUEST_STAGES = [CORRECTIONS, DELIVERIES, PURCHASES]


def close_and_reorder(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    run_time: datetime = defaults.PERIOD_END,
) -> DataFrame:
    """Apply all corrections, deliveries and purchases in that order, then reorder low stock.

    Each stage is committed to a staging area inside `target`, so a rerun resumes at the first
    incomplete stage. Readers of `target` see no changes until all stages finish. Returns the new
    order lines.
    """
    warehouse = open_working_copy(spark, source, target)
    period_key = f"close-{run_time:%Y%m%dT%H%M%S}"
    if period_key not in warehouse.notes:
        staging = _open_staging(warehouse, period_key)
        request_log = open_dataset(spark, source).raw("request_log")
        for stage in REQUEST_STAGES:
            if (checkpoint_key := f"{period_key} {stage.name}") not in staging.notes:
                staging.commit(
                    stage.changes(staging, request_log), {checkpoint_key: True}
                )
        run_scheduled_reorder(staging, run_time)
        warehouse.publish(staging.tables, {**staging.notes, period_key: True})
    return run_scheduled_reorder(warehouse, run_time).select(
        "po_id",
        "product_id",
        "store_id",
        "supplier_id",
        "stock_quantity",
        "order_quantity",
    )


def _open_staging(warehouse: Warehouse, period_key: str) -> Warehouse:
    """Open the staging area for this period close, based on the current warehouse version.

    If another job has published since an interrupted attempt, that attempt's stages are stale. The
    path includes the version number, so the retry gets a fresh staging area.
    """
    path = warehouse.folder / f"_staging/{period_key}-from-v{warehouse.version}"
    staging = Warehouse(warehouse.spark, path)
    if not staging.version:
        staging.publish(warehouse.tables, warehouse.notes)
    return staging
