"""Task count scales with sale line volume, while task size stays bounded and results are unchanged."""

import uuid

import pytest

from shelfline import open_dataset
from shelfline.sources import dataset as dataset_module
from shelfline.sources import facts
from tests.support.tables import make_basket_lines, make_id_rows

# Number of stages per job that process sale lines or aggregates of similar cardinality.
SCALING_STAGE_COUNTS = {
    "supplier_dependency": 1,
    "member_recommendations": 4,
    "demand_forecast": 2,
    "bought_together": 1,
    "assortment_gaps": 2,
    "run_report_suite": 4,
    "stock_cover": 2,
    "top_products_by_region": 2,
    "top_products_by_store": 2,
    "stock_ledger": 2,
    "phantom_stock": 2,
    "reorder_policy_backtest": 2,
    "reorder_level_proposal": 2,
    "build_sales_mart": 3,
    "approx_brand_overlap": 1,
    "approx_product_reach": 1,
    "promotion_uplift": 2,
    "abc_classes_by_store": 3,
    "revenue_bridge": 2,
    "export_relations": 1,
}
MANY_TASKS = 16


def run_with_task_counts(spark, action):
    """Run the action and return its result with the completed task count of each stage."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        result = action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    stages = map(
        tracker.getStageInfo, {stage_id for job in jobs for stage_id in job.stageIds}
    )
    return result, [stage.numCompletedTasks for stage in stages if stage]


@pytest.mark.parametrize("sale_count", [1000, 4000])
def test_partition_size_stays_bounded_as_input_grows(
    spark, dataset, monkeypatch, sale_count
):
    monkeypatch.setattr(dataset_module, "ROWS_PER_TASK", 400)
    sales = make_id_rows("sale_id", *range(1, sale_count + 1))
    lines = make_basket_lines(*[[1, 2]] * sale_count)
    data = open_dataset(spark, dataset(sale=sales * 2, sale_item=lines * 2))
    for df in (facts.get_sale_lines(data), data.table("sale_item")):
        partition_sizes = df.rdd.glom().map(len).collect()
        assert sum(partition_sizes) == len(lines) and max(partition_sizes) <= 400


def test_large_input_skewed_by_duplicates_is_deduplicated_first(
    spark, dataset, monkeypatch, capsys
):
    monkeypatch.setattr(dataset_module, "ROWS_PER_TASK", 100)
    monkeypatch.setattr(dataset_module, "MIN_FLOOD_ROWS", 100)
    lines_df = facts.get_sale_lines(
        open_dataset(spark, dataset(sale=[{}] * 1000, sale_item=[{}] * 1000))
    )
    lines_df.explain()
    assert "REPARTITION" not in capsys.readouterr().out and lines_df.count() == 1


def test_lines_are_not_repartitioned_when_sales_are_skewed_by_store(
    spark, dataset, monkeypatch
):
    monkeypatch.setattr(dataset_module, "ROWS_PER_TASK", 100)
    monkeypatch.setattr(dataset_module, "MIN_FLOOD_ROWS", 100)
    source = dataset(
        sale=make_id_rows("sale_id", *range(1, 1001)),
        sale_item=make_basket_lines(*[[1]] * 1000),
    )
    data = open_dataset(spark, source)
    lines_df = facts.get_sale_lines(data)
    assert facts.by_shelf(lines_df, data) is lines_df
