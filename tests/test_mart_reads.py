"""Test that the sales mart, its quarantine and its reconciliation share one scan of each feed."""

import pytest
from pyspark.sql import functions as F

from shelfline import Dataset, Warehouse, open_dataset
from shelfline.plans import sales_mart
from shelfline.sources import dataset as dataset_module
from tests.support.tables import make_basket_lines, make_id_rows


def test_each_feed_is_deduplicated_from_one_scan(spark, dataset):
    sales = make_id_rows("sale_id", 1, 2, 2)
    lines = make_basket_lines([1, 2], [1], [3])
    data = open_dataset(spark, dataset(sale=sales, sale_item=lines))
    rows_read = {
        name: spark.sparkContext.accumulator(0) for name in ("sale", "sale_item")
    }

    def read_with_counter(name):
        def count_rows(batches):
            for batch in batches:
                rows_read[name].add(batch.num_rows)
                yield batch

        df = data.raw(name)
        return df.mapInArrow(count_rows, df.schema) if name in rows_read else df

    sales_mart.build_sales_mart(spark, Dataset(read_with_counter))
    # Sale lines are read twice because an initial count is used to size the tasks.
    assert (rows_read["sale"].value, rows_read["sale_item"].value) == (
        len(sales),
        2 * len(lines),
    )


@pytest.mark.parametrize("rows_per_task", [2, dataset_module.ROWS_PER_TASK])
def test_deduplicates_rows_including_null_keys(
    spark, dataset, target, monkeypatch, rows_per_task
):
    monkeypatch.setattr(dataset_module, "ROWS_PER_TASK", rows_per_task)
    sales = [*make_id_rows("sale_id", 1, None), {"sale_id": 3, "sale_datetime": None}]
    lines = [*make_basket_lines([None, 1], [1]), {"sale_id": None}]
    mart_df = sales_mart.build_sales_mart(
        spark, dataset(sale=sales * 2, sale_item=lines * 2), target
    )
    actual = map(
        tuple, mart_df.select("sale_id", "product_id", "charged_amount").collect()
    )
    assert sorted(actual, key=str) == [
        (1, 1, 50),
        (1, None, 50),
        (3, None, 100),
        (None, None, 100),
    ]
    orphans_df = (
        Warehouse(spark, target).read(sales_mart.ORPHAN_LINES).orderBy("sale_id")
    )
    assert orphans_df.collect() == [(None, 1, 1, 100, 0), (2, 1, 1, 100, 0)]


def test_feeds_marked_distinct_produce_same_mart(spark, dataset):
    source = dataset(
        sale=make_id_rows("sale_id", 1, 3), sale_item=make_basket_lines([1, 2], [1])
    )
    distinct_data = Dataset(
        open_dataset(spark, source).raw, distinct=["sale", "sale_item"]
    )
    actual, expected = (
        sales_mart.build_sales_mart(spark, data) for data in (distinct_data, source)
    )
    assert sorted(actual.collect()) == sorted(expected.collect())


def test_failed_run_does_not_leak_persisted_rdds(spark, dataset, monkeypatch):
    initial_rdd_ids = set(spark._jsc.getPersistentRDDs().keySet())
    monkeypatch.setattr(sales_mart, "_share", lambda *_: F.lit(1))
    with pytest.raises(sales_mart.UnbalancedMartError):
        sales_mart.build_sales_mart(spark, dataset(sale=[{}], sale_item=[{}]))
    assert set(spark._jsc.getPersistentRDDs().keySet()) <= initial_rdd_ids
