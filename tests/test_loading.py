"""Test schema validation, type coercion, loads, appends, exports and report versioning."""

from datetime import date, datetime
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyarrow import csv
from pyspark.sql import functions as F

from shelfline import Warehouse, open_dataset
from shelfline.plans import exchange
from shelfline.plans.importing import import_relations
from shelfline.plans.inserts import insert_batch
from shelfline.plans.loading import load_dataset, write_tables
from shelfline.plans.member_export import consented_member_export
from shelfline.plans.report_suite import STANDARD_REPORTS, run_report_suite
from shelfline.plans.uploads import BATCH_LOG, append_batch
from shelfline.quality.conform import conform_to_schema
from shelfline.quality.profile import load_tables
from shelfline.reports.stock import low_stock
from shelfline.sources.dataset import SchemaError
from shelfline.sources.schema import BUSINESS_TABLES
from shelfline.sources.warehouse import Append
from tests.support.compare import assert_same_rows
from tests.support.failures import stop_at_publication
from tests.support.tables import (
    make_basket_lines,
    collect_rows,
    make_id_rows,
    write_rows,
)

VALID_TABLES = {table.name: [{}] for table in BUSINESS_TABLES}


def read_rows_by_file(df):
    return [pq.read_table(file).to_pylist() for file in sorted(df.inputFiles())]


def test_schema_error_lists_all_violations(spark, tmp_path):
    write_rows(tmp_path / "product.parquet", "product", [])
    pq.write_table(pa.table({"sale_id": ["1"]}), tmp_path / "sale.parquet")
    with pytest.raises(SchemaError) as exc_info:
        load_tables(spark, str(tmp_path))
    assert exc_info.match("table inventory is missing")
    assert exc_info.match("column sale.sale_id is string, not bigint")
    assert exc_info.match("column sale.store_id is missing")


def test_report_rejects_input_with_missing_columns(spark, dataset):
    source = dataset()
    pq.write_table(pa.table({"store_id": [1]}), f"{source}/inventory.parquet")
    with pytest.raises(
        SchemaError, match="inventory lacks the columns product_id, stock_quantity"
    ):
        low_stock(spark, source)


def test_loaded_tables_are_available_to_sql(spark, dataset):
    load_tables(spark, dataset(sale=[{}, {}]))
    assert spark.sql("SELECT count(*) FROM sale").first()[0] == 2


def test_conform_fills_omitted_columns_but_keeps_explicit_nulls(spark):
    raw_df = spark.createDataFrame(
        [
            ("9223372036854775807", "　+7\t", "12.5", " 2025-03-09 02:30:01.9"),
            ("9223372036854775808", None, "12.345", "today"),
        ],
        "store_id string, stock_quantity string, selling_price string, last_updated string",
    )
    assert conform_to_schema(raw_df, "inventory").collect() == [
        (
            2**63 - 1,
            None,
            7,
            Decimal("12.50"),
            0,
            None,
            datetime(2025, 3, 9, 2, 30, 1),
            [],
        ),
        (
            None,
            None,
            None,
            None,
            0,
            None,
            None,
            ["last_updated", "selling_price", "store_id"],
        ),
    ]


def test_conform_flags_fractional_values_instead_of_truncating(spark):
    raw_df = spark.createDataFrame([(3.0,), (3.5,)], "quantity double")
    result_df = conform_to_schema(raw_df, "sale_item").select(
        "quantity", "discount_amount", "failed_columns"
    )
    assert result_df.collect() == [(3, 0, []), (None, 0, ["quantity"])]


def test_conform_parses_dates_and_nested_values_from_strings(spark):
    arrays_df = spark.createDataFrame(
        [(1, "[4, 5]"), (2, "[4,")], "supplier_id int, brand_ids string"
    )
    assert conform_to_schema(arrays_df, "wholesaler").collect() == [
        (1, None, [4, 5], []),
        (2, None, None, ["brand_ids"]),
    ]
    dates_df = spark.createDataFrame(
        [("2000-02-29",), ("2001-02-29",)], "customer_birth_date string"
    )
    actual = (
        conform_to_schema(dates_df, "loyalty_member")
        .select("customer_birth_date")
        .collect()
    )
    assert actual == [(date(2000, 2, 29),), (None,)]


def test_quarantine_cascades_and_records_violated_rules(spark, dataset, target):
    source = dataset(
        **VALID_TABLES
        | {
            "chain_store": [{"store_name": None}],
            "product": [
                {"product_id": 0, "barcode": "", "brand": None},
                {"product_id": 1, "barcode": ""},
                {"product_id": 2, "barcode": ""},
            ],
            "sale_item": [{"quantity": 0}],
        }
    )
    load_dataset(spark, source, target)
    warehouse = Warehouse(spark, target)

    def get_violations(name):
        return sorted(
            row.broken_rules for row in warehouse.read(f"{name}_quarantine").collect()
        )

    assert get_violations("product") == [["not_null:brand"], ["unique:barcode"]]
    assert get_violations("sale") == [["foreign_key:store_id"]]
    assert get_violations("sale_item") == [["domain:quantity", "foreign_key:sale_id"]]
    assert warehouse.read("supplier_product").count() == 1


def test_append_is_idempotent_and_rejected_batches_can_be_retried(
    spark, dataset, target
):
    def make_upload(quantity):
        return dataset(
            chain_store=make_id_rows("store_id", 1, 2),
            product=[{}],
            sale=[
                {"sale_id": key, "store_id": store}
                for key, store in ((1, 1), (2, 2), (3, 2))
            ],
            sale_item=[
                *make_basket_lines([1], [1]),
                {"sale_id": 3, "quantity": quantity},
            ],
        )

    def run_append(source):
        return sorted(append_batch(spark, source, target).drop("sale_date").collect())

    with stop_at_publication():
        run_append(make_upload(quantity=0))
    assert run_append(make_upload(quantity=0)) == [
        (1, "accepted", 1, 1),
        (2, "refused", 0, 0),
    ]
    violations_df = (
        Warehouse(spark, target).read(BATCH_LOG).select("store_id", "broken_rules")
    )
    assert dict(violations_df.collect()) == {1: [], 2: ["domain:quantity"]}
    assert run_append(make_upload(quantity=1)) == [
        (1, "accepted", 1, 1),
        (2, "accepted", 2, 2),
    ]
    late_upload = dataset(chain_store=[{}], sale=make_id_rows("sale_id", 1, 4))
    assert run_append(late_upload) == [(1, "accepted", 2, 1), (2, "accepted", 2, 2)]


def test_late_arriving_rows_are_validated_as_separate_batch(spark, dataset, target):
    def upload(**tables):
        source = dataset(
            chain_store=[{}], product=make_id_rows("product_id", 1, 2), **tables
        )
        return append_batch(spark, source, target).drop("sale_date").collect()

    assert upload(sale=[{}], sale_item=make_basket_lines([1])) == [
        (1, "accepted", 1, 1)
    ]
    assert upload(sale=[{}], sale_item=make_basket_lines([1, 2])) == [
        (1, "accepted", 1, 2)
    ]
    after_invalid = upload(
        sale=[{"sale_id": 2, "total_amount": -1}], sale_item=make_basket_lines([3], [1])
    )
    assert after_invalid == [(1, "accepted", 1, 2)]
    log_df = Warehouse(spark, target).read(BATCH_LOG).select("version", "broken_rules")
    violations = ["domain:total_amount", "foreign_key:product_id"]
    assert dict(log_df.collect()) == {1: [], 2: [], 3: violations}


def test_export_purges_phone_number_after_consent_withdrawal(spark, dataset, target):
    # The contact details are synthetic.
    member = {
        "customer_phone": "000-1",
        "customer_email": "m@a.example",
        "consent_email": "Y",
    }
    for consent in "YN":
        source = dataset(loyalty_member=[member | {"consent_phone": consent}])
        consented_member_export(spark, source, target)
    exported_df = spark.read.option("recursiveFileLookup", True).parquet(
        f"{target}/member_export"
    )
    contacts_df = exported_df.select("customer_phone", "customer_email")
    assert contacts_df.collect() == [(None, "m@a.example")]


def test_loaded_feed_skips_deduplication_until_unchecked_append(spark, dataset, target):
    load_dataset(spark, dataset(**VALID_TABLES | {"sale": [{}, {}]}), target)
    write_tables(spark, target, target)
    loaded = open_dataset(spark, target)
    assert loaded.table("sale").sameSemantics(loaded.raw("sale"))
    Warehouse(spark, target).commit({"sale": Append(loaded.raw("sale"))})
    after_append = open_dataset(spark, target)
    assert (after_append.raw("sale").count(), after_append.table("sale").count()) == (
        2,
        1,
    )


def test_insert_batch_is_atomic(spark, dataset, target):
    valid = open_dataset(
        spark, dataset(**VALID_TABLES | {"product": [{"barcode": "880"}]})
    )
    assert insert_batch(
        spark, {name: valid.raw(name) for name in VALID_TABLES}, target
    ).isEmpty()
    batch = {
        "wholesaler": valid.raw("wholesaler").withColumn("supplier_id", F.lit("2")),
        "product": valid.raw("product").withColumn("product_id", F.lit(2)),
        "sale": valid.raw("sale").withColumn("customer_id", F.lit("two")),
        "inventory": valid.raw("inventory")
        .withColumn("store_id", F.lit(2))
        .drop("stock_quantity"),
    }
    assert sorted(insert_batch(spark, batch, target).collect()) == [
        ("inventory", "foreign_key:store_id", "2:1"),
        ("product", "unique:barcode", "2"),
        ("sale", "primary_key:sale", "1"),
        ("sale", "type:customer_id", "1"),
    ]
    assert Warehouse(spark, target).read("wholesaler").count() == 1


def test_relations_round_trip_through_csv(spark, dataset, tmp_path, target):
    category = {
        "category_id": 5,
        "category_name": "Tea, green",
        "parent_category_id": None,
    }
    source = dataset(
        **VALID_TABLES
        | {
            "chain_store": [{"store_address": ' 1 "Quay"\nC:\\', "city": ""}],
            "product": [
                {"categories": [category], "health": {"health_product_type": None}},
                {
                    "product_id": 2**40,
                    "categories": [],
                    "food_beverage": {"expiration_date": date(2025, 1, 2)},
                },
            ],
            "wholesaler": [{"supplier_name": "우유", "brand_ids": [1]}],
            "sale": [{"sale_datetime": datetime(2025, 3, 9, 2, 30)}] * 2,
        }
    )
    counts = dict(exchange.export_relations(spark, source, target).collect())
    assert len(counts) == 20 and (counts["sale"], counts["daily_goods_product"]) == (
        1,
        0,
    )
    for name in counts:
        df = Warehouse(spark, target).read(exchange.RELATION_PREFIX + name)
        timestamp_casts = {
            col: df[col].cast("string") for col in df.columns if "datetime" in col
        }
        csv.write_csv(
            df.withColumns(timestamp_casts).toArrow(), tmp_path / f"{name}.csv"
        )
    import_relations(spark, str(tmp_path), target, header=True, strict=True)
    original = open_dataset(spark, source)
    imported = open_dataset(spark, target)
    for name in VALID_TABLES:
        assert_same_rows(imported.raw(name), collect_rows(original.table(name)))


def test_flat_relations_are_queryable_with_sql(spark, dataset):
    query = "SELECT brand_name FROM SaleItem JOIN Product USING (product_id) NATURAL JOIN Brand"
    assert exchange.query_relations(
        spark, dataset(**VALID_TABLES), query
    ).collect() == [("Brand",)]
