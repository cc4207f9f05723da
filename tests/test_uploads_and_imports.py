"""Tests for nightly row uploads and CSV imports, using synthetic data and hand-computed results."""

from datetime import date, datetime
from decimal import Decimal

import pytest

from shelfline import Warehouse
from shelfline.plans.importing import IMPORT_QUARANTINE, import_relations
from shelfline.plans.inserts import INVALID_ROWS, insert_rows
from shelfline.plans.loading import LoadRefusedError
from tests.support.tables import collect_rows


def make_category(category_id, name="Tea", parent=None):
    return {
        "category_id": category_id,
        "category_name": name,
        "parent_category_id": parent,
    }


def test_uploads_are_atomic_and_see_only_previously_accepted_uploads(
    spark, dataset, target
):
    def make_product(product_id, **overrides):
        brand = {"brand_id": 1, "brand_name": "Brand"}
        return (
            "product",
            {"product_id": product_id, "product_name": "New", "brand": brand}
            | overrides,
        )

    def make_supplier(supplier_id, **overrides):
        return (
            "wholesaler",
            {"supplier_id": supplier_id, "supplier_name": "New"} | overrides,
        )

    def make_offer(supplier_id, product_id, price=1):
        ids = {"supplier_id": supplier_id, "product_id": product_id}
        return "supplier_product", ids | {"supply_price": price}

    uploads_by_day = {
        1: [
            (make_offer(5, 2), []),
            (make_supplier(5, brand_ids=[1]), []),
            (make_product(2, categories=[make_category(8, parent=7)]), []),
        ],
        2: [
            (make_product(3, barcode="880"), ["unique:barcode"]),
            (make_offer(5, 3), []),
            (
                make_offer(5, 2, price=0),
                ["domain:supply_price", "primary_key:supplier_product"],
            ),
            (
                make_product(4, brand={"brand_id": 1, "brand_name": "brand"}),
                ["conflict:brand"],
            ),
            (
                make_supplier(6, brand_ids=[9, 9]),
                ["foreign_key:brand_ids", "repeated:brand_ids"],
            ),
            *[(make_supplier(7), ["primary_key:wholesaler"])] * 2,
            (make_supplier(None), ["not_null:supplier_id"]),
        ],
        3: [
            (make_offer(5, 3), ["foreign_key:product_id"]),
            (make_product(5, categories=[make_category(8)]), ["conflict:categories"]),
            (
                make_product(6, categories=[make_category(9, parent=4)]),
                ["foreign_key:categories"],
            ),
        ],
        4: [(make_supplier(8), []), (("Product", {}), ["unknown_table"])],
        5: [(make_supplier(8), [])],
    }
    # One row renames the brand, so the other product in the same upload also conflicts.
    uploads_by_day[2][0][1].insert(0, "conflict:brand")
    upload_rows = [
        (day, *row, rules)
        for day, rows in uploads_by_day.items()
        for row, rules in rows
    ]
    source = dataset(
        product=[{"barcode": "880", "categories": [make_category(7)]}],
        row_upload=[
            {
                "upload_row_id": row_id,
                "upload_date": date(2025, 4, day),
                "table_name": name,
            }
            | values
            for row_id, (day, name, values, _) in enumerate(upload_rows)
        ],
    )
    for _run in range(2):
        summary = insert_rows(spark, source, target).collect()
        assert sorted((row[0].day, *row[1:]) for row in summary) == [
            (1, "product", "accepted", 1, 0, 2),
            (1, "supplier_product", "accepted", 1, 0, 1),
            (1, "wholesaler", "accepted", 1, 0, 1),
            (2, "product", "refused", 2, 2, 2),
            (2, "supplier_product", "refused", 2, 1, 1),
            (2, "wholesaler", "refused", 4, 4, 1),
            (3, "product", "refused", 2, 2, 2),
            (3, "supplier_product", "refused", 1, 1, 1),
            (4, "Product", "refused", 1, 1, 0),
            (4, "wholesaler", "refused", 1, 0, 1),
            (5, "wholesaler", "accepted", 1, 0, 2),
        ]
    warehouse = Warehouse(spark, target)
    violations = dict(
        warehouse.read(INVALID_ROWS).select("upload_row_id", "broken_rules").collect()
    )
    assert violations == {
        row_id: rules for row_id, (*_, rules) in enumerate(upload_rows) if rules
    }
    assert sorted(warehouse.read("wholesaler").collect()) == [
        (5, "New", [1]),
        (8, "New", None),
    ]


@pytest.fixture
def dump(dataset):
    def write_dump(**tables):
        return dataset(
            **{
                table: [
                    {
                        "record_id": record_id,
                        "relation_name": name,
                        "csv_record": csv_record,
                    }
                    for record_id, (name, csv_record, *_) in enumerate(rows)
                ]
                for table, rows in tables.items()
            }
        )

    return write_dump


def test_import_strictly_parses_denormalizes_and_totals_records(spark, dump, target):
    malformed = "unreadable"
    duplicate = "repeated_key"
    orphaned = "folds_into_no_row"
    catalog = [
        ("product", '+01,"a ""b"",\n🥛","",NULL,,7', None),
        ("product", "1,again,,,,", duplicate),
        ("product", '2,a"b,,,,', malformed),
        ("product", "3,short", malformed),
        ("product", None, malformed),
        ("brand", "8,unused", orphaned),
        ("food_beverage_product", "1,2025-02-29", malformed),
        ("food_beverage_product", '"1",0001-01-01', None),
        ("health_product", "1,", None),
        ("product_category", "1,5", None),
        ("product_category", "2,6", orphaned),
        ("category", "6,of no product,", orphaned),
        ("supplier", "9223372036854775808,too large", malformed),
        ("supplier", "4, padded ", None),
        ("sale", "2,1970-01-01 00:00:00,,,", malformed),
    ]
    trade = [
        ("sale", "1,2025-03-09 02:30:00,-1.5,,", None),
        ("sale", "3,2025-03-09 24:00:00,1,,", malformed),
        ("sale", "4,2025-03-09 02:30:00,1.555,,", malformed),
        ("sale", "5,,1,,", malformed),
        ("sale", " 6,2025-03-09 02:30:00,1,,", malformed),
        ("stock_receipt_item", "1,1,3", orphaned),
    ]
    result_df = import_relations(
        spark, dump(catalog_dump=catalog, trade_dump=trade), target
    )
    totals = {row[:2]: row[2:] for row in result_df.collect()}
    epoch_seconds = (datetime(2025, 3, 9, 2, 30) - datetime(1970, 1, 1)).total_seconds()
    assert totals == totals | {
        ("product", "product_name"): (1, 1, 1, 8),
        ("product", "barcode"): (1, 1, 1, 0),
        ("product", "brand.brand_name"): (1, 0, 0, 0),
        ("product", "daily_goods.material"): (0, 0, 0, 0),
        ("product", "food_beverage.expiration_date"): (1, 1, 1, -719162),
        ("product", "categories.category_id"): (1, 1, 1, 5),
        ("sale", "sale_datetime"): (1, 1, 1, epoch_seconds),
        ("sale", "total_amount"): (1, 1, 1, Decimal("-1.5")),
        ("stock_receipt_item", "receipt_id"): (0, 0, 0, 0),
    }
    warehouse = Warehouse(spark, target)
    assert collect_rows(warehouse.read("product")) == [
        {
            "product_id": 1,
            "product_name": 'a "b",\n🥛',
            "barcode": "",
            "specification": "NULL",
            "package_type": None,
            "brand": {"brand_id": 7, "brand_name": None},
            "food_beverage": {"expiration_date": date(1, 1, 1)},
            "daily_goods": None,
            "health": {"health_product_type": None},
            "categories": [make_category(5, name=None)],
        }
    ]
    assert warehouse.read("wholesaler").collect() == [(4, " padded ", [])]
    quarantined = warehouse.read(IMPORT_QUARANTINE).drop("record_id").collect()
    assert set(map(tuple, quarantined)) == {row for row in catalog + trade if row[2]}


def test_strict_import_commits_nothing_if_any_record_is_rejected(spark, dump, target):
    with pytest.raises(LoadRefusedError, match="brand is refused: unreadable"):
        import_relations(
            spark, dump(catalog_dump=[("brand", "x,y")]), target, strict=True
        )
    assert Warehouse(spark, target).tables == {}


def test_each_table_scans_only_its_own_records(spark, dump, monkeypatch):
    original_write, records_read = Warehouse.write, {}

    def count_and_write(warehouse, name, change):
        files = change.rows.inputFiles()
        records_read[name] = spark.read.parquet(*files).count() if files else 0
        return original_write(warehouse, name, change)

    monkeypatch.setattr(Warehouse, "write", count_and_write)
    lines = [("sale_item", f"1,{product},1,1,0") for product in range(20)]
    sales = [("sale", "1,2025-03-03 12:00:00,1,,")] * 2 + [("sale", "x")]
    import_relations(spark, dump(trade_dump=lines + sales))
    assert [
        records_read[name] for name in ("sale", "sale_item", IMPORT_QUARANTINE)
    ] == [2, 20, 23]


def test_import_handles_null_or_duplicate_ids_and_invalid_relation_names(
    spark, dataset, target
):
    # Synthetic data: malformed records and relation names that are unsafe as directory names.
    rows = [
        ("supplier", 1, "1,sent twice", None),
        ("supplier", 1, "1,sent twice", None),
        ("supplier", 1, "2,same id", None),
        ("supplier", 1, "x,same id", "unreadable"),
        ("supplier", 2, "1,later", "repeated_key"),
        ("supplier", None, "3,no id", "repeated_key"),
        *[
            (name, 3, "4,lost", "unreadable")
            for name in (None, "", "../a=b", "repeated_key")
        ],
    ]
    columns = ["relation_name", "record_id", "csv_record"]
    import_relations(
        spark, dataset(catalog_dump=[dict(zip(columns, row)) for row in rows]), target
    )
    warehouse = Warehouse(spark, target)
    # Record IDs are assumed unique, so a record is stored once per key for which its ID ranks first.
    stored_ids = sorted(
        row.supplier_id for row in warehouse.read("wholesaler").collect()
    )
    assert stored_ids == [1, 1, 1, 1, 2, 2]
    quarantined = map(tuple, warehouse.read(IMPORT_QUARANTINE).collect())
    assert sorted(quarantined, key=str) == sorted(
        (row for row in rows if row[3]), key=str
    )
