"""Table declarations: columns, keys and constraints.

Parquet enforces none of these constraints. Reading, auditing, type coercion and loading are all
driven by these declarations.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    DecimalType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

LONG = LongType()
TEXT = StringType()
DATE = DateType()
MONEY = DecimalType(18, 2)
TIMESTAMP_NTZ = TimestampNTZType()

# Purchase order statuses.
ORDERED = "ORDERED"
PARTIAL = "PARTIAL"
FULFILLED = "FULFILLED"
CANCELLED = "CANCELLED"
ORDER_STATUSES = (ORDERED, PARTIAL, FULFILLED, CANCELLED)

# Inventory has one row per store and product.
INVENTORY_KEY = ["store_id", "product_id"]
ORDER_LINE_KEY = ["po_id", "product_id"]


@dataclass(frozen=True)
class Field:
    """A column definition. `allowed` checks non-null values; `parent` is the referenced table."""

    name: str
    type: DataType = LONG
    required: bool = True
    unique: bool = False
    allowed: Callable[[Column], Column] | None = None
    parent: str | None = None
    default: int | None = None


@dataclass(frozen=True)
class Table:
    """A table definition. Only a `feed` may contain duplicates, due to at-least-once delivery."""

    name: str
    key: list[str]
    fields: list[Field]
    feed: bool = False
    looked_up_by: str | None = None

    @property
    def schema(self) -> StructType:
        return struct(**{field.name: field.type for field in self.fields})

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def foreign_keys(self) -> list[Field]:
        return [field for field in self.fields if field.parent]

    @property
    def layout_column(self) -> str:
        return self.looked_up_by or self.key[0]


def struct(**types: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


def positive(value: Column) -> Column:
    return value > 0


def not_negative(value: Column) -> Column:
    return value >= 0


def yes_or_no(value: Column) -> Column:
    return value.isin("Y", "N")


def order_status(value: Column) -> Column:
    return value.isin(*ORDER_STATUSES)


CATEGORY = struct(category_id=LONG, category_name=TEXT, parent_category_id=LONG)

# Business tables in dependency order, parents before children.
BUSINESS_TABLES = [
    Table(
        "chain_store",
        key=["store_id"],
        fields=[
            Field("store_id"),
            Field("store_name", TEXT),
            Field("store_address", TEXT, required=False),
            Field("city", TEXT, required=False),
            Field("province", TEXT, required=False),
            Field("opening_time", TEXT, required=False),
            Field("closing_time", TEXT, required=False),
            Field("retailer", struct(retailer_id=LONG, retailer_name=TEXT)),
        ],
    ),
    Table(
        "loyalty_member",
        key=["customer_id"],
        fields=[
            Field("customer_id"),
            Field("customer_name", TEXT),
            Field("customer_phone", TEXT, required=False),
            Field("customer_email", TEXT, required=False),
            Field("customer_birth_date", DATE, required=False),
            Field("consent_phone", TEXT, required=False, allowed=yes_or_no),
            Field("consent_email", TEXT, required=False, allowed=yes_or_no),
            Field("consent_birthdate", TEXT, required=False, allowed=yes_or_no),
        ],
    ),
    Table(
        "product",
        key=["product_id"],
        fields=[
            Field("product_id"),
            Field("product_name", TEXT),
            Field("barcode", TEXT, required=False, unique=True),
            Field("specification", TEXT, required=False),
            Field("package_type", TEXT, required=False),
            Field("brand", struct(brand_id=LONG, brand_name=TEXT)),
            Field("food_beverage", struct(expiration_date=DATE), required=False),
            Field("daily_goods", struct(material=TEXT), required=False),
            Field("health", struct(health_product_type=TEXT), required=False),
            Field("categories", ArrayType(CATEGORY), required=False),
        ],
    ),
    Table(
        "wholesaler",
        key=["supplier_id"],
        fields=[
            Field("supplier_id"),
            Field("supplier_name", TEXT),
            Field("brand_ids", ArrayType(LONG), required=False),
        ],
    ),
    Table(
        "supplier_product",
        key=["supplier_id", "product_id"],
        fields=[
            Field("supplier_id", parent="wholesaler"),
            Field("product_id", parent="product"),
            Field("supply_price", MONEY, allowed=positive),
        ],
    ),
    Table(
        "inventory",
        key=INVENTORY_KEY,
        fields=[
            Field("store_id", parent="chain_store"),
            Field("product_id", parent="product"),
            Field("stock_quantity", allowed=not_negative, default=0),
            Field("selling_price", MONEY, allowed=positive),
            Field("reorder_level", allowed=not_negative, default=0),
            Field("reorder_quantity", allowed=positive),
            Field("last_updated", TIMESTAMP_NTZ, required=False),
        ],
    ),
    Table(
        "sale",
        key=["sale_id"],
        feed=True,
        looked_up_by="store_id",
        fields=[
            Field("sale_id"),
            Field("sale_datetime", TIMESTAMP_NTZ),
            Field("total_amount", MONEY, allowed=not_negative),
            Field("store_id", parent="chain_store"),
            Field("customer_id", required=False, parent="loyalty_member"),
        ],
    ),
    Table(
        "sale_item",
        key=["sale_id", "product_id"],
        feed=True,
        fields=[
            Field("sale_id", parent="sale"),
            Field("product_id", parent="product"),
            Field("quantity", allowed=positive),
            Field("unit_price", MONEY, allowed=positive),
            Field("discount_amount", MONEY, allowed=not_negative, default=0),
        ],
    ),
    Table(
        "purchase_order",
        key=["po_id"],
        looked_up_by="supplier_id",
        fields=[
            Field("po_id"),
            Field("order_datetime", TIMESTAMP_NTZ),
            Field("status", TEXT, allowed=order_status),
            Field("store_id", parent="chain_store"),
            Field("supplier_id", parent="wholesaler"),
        ],
    ),
    Table(
        "purchase_order_item",
        key=ORDER_LINE_KEY,
        fields=[
            Field("po_id", parent="purchase_order"),
            Field("product_id", parent="product"),
            Field("order_quantity", allowed=positive),
        ],
    ),
    Table(
        "stock_receipt_item",
        key=["receipt_id", "product_id"],
        feed=True,
        fields=[
            Field("receipt_id"),
            Field("product_id", parent="product"),
            Field("po_id", parent="purchase_order"),
            Field("received_datetime", TIMESTAMP_NTZ),
            Field("received_quantity", allowed=positive),
        ],
    ),
]

REQUEST_LOG = Table(
    "request_log",
    key=["request_id"],
    feed=True,
    fields=[
        Field("request_id"),
        Field("ts", TIMESTAMP_NTZ),
        Field("request_type", TEXT, required=False),
        Field("store_id", required=False),
        Field("product_id", required=False),
        Field("customer_id", required=False),
        Field("supplier_id", required=False),
        Field("po_id", required=False),
        Field("quantity_text", TEXT, required=False),
        Field("price_text", TEXT, required=False),
        Field("status_text", TEXT, required=False),
        Field("search_text", TEXT, required=False),
    ],
)

TABLES = {table.name: table for table in [*BUSINESS_TABLES, REQUEST_LOG]}

# Supplier requests about an order, which reference it by the ID of the request that placed it.
SUPPLIER_REPLY = Table(
    "supplier_reply",
    key=["request_id"],
    feed=True,
    fields=[
        Field("request_id"),
        Field("ts", TIMESTAMP_NTZ),
        Field("request_type", TEXT, required=False),
        Field("order_request_id", required=False),
        Field("supplier_id", required=False),
        Field("product_id", required=False),
        Field("quantity_text", TEXT, required=False),
        Field("status_text", TEXT, required=False),
    ],
)

_BUSINESS_COLUMNS = {
    field.name: field.type for table in BUSINESS_TABLES for field in table.fields
}

# Nightly uploads of new rows. Each row uses the columns of the business table in `table_name`.
ROW_UPLOAD = Table(
    "row_upload",
    key=["upload_row_id"],
    fields=[
        Field("upload_row_id"),
        Field("upload_date", DATE),
        Field("table_name", TEXT),
        *[
            Field(name, data_type, required=False)
            for name, data_type in _BUSINESS_COLUMNS.items()
        ],
    ],
)

# Raw records from a relational database's CSV export, stored in two tables.
DUMP_TABLES = [
    Table(
        name,
        key=["record_id"],
        fields=[
            Field("record_id"),
            Field("relation_name", TEXT),
            Field("csv_record", TEXT, required=False),
        ],
    )
    for name in ("catalog_dump", "trade_dump")
]

# Every table that a job can read. Those not in TABLES are only required by the jobs that use them.
INPUT_TABLES = TABLES | {
    table.name: table for table in [SUPPLIER_REPLY, ROW_UPLOAD, *DUMP_TABLES]
}
