"""Convert between the business tables and a relational database's twenty normalized relations.

The business tables denormalize small relations into structs and arrays to avoid joins at scale.
"""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelfline.sources import facts
from shelfline.sources.dataset import Dataset
from shelfline.sources.schema import (
    CATEGORY,
    DUMP_TABLES,
    ORDER_LINE_KEY,
    INVENTORY_KEY,
    TABLES,
)

# Relations that need no transformation, mapped to their business table.
PASSTHROUGH_RELATIONS = {
    "customer": "loyalty_member",
    "supplier_product": "supplier_product",
    "inventory": "inventory",
    "sale": "sale",
    "sale_item": "sale_item",
    "purchase_order": "purchase_order",
    "purchase_order_item": "purchase_order_item",
}
SUBTYPES = ["food_beverage", "daily_goods", "health"]
RECEIPT_HEADER_COLUMNS = ["po_id", "received_datetime"]


class Relation(NamedTuple):
    """A relation's dump table, primary key and required non-key fields (`needs`)."""

    dump: str
    key: Sequence[str]
    needs: Sequence[str] = ()


_CATALOG, _TRADE = (dump.name for dump in DUMP_TABLES)
RELATIONS = {
    "retailer": Relation(_CATALOG, ["retailer_id"]),
    "brand": Relation(_CATALOG, ["brand_id"]),
    "product": Relation(_CATALOG, ["product_id"]),
    **{
        f"{subtype}_product": Relation(_CATALOG, ["product_id"]) for subtype in SUBTYPES
    },
    "category": Relation(_CATALOG, ["category_id"]),
    "product_category": Relation(_CATALOG, ["product_id", "category_id"]),
    "supplier": Relation(_CATALOG, ["supplier_id"]),
    "supplier_brand": Relation(_CATALOG, ["supplier_id", "brand_id"]),
    "supplier_product": Relation(
        _CATALOG, ["supplier_id", "product_id"], ["supply_price"]
    ),
    "store": Relation(_TRADE, ["store_id"]),
    "customer": Relation(_TRADE, ["customer_id"]),
    "inventory": Relation(
        _TRADE,
        INVENTORY_KEY,
        ["stock_quantity", "selling_price", "reorder_level", "reorder_quantity"],
    ),
    "sale": Relation(_TRADE, ["sale_id"], ["sale_datetime"]),
    "sale_item": Relation(_TRADE, ["sale_id", "product_id"], ["quantity"]),
    "purchase_order": Relation(
        _TRADE, ["po_id"], ["order_datetime", "store_id", "supplier_id"]
    ),
    "purchase_order_item": Relation(_TRADE, ORDER_LINE_KEY, ["order_quantity"]),
    "stock_receipt": Relation(_TRADE, ["receipt_id"], RECEIPT_HEADER_COLUMNS),
    "stock_receipt_item": Relation(
        _TRADE, ["receipt_id", "product_id"], ["received_quantity"]
    ),
}


def normalize_tables(data: Dataset) -> dict[str, DataFrame]:
    """Return the deduplicated relations by name, resolving conflicting names to the minimum."""
    stores, products, suppliers = map(
        data.table, ("chain_store", "product", "wholesaler")
    )
    receipts = data.table("stock_receipt_item")
    retailers = stores.select("retailer.*").filter(F.col("retailer_id").isNotNull())
    product_categories = facts.explode_categories(data).filter(
        F.col("category_id").isNotNull()
    )
    supplier_brands = suppliers.select(
        "supplier_id", F.explode("brand_ids").alias("brand_id")
    )
    return {
        "retailer": _min_per_key(retailers, "retailer_id"),
        "store": stores.select("*", "retailer.retailer_id").drop("retailer"),
        "brand": facts.get_brands(data),
        "product": products.select("*", "brand.brand_id").drop(
            "brand", "categories", *SUBTYPES
        ),
        **{
            f"{subtype}_product": products.dropna(subset=subtype).select(
                "product_id", f"{subtype}.*"
            )
            for subtype in SUBTYPES
        },
        "category": _min_per_key(product_categories.drop("product_id"), "category_id"),
        "product_category": product_categories.select(
            "product_id", "category_id"
        ).distinct(),
        "supplier": suppliers.drop("brand_ids"),
        "supplier_brand": supplier_brands.dropna().distinct(),
        **{
            relation: data.table(table)
            for relation, table in PASSTHROUGH_RELATIONS.items()
        },
        "stock_receipt": receipts.select(
            "receipt_id", *RECEIPT_HEADER_COLUMNS
        ).distinct(),
        "stock_receipt_item": receipts.drop(*RECEIPT_HEADER_COLUMNS),
    }


def denormalize_relations(relations: Mapping[str, DataFrame]) -> Dataset:
    """Build the business tables from the normalized relations.

    An unmatched retailer, brand or category keeps its ID and gets a null name. Arrays are sorted by
    ID and are empty rather than null. Receipt lines with no matching receipt are dropped.
    """
    products = _with_struct(
        relations["product"], relations["brand"], "brand_id", "brand"
    )
    for subtype in SUBTYPES:
        subtype_df = relations[f"{subtype}_product"]
        attributes = F.struct(*subtype_df.drop("product_id").columns).alias(subtype)
        products = products.join(
            subtype_df.select("product_id", attributes), "product_id", "left"
        )
    categories = (
        relations["product_category"]
        .join(relations["category"], "category_id", "left")
        .groupBy("product_id")
        .agg(F.sort_array(F.collect_set(F.struct(*CATEGORY.names))).alias("categories"))
    )
    supplier_brands = (
        relations["supplier_brand"]
        .groupBy("supplier_id")
        .agg(F.sort_array(F.collect_set("brand_id")).alias("brand_ids"))
    )
    receipts = relations["stock_receipt"]
    stores = _with_struct(
        relations["store"], relations["retailer"], "retailer_id", "retailer"
    )
    tables = {
        "chain_store": stores,
        "product": _with_list(products, categories),
        "wholesaler": _with_list(relations["supplier"], supplier_brands),
        "stock_receipt_item": relations["stock_receipt_item"].join(
            receipts, "receipt_id"
        ),
        **{
            table: relations[relation]
            for relation, table in PASSTHROUGH_RELATIONS.items()
        },
    }
    return Dataset(lambda name: tables[name].select(TABLES[name].columns))


def get_relation_schemas(spark: SparkSession) -> dict[str, StructType]:
    empty_dataset = Dataset(lambda name: spark.createDataFrame([], TABLES[name].schema))
    return {
        name: relation.schema
        for name, relation in normalize_tables(empty_dataset).items()
    }


def _min_per_key(df: DataFrame, key: str) -> DataFrame:
    return df.groupBy(key).agg(
        *[F.min(name).alias(name) for name in df.drop(key).columns]
    )


def _with_struct(
    df: DataFrame, parent_df: DataFrame, join_key: str, column: str
) -> DataFrame:
    parent_struct = F.when(F.col(join_key).isNotNull(), F.struct(parent_df.columns))
    return df.join(parent_df, join_key, "left").withColumn(column, parent_struct)


def _with_list(df: DataFrame, arrays_df: DataFrame) -> DataFrame:
    join_key, column = arrays_df.columns
    return df.join(arrays_df, join_key, "left").withColumn(
        column, F.coalesce(column, F.array())
    )
