"""Full-table checks of schema constraints. Each returns violations by table, rule and row key."""

import operator
from collections.abc import Callable
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfline.operators.joins import union_all
from shelfline.quality.rules import (
    missing_values,
    matching_condition_names,
    out_of_range,
    row_key,
)
from shelfline.scratch import materialize
from shelfline.sources import facts
from shelfline.sources.dataset import Dataset, Source, open_dataset
from shelfline.sources.schema import BUSINESS_TABLES, TABLES, Table


class _ForeignKeyCheck(NamedTuple):
    """Inputs to a foreign key check: each `id` a child row references, and existing parent ids."""

    pointers: DataFrame
    parent_ids: DataFrame


def check_not_null(spark: SparkSession, source: Source) -> DataFrame:
    """Find nulls in required columns; `rule` is the column name."""
    return _find_row_violations(open_dataset(spark, source), missing_values)


def check_domains(spark: SparkSession, source: Source) -> DataFrame:
    """Find out-of-range flags, statuses, prices and quantities; `rule` is the column name."""
    return _find_row_violations(open_dataset(spark, source), out_of_range)


def check_primary_keys(spark: SparkSession, source: Source) -> DataFrame:
    """Find duplicate primary keys and their row counts, including exact duplicate rows."""
    data = open_dataset(spark, source)
    return union_all(
        data.raw(table.name)
        .groupBy(table.key)
        .agg(F.count("*").alias("row_count"))
        .filter(F.col("row_count") > 1)
        .select(*_violation_columns(table, F.lit("primary_key")), "row_count")
        for table in TABLES.values()
    )


def check_unique(spark: SparkSession, source: Source) -> DataFrame:
    """Find all products with a duplicate barcode. Null barcodes are ignored."""
    products = open_dataset(spark, source).table(
        "product", where=F.col("barcode").isNotNull()
    )
    duplicate_barcodes = products.groupBy("barcode").count().filter(F.col("count") > 1)
    return products.join(duplicate_barcodes, "barcode", "left_semi").select(
        *_violation_columns(TABLES["product"], F.lit("barcode")), "barcode"
    )


def check_foreign_keys(spark: SparkSession, source: Source) -> DataFrame:
    """Find rows that reference a missing parent, including from arrays. Nulls are ignored.

    Only distinct ids are joined to the parent keys. A second scan then finds the rows with the few
    missing ids, which avoids shuffling whole tables and skew from hot keys.
    """
    checks = _build_foreign_key_checks(open_dataset(spark, source))
    missing_ids = materialize(
        union_all(
            check.pointers.select("id")
            .distinct()
            .join(check.parent_ids.toDF("id"), "id", "left_anti")
            .withColumn("link", F.lit(index))
            for index, check in enumerate(checks)
        )
    )
    orphans = union_all(
        check.pointers.join(
            missing_ids.filter(F.col("link") == index), "id", "left_semi"
        )
        for index, check in enumerate(checks)
    )
    return orphans.drop("id").distinct()


def _build_foreign_key_checks(data: Dataset) -> list[_ForeignKeyCheck]:
    def build_check(
        table: Table, rule: str, ids: Column, parent_ids: DataFrame
    ) -> _ForeignKeyCheck:
        references = data.raw(table.name).select(
            *_violation_columns(table, F.lit(rule)), ids.alias("id")
        )
        return _ForeignKeyCheck(references.dropna(subset="id"), parent_ids)

    column_checks = [
        build_check(table, field.name, F.col(field.name), data.keys(field.parent))
        for table in BUSINESS_TABLES
        for field in table.foreign_keys
    ]
    brands = facts.get_brands(data).select("brand_id")
    categories = facts.explode_categories(data).select("category_id")
    parent_category_ids = F.explode("categories.parent_category_id")
    return [
        *column_checks,
        build_check(TABLES["wholesaler"], "brand_ids", F.explode("brand_ids"), brands),
        build_check(TABLES["product"], "categories", parent_category_ids, categories),
    ]


def _find_row_violations(
    data: Dataset, get_rules: Callable[[Table], dict[str, Column]]
) -> DataFrame:
    """Evaluate each table's rules in a single scan that filters to the violating rows."""
    return union_all(
        data.table(table.name, where=reduce(operator.or_, rules.values())).select(
            *_violation_columns(table, F.explode(matching_condition_names(rules)))
        )
        for table in BUSINESS_TABLES
        if (rules := get_rules(table))
    )


def _violation_columns(table: Table, rule: Column) -> list[Column]:
    return [F.lit(table.name).alias("table_name"), rule.alias("rule"), row_key(table)]
