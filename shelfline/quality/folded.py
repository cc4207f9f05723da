"""Validation rules for small relations denormalized into other tables as structs and arrays."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfline.operators.joins import union_all
from shelfline.quality.rules import matching_condition_names, row_key
from shelfline.sources.dataset import Source, open_dataset
from shelfline.sources.schema import TABLES


class NestedColumn(NamedTuple):
    """A column holding entries of the relation `kind`: a struct, or an array of structs or IDs."""

    table: str
    name: str
    kind: str
    is_list: bool = False
    only_ids: bool = False

    def entries(self) -> Column:
        """Return the row's entries as a non-null array."""
        if self.is_list:
            return F.coalesce(self.name, F.array())
        return F.array_compact(F.array(self.name))

    def id_of(self, entry: Column) -> Column:
        return entry if self.only_ids else entry[f"{self.kind}_id"]

    def row_rules(self) -> dict[str, Column]:
        """Map each row-level rule to its violation condition."""
        entries = self.entries()
        ids = F.array_compact(F.transform(entries, self.id_of))
        rules = {
            "null_id": F.size(ids) < F.size(entries),
            "repeated": F.size(F.array_distinct(ids)) < F.size(ids),
        }
        if not self.only_ids:
            name_field = f"{self.kind}_name"
            rules["null_name"] = F.exists(
                entries, lambda entry: entry[name_field].isNull()
            )
        return rules


NESTED_COLUMNS = [
    NestedColumn("chain_store", "retailer", "retailer"),
    NestedColumn("product", "brand", "brand"),
    NestedColumn("product", "categories", "category", is_list=True),
    NestedColumn("wholesaler", "brand_ids", "brand", is_list=True, only_ids=True),
]


def check_folded_relations(spark: SparkSession, source: Source) -> DataFrame:
    """Validate the retailers, brands, categories and wholesaler brands nested in other tables.

    The rules are `null_id`, `null_name`, `repeated` (duplicate ID within an array) and `conflict`
    (entries with the same ID differ in name or parent). Returns one row per source row, column and
    violated rule.
    """
    dataset = open_dataset(spark, source)
    return union_all(
        _find_violations(dataset.table(column.table), column)
        for column in NESTED_COLUMNS
    )


def _find_violations(df: DataFrame, column: NestedColumn) -> DataFrame:
    key = row_key(TABLES[column.table])
    violations = df.select(
        F.explode(matching_condition_names(column.row_rules())).alias("rule"), key
    )
    if not column.only_ids:
        entries = df.select(key, F.explode(column.entries()).alias("entry"))
        entries = entries.withColumn("id", column.id_of(F.col("entry")))
        version_counts = entries.groupBy("id").agg(
            F.count_distinct("entry").alias("versions")
        )
        conflicts = entries.join(
            version_counts.filter(F.col("versions") > 1), "id", "left_semi"
        )
        violations = violations.union(
            conflicts.select(F.lit("conflict"), "row_key").distinct()
        )
    location_cols = [
        F.lit(column.table).alias("table_name"),
        F.lit(column.name).alias("column_name"),
    ]
    return violations.select(*location_cols, "*")
