"""Validate new rows for any business table against each other and against stored data.

Every cross-row constraint is a check on a *constraint entry*, identified by a kind and a value such
as ('product', '7') or ('barcode', '880'). A row produces *claims* for its primary key, its unique
values and the nested entries it defines, and *requirements* for the parents it references.
Constraint entries share one schema across all tables, so one aggregation and one join validate a
whole upload, and all uploads share one scan of the stored tables.
"""

from collections.abc import Iterator, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfline.operators.joins import union_all
from shelfline.quality.folded import NESTED_COLUMNS, NestedColumn
from shelfline.quality.rules import matching_condition_names, row_key, row_rules
from shelfline.scratch import materialize
from shelfline.sources.dataset import Dataset
from shelfline.sources.schema import BUSINESS_TABLES, TABLES, TEXT, Table

# Check types: the claims on an entry's value must be unique, be consistent or exist, respectively.
SOLE, AGREED, NEEDED = "sole", "agreed", "needed"
_VALUE_KEY = ["kind", "value"]


def extract_constraint_entries(
    new_rows: Mapping[str, DataFrame], *id_columns: str
) -> DataFrame:
    """Return constraint entries, with `table_name` and `id_columns`, for rows keyed by table."""
    entry_dfs = []
    for name, df in new_rows.items():
        entries = F.concat(
            *_build_claims(TABLES[name]), *_build_requirements(TABLES[name])
        )
        entry_dfs.append(
            df.select(*id_columns, F.lit(name).alias("table_name"), F.inline(entries))
        )
    return union_all(entry_dfs).filter(F.col("value").isNotNull())


def select_claims(entries: DataFrame) -> DataFrame:
    return entries.filter(F.col("test") != NEEDED).select(*_VALUE_KEY, "detail")


def get_stored_claims(stored: Dataset, entries: DataFrame) -> DataFrame:
    """Return the distinct stored claims on the values in `entries`, reading mostly key columns."""
    all_claims = union_all(
        select_claims(
            stored.raw(table.name).select(F.inline(F.concat(*_build_claims(table))))
        )
        for table in BUSINESS_TABLES
    )
    lookup_keys = materialize(entries.select(_VALUE_KEY).distinct())
    return materialize(all_claims.join(lookup_keys, _VALUE_KEY, "left_semi").distinct())


def find_constraint_violations(
    entries: DataFrame, existing_claims: DataFrame
) -> DataFrame:
    """Return the entries that violate their `rule` when new and existing claims are combined."""
    claim_stats = (
        existing_claims.unionByName(select_claims(entries))
        .groupBy(_VALUE_KEY)
        .agg(
            F.count("*").alias("claims"),
            (F.min("detail") < F.max("detail")).alias("disputed"),
        )
    )
    is_violation = (
        F.when(F.col("test") == SOLE, F.col("claims") > 1)
        .when(F.col("test") == AGREED, F.col("disputed"))
        .otherwise(F.col("claims").isNull())
    )
    return (
        entries.join(claim_stats, _VALUE_KEY, "left")
        .filter(is_violation)
        .select(entries.columns)
    )


def _build_claims(table: Table) -> Iterator[Column]:
    """Yield arrays of claims for a row's primary key, unique values and nested entries."""
    yield F.array(
        _build_constraint_entry(
            table.name, row_key(table), SOLE, f"primary_key:{table.name}"
        )
    )
    for name in (field.name for field in table.fields if field.unique):
        yield F.array(
            _build_constraint_entry(name, F.col(name), SOLE, f"unique:{name}")
        )
    yield from (
        _build_nested_claims(column)
        for column in _get_nested_columns(table)
        if not column.only_ids
    )


def _build_requirements(table: Table) -> Iterator[Column]:
    """Yield arrays of a row's requirements, encoding row-level violations as unsatisfiable ones."""
    rules = row_rules(table)
    for field in table.foreign_keys:
        yield _build_foreign_key_requirements(
            field.name, field.parent, F.array(field.name)
        )
    for column in _get_nested_columns(table):
        rules |= {
            f"{rule}:{column.name}": condition
            for rule, condition in column.row_rules().items()
        }
        if column.only_ids:
            yield _build_foreign_key_requirements(
                column.name, column.kind, column.entries()
            )
        elif column.kind == "category":
            yield _build_foreign_key_requirements(
                column.name, column.kind, column.entries()["parent_category_id"]
            )
    yield F.transform(
        matching_condition_names(rules),
        lambda rule: _build_constraint_entry("", row_key(table), NEEDED, rule),
    )


def _get_nested_columns(table: Table) -> list[NestedColumn]:
    return [column for column in NESTED_COLUMNS if column.table == table.name]


def _build_nested_claims(column: NestedColumn) -> Column:
    rule = f"conflict:{column.name}"
    return F.transform(
        column.entries(),
        lambda entry: _build_constraint_entry(
            column.kind, column.id_of(entry), AGREED, rule, F.to_json(entry)
        ),
    )


def _build_foreign_key_requirements(column_name: str, kind: str, ids: Column) -> Column:
    return F.transform(
        ids,
        lambda parent_id: _build_constraint_entry(
            kind, parent_id, NEEDED, f"foreign_key:{column_name}"
        ),
    )


def _build_constraint_entry(
    kind: str,
    value: Column,
    check_type: str,
    rule: Column | str,
    detail: Column | None = None,
) -> Column:
    fields = {
        "kind": kind,
        "value": value,
        "test": check_type,
        "rule": rule,
        "detail": detail,
    }
    return F.struct(
        [F.lit(field).cast(TEXT).alias(name) for name, field in fields.items()]
    )
