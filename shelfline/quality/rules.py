"""Schema constraints as row-level conditions, shared by the audits and the load jobs."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfline.operators.joins import flag_known_ids
from shelfline.sources.schema import Table

BROKEN_RULES = "broken_rules"


def row_key(table: Table) -> Column:
    """Return the row's key as a string, joining the parts of a composite key with colons."""
    return F.concat_ws(":", *[F.col(part).cast("string") for part in table.key]).alias(
        "row_key"
    )


def missing_values(table: Table) -> dict[str, Column]:
    """Map each required column to a condition that is true when it is null."""
    return {
        field.name: F.col(field.name).isNull()
        for field in table.fields
        if field.required
    }


def out_of_range(table: Table) -> dict[str, Column]:
    """Map each range-constrained column to its out-of-range condition. Nulls pass the check."""
    constrained_fields = [field for field in table.fields if field.allowed]
    return {
        field.name: ~field.allowed(F.col(field.name)) for field in constrained_fields
    }


def row_rules(table: Table) -> dict[str, Column]:
    """Per rule that a row can break on its own, such as `domain:quantity`, the condition."""
    conditions = {
        f"not_null:{name}": expr for name, expr in missing_values(table).items()
    }
    return conditions | {
        f"domain:{name}": expr for name, expr in out_of_range(table).items()
    }


def matching_condition_names(conditions: Mapping[str, Column]) -> Column:
    """Return an array of the names whose conditions are true, in input order."""
    names = [F.when(condition, name) for name, condition in conditions.items()]
    return F.array_remove(F.array(*[name.otherwise("") for name in names]), "")


def with_rule_violations(
    df: DataFrame, table: Table, get_parent_keys: Callable[[str], DataFrame | None]
) -> DataFrame:
    """Add the list of rules that each row breaks, such as `domain:quantity`.

    `parent_keys` gives the distinct keys of a parent table, or None to leave that parent unchecked.
    """
    conditions = row_rules(table)
    flagged_df = df
    for field in table.foreign_keys:
        if (parent_keys := get_parent_keys(field.parent)) is not None:
            flag_col = f"_has_{field.parent}"
            flagged_df = flag_known_ids(
                flagged_df, parent_keys, flag_col, spread_by=table.key
            )
            conditions[f"foreign_key:{field.name}"] = F.col(
                field.name
            ).isNotNull() & ~F.col(flag_col)
    return flagged_df.select(
        *df.columns, matching_condition_names(conditions).alias(BROKEN_RULES)
    )


def has_no_violations() -> Column:
    return F.size(BROKEN_RULES) == 0


def add_violation(df: DataFrame, rule: str, condition: Column) -> DataFrame:
    """Append `rule` to the violations of each row that matches `condition`."""
    return df.withColumn(
        BROKEN_RULES,
        F.concat(BROKEN_RULES, matching_condition_names({rule: condition})),
    )
