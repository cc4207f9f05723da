"""Shared workflow utilities for request parsing, ID assignment and idempotent processing.

A workflow assigns an `outcome` to every request and then applies the accepted ones. The result is
equivalent to processing the requests sequentially in `PROCESSING_ORDER`. Stored timestamps come
from the requests, truncated to seconds, so reruns are deterministic.
"""

import operator
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfline.functions.text import strip_whitespace, parse_integer
from shelfline.operators.joins import filter_by_batch_keys, union_all
from shelfline.operators.ordering import number_rows
from shelfline.operators.ranking import first_per_group
from shelfline.sources.dataset import Dataset, Source, open_dataset, open_working_copy
from shelfline.sources.schema import TABLES
from shelfline.sources.warehouse import Append, Changes, Upsert, Warehouse

# Request types that modify data.
PURCHASE = "purchase"
CORRECTION = "inventory_update"
ORDER = "order"
REORDER = "auto_reorder"
DELIVERY = "delivery"
STATUS_UPDATE = "status_update"

# Outcomes shared by multiple request types.
ACCEPTED = "accepted"
INVALID_INPUT = "invalid_input"
NOT_FOUND = "not_found"
NO_INVENTORY = "no_inventory"
CONSTRAINT_VIOLATION = "constraint_violation"

PROCESSING_ORDER = ["ts", "request_id"]
OUTCOME_SUFFIX = "_outcome"


@dataclass(frozen=True)
class WorkflowResult:
    """One outcome row per request, plus the table changes from the accepted requests.

    If `revises` is set, outcomes are upserted and may replace previously recorded ones.
    """

    outcomes: DataFrame
    changes: Changes
    revises: bool = False


@dataclass(frozen=True)
class Workflow:
    """A handler (`book`) for a set of request types, and the table that records their outcomes."""

    name: str
    request_types: Sequence[str]
    book: Callable[[Dataset, DataFrame], WorkflowResult]

    @property
    def outcome_table(self) -> str:
        return self.name + OUTCOME_SUFFIX

    def changes(self, warehouse: Warehouse, request_log: DataFrame) -> Changes:
        """Build the changes for requests that no workflow has processed in this warehouse yet.

        Outcomes are included in the changes and committed atomically with them, so a request has
        an outcome if and only if it has been processed.
        """
        requests = get_unprocessed_requests(
            warehouse, parse_requests(request_log, self.request_types).distinct()
        )
        result = self.book(Dataset.of(warehouse), requests)
        outcomes = result.outcomes
        outcome_change = (
            Upsert(outcomes, ["request_id"]) if result.revises else Append(outcomes)
        )
        return {**result.changes, self.outcome_table: outcome_change}

    def earlier_accepted(
        self, dataset: Dataset, requests: DataFrame, keys: Sequence[str]
    ) -> DataFrame | None:
        """Return previously accepted outcomes for the requests' keys, or None on the first run."""
        if (previous_outcomes := dataset.recorded(self.outcome_table)) is None:
            return None
        return filter_by_batch_keys(
            requests, previous_outcomes.filter(is_accepted()), keys
        )

    def run(self, spark: SparkSession, source: str, target: str | None) -> Warehouse:
        """Apply the request log from `source` to the working copy in `target`."""
        warehouse = open_working_copy(spark, source, target)
        warehouse.commit(
            self.changes(warehouse, open_dataset(spark, source).raw("request_log"))
        )
        return warehouse


def assign_ids(spark: SparkSession, source: Source) -> DataFrame:
    """Assign the next sale ID to each purchase request, valid or not, in processing order."""
    dataset = open_dataset(spark, source)
    requests = dataset.table("request_log", where=has_type(PURCHASE)).select(
        PROCESSING_ORDER
    )
    return number_rows(
        requests, PROCESSING_ORDER, "sale_id", get_max_id(dataset, "sale")
    ).drop("ts")


def parse_requests(
    request_log: DataFrame, request_types: Sequence[str], *extra_columns: str
) -> DataFrame:
    """Filter by request type and parse the text fields as `quantity`, `price` and `new_status`."""
    new_status = F.when(
        has_type(STATUS_UPDATE), F.upper(strip_whitespace("status_text"))
    )
    return request_log.filter(has_type(*request_types)).select(
        "request_id",
        "ts",
        "request_type",
        "store_id",
        "product_id",
        "customer_id",
        "supplier_id",
        "po_id",
        parse_integer("quantity_text").alias("quantity"),
        parse_integer("price_text").alias("price"),
        new_status.alias("new_status"),
        *extra_columns,
    )


def get_unprocessed_requests(warehouse: Warehouse, requests: DataFrame) -> DataFrame:
    """Return the requests for which no workflow has recorded an outcome in this warehouse."""
    if not (
        outcome_tables := [
            name for name in warehouse.tables if name.endswith(OUTCOME_SUFFIX)
        ]
    ):
        return requests
    processed_ids = union_all(
        warehouse.read(name).select("request_id") for name in outcome_tables
    )
    return requests.join(processed_ids, "request_id", "left_anti")


def has_type(*request_types: str) -> Column:
    return F.col("request_type").isin(*request_types)


def is_accepted() -> Column:
    return F.col("outcome") == ACCEPTED


def any_null(*columns: str) -> Column:
    return reduce(operator.or_, map(F.isnull, columns))


def get_latest_accepted(decisions: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the latest accepted request for each key, by processing order."""
    latest_first = [F.desc(column) for column in PROCESSING_ORDER]
    return first_per_group(decisions.filter(is_accepted()), keys, latest_first)


def get_max_id(dataset: Dataset, table: str) -> int:
    return dataset.raw(table).agg(F.max(TABLES[table].key[0])).first()[0] or 0


def with_new_ids(decisions: DataFrame, last_id: int) -> DataFrame:
    """Add a sequential `new_id` to accepted requests. Rejected requests do not consume an ID."""
    numbered = number_rows(
        decisions, [~is_accepted(), *PROCESSING_ORDER], "new_id", last_id
    )
    return numbered.withColumn("new_id", F.when(is_accepted(), F.col("new_id")))


def build_append(table: str, df: DataFrame, **column_exprs: Column) -> Changes:
    """Build an append of rows with new IDs to a business table, from `df` and `column_exprs`."""
    return {
        table: Append(
            df.withColumns(column_exprs).select(TABLES[table].columns), distinct=True
        )
    }


def build_upsert(table: str, df: DataFrame, **column_exprs: Column) -> Changes:
    """Build an upsert into a business table, selecting its columns from `df` and `column_exprs`."""
    table_spec = TABLES[table]
    return {
        table: Upsert(
            df.withColumns(column_exprs).select(table_spec.columns), table_spec.key
        )
    }
