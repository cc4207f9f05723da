"""Loyalty member reports: identity resolution and purchase patterns."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfline import defaults
from shelfline.functions.text import lower_ascii
from shelfline.functions.times import seconds_between, week_start
from shelfline.operators.graphs import connected_components
from shelfline.operators.ordering import SortedGroups
from shelfline.operators.quantiles import cumulative_histogram
from shelfline.scratch import checkpoint, materialize
from shelfline.sources import facts
from shelfline.sources.dataset import Source, open_dataset

MAX_SCORE = 5


def customer_purchase_history(
    spark: SparkSession, source: Source, customer_id: int | None = None
) -> DataFrame:
    """Return the sale lines of one or all members, with the sale total repeated on each line."""
    dataset = open_dataset(spark, source)
    customer_col = F.col("customer_id")
    customer_filter = (
        customer_col.isNotNull() if customer_id is None else customer_col == customer_id
    )
    lines = dataset.raw("sale_item")
    if customer_id is not None:
        # Materialize the IDs so Spark knows the set is small and filters lines before any shuffle.
        sale_ids = materialize(
            dataset.table("sale", where=customer_filter).select("sale_id")
        )
        lines = lines.join(sale_ids, "sale_id", "left_semi")
    sale_cols = ["customer_id", "sale_id", "sale_datetime", "store_name"]
    return (
        dataset.table("sale", where=customer_filter)
        .join(facts.get_store_names(dataset), "store_id")
        .join(facts.deduplicate_sale_lines(dataset, lines), "sale_id")
        .join(facts.get_product_names(dataset), "product_id")
        .select(
            *sale_cols,
            "product_id",
            "product_name",
            "quantity",
            "unit_price",
            "total_amount",
        )
    )


def member_rfm_scores(
    spark: SparkSession, source: Source, as_of: date = defaults.SNAPSHOT_DATE
) -> DataFrame:
    """Score members from 1 to 5 on recency, frequency and monetary value (RFM).

    Each score is an exact quintile based on the share of members with a strictly worse value, so
    ties get the same score. Only the twelve score thresholds are computed, which avoids ranking
    the members themselves.
    """
    members = materialize(facts.get_member_rfm(open_dataset(spark, source), as_of))
    metrics = {
        "recency_score": -F.col("recency_days"),
        "frequency_score": F.col("sale_count"),
        "monetary_score": F.col("total_spend"),
    }
    metric_values = members.withColumns(metrics).unpivot(
        [], list(metrics), "measure", "merit"
    )
    thresholds = (
        cumulative_histogram(metric_values, ["measure"], "merit")
        .groupBy(
            "measure", F.expr(f"1 + {MAX_SCORE} * below div group_size").alias("score")
        )
        .agg(F.min("merit").alias("least_merit"))
        .filter(F.col("score") > 1)
        .collect()
    )
    scores = dict.fromkeys(metrics, F.lit(1).cast("bigint"))
    for metric, score, threshold in sorted(thresholds):
        scores[metric] = F.when(metrics[metric] >= threshold, score).otherwise(
            scores[metric]
        )
    return members.withColumns(scores)


def member_cohort_retention(spark: SparkSession, source: Source) -> DataFrame:
    """Compute weekly member retention, with cohorts defined by the week of first purchase.

    Each member's set of weeks and each cohort's window are bounded by the number of calendar weeks.
    """
    dataset = open_dataset(spark, source)
    active_weeks = (
        dataset.raw("sale")
        .filter(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(F.collect_set(week_start("sale_datetime")).alias("weeks"))
    )
    return (
        dataset.known(active_weeks, "loyalty_member")
        .select(
            F.array_min("weeks").alias("cohort_week"), F.explode("weeks").alias("week")
        )
        .groupBy(
            "cohort_week",
            F.expr("datediff(week, cohort_week) div 7").alias("weeks_since"),
        )
        .agg(F.count("*").alias("active_members"))
        .withColumn(
            "cohort_size",
            F.max("active_members").over(Window.partitionBy("cohort_week")),
        )
        .withColumn("retention", F.col("active_members") / F.col("cohort_size"))
    )


def member_identity_clusters(spark: SparkSession, source: Source) -> DataFrame:
    """Cluster members that share a phone number or email address, directly or transitively.

    Each member is linked only to the lowest customer ID with the same contact, so the edge count
    stays linear even for widely shared contacts. No contact data is returned.
    """
    members = open_dataset(spark, source).table("loyalty_member")
    contacts = _normalize_contacts(members)
    shared_contacts = (
        contacts.groupBy("contact")
        .agg(F.min("customer_id").alias("target"), F.count("*").alias("cards"))
        .filter(F.col("cards") > 1)
    )
    edges = contacts.join(checkpoint(shared_contacts), "contact").select(
        F.col("customer_id").alias("source"), "target"
    )
    components = materialize(connected_components(edges))
    clusters = materialize(
        components.groupBy("component").agg(
            F.min("node").alias("cluster_id"), F.count("*").alias("cluster_size")
        )
    )
    assignments = components.join(clusters, "component").withColumnRenamed(
        "node", "customer_id"
    )
    return members.join(assignments, "customer_id", "left").select(
        "customer_id",
        F.coalesce("cluster_id", "customer_id").alias("cluster_id"),
        F.coalesce("cluster_size", F.lit(1)).alias("cluster_size"),
    )


def shared_cards(spark: SparkSession, source: Source, minutes: int = 15) -> DataFrame:
    """Find loyalty cards used in different provinces within `minutes`, which indicates sharing.

    Shared cards, often a cashier's, distort all per-member metrics.
    """
    dataset = open_dataset(spark, source)
    order_by = ["sale_datetime", "sale_id"]
    member_sales = (
        dataset.table("sale", where=F.col("customer_id").isNotNull())
        .join(facts.get_store_provinces(dataset).dropna(), "store_id")
        .select("customer_id", *order_by, "province")
    )
    is_within_limit = seconds_between("last_time", "sale_datetime") <= 60 * minutes
    hop_time = F.when(
        is_within_limit & (F.col("province") != F.col("last_province")),
        F.col("sale_datetime"),
    )
    return (
        SortedGroups.of(member_sales, ["customer_id"], order_by)
        .with_last_before(
            last_time=F.col("sale_datetime"), last_province=F.col("province")
        )
        .rows.groupBy("customer_id")
        .agg(
            F.count("*").alias("sale_count"),
            F.count(hop_time).alias("hop_count"),
            F.max(hop_time).alias("last_hop"),
        )
        .filter(F.col("hop_count") > 0)
    )


def _normalize_contacts(members: DataFrame) -> DataFrame:
    """Normalize each member's phone number and email address, dropping blanks and placeholders."""
    phone = F.regexp_replace("customer_phone", "[^0-9]", "")
    email = lower_ascii(F.trim("customer_email"))
    valid_contacts = F.array(
        F.when(phone.rlike("[1-9]"), phone), F.when(email.contains("@"), email)
    )
    return members.select(
        "customer_id", F.explode(valid_contacts).alias("contact")
    ).dropna()
