"""Export member data for third parties, limited to what each member consented to share."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfline.operators.ranking import first_per_group
from shelfline.sources.dataset import Source, open_dataset
from shelfline.sources.editions import publish_results

MEMBER_EXPORT = "member_export"

# Maps each PII column to the consent flag that must be exactly "Y" for it to be shared.
CONSENT_FLAGS = {
    "customer_phone": "consent_phone",
    "customer_email": "consent_email",
    "customer_birth_date": "consent_birthdate",
}


def consented_member_export(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Export members who gave any consent, with their consented fields and most visited store.

    Fields without consent are nulled in the scan stage, so they never reach a shuffle file. The
    plain Parquet folder `<target>/member_export` contains only the latest export and is the one to
    share.
    """
    data = open_dataset(spark, source)
    masked_columns = [
        F.when(F.col(flag) == "Y", F.col(column)).alias(column)
        for column, flag in CONSENT_FLAGS.items()
    ]
    members = data.table(
        "loyalty_member", where=F.array_contains(F.array(*CONSENT_FLAGS.values()), "Y")
    ).select("customer_id", "customer_name", *masked_columns)
    visit_counts = (
        data.table(
            "sale",
            where=F.col("customer_id").isNotNull() & F.col("store_id").isNotNull(),
        )
        .groupBy("customer_id", F.col("store_id").alias("usual_store_id"))
        .count()
    )
    most_visited_stores = first_per_group(
        visit_counts, ["customer_id"], [F.desc("count"), "usual_store_id"]
    )
    export = members.join(most_visited_stores.drop("count"), "customer_id", "left")
    return publish_results(spark, target, {MEMBER_EXPORT: export})[MEMBER_EXPORT]
