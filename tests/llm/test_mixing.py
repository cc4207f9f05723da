"""Tests that source targets respect weights and caps, and that sampling approximates them."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from shelfline.llm import queries
from shelfline.llm.bounded import salted_join
from shelfline.llm.mixing import mix_sources, plan_mix
from tests.llm.corpus import (
    make_documents_df,
    make_document_rows,
    with_conflicting_columns,
    write_corpus,
)
from tests.support.tables import collect_rows


def test_excess_budget_is_redistributed_until_no_source_exceeds_cap(spark, tmp_path):
    counts = {"Z": 100, "a": 3000, "é": 900, "🥛": 0, None: 4000}
    sources = [source for source, count in counts.items() for _ in range(count)]
    rows = [
        {"doc_id": doc_id, "source": source, "text": "word"}
        for doc_id, source in enumerate(sources)
    ]
    rows += make_document_rows([None, " "], first=-2, source="🥛")
    mix_pdf = queries.source_mix(
        spark, write_corpus(tmp_path, documents=rows)
    ).toPandas()
    totals = mix_pdf.groupby(["source_size", "target"]).taken.sum()
    # Of 12,000 words, capped sources get 0 + 200 + 1,800; the two with weight 1 split the rest.
    assert list(totals.index) == [
        (0, 0),
        (100, 200),
        (900, 1800),
        (3000, 5000),
        (4000, 5000),
    ]
    assert list(totals) == pytest.approx([0, 200, 1800, 5000, 5000], rel=0.02)
    assert len(mix_pdf) == len(rows) and (mix_pdf.taken <= 2 * mix_pdf["size"]).all()


def test_rows_are_replicated_as_planned_regardless_of_partitioning(spark):
    rows = make_document_rows(["a b"] * 100, source="up") + make_document_rows(
        ["c d"] * 300, first=100, source=None
    )
    rows += (
        make_document_rows(["e f"] * 100, first=400, source="left out")
        + [{"source": "up"}] * 2
    )
    docs = with_conflicting_columns(make_documents_df(spark, rows))
    weights = {"up": 1, None: 1, "absent": 5}
    plan = collect_rows(plan_mix(docs, weights))
    assert {(row["source"], row["target"], row["copies"]) for row in plan} == {
        ("up", 500, 2),
        ("up", 500, 3),
        (None, 500, 0),
        (None, 500, 1),
        ("left out", 0, 0),
    }
    mixed_df = mix_sources(docs.repartition(7), weights)
    assert mixed_df.dtypes == docs.dtypes
    assert Counter((row.doc_id, row.size) for row in mixed_df.collect()) == Counter(
        (row["doc_id"], "mine") for row in plan for _ in range(row["copies"])
    )


def test_hot_key_is_distributed_across_partitions(spark, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    configure("spark.sql.adaptive.enabled", "false")
    df = spark.range(8000).withColumn("key", F.greatest(F.col("id") - 6000, F.lit(0)))
    key_counts_df = df.groupBy("key").agg(F.count("*").alias("uses"))
    joined_df = salted_join(df, key_counts_df, "key", spread_by=F.col("id"))
    partition_sizes = [
        size for _, size in joined_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 8000 and max(partition_sizes) < 2500
