"""Tests that shards are balanced in bytes, clustered by dimension and numbered contiguously."""

import random
import zlib

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from shelfline.llm import queries
from shelfline.llm.sharding import assign_shards, write_shards
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    make_document_rows,
    with_conflicting_columns,
)
from tests.support.tables import read_rows


def assert_contiguous_slots(shards_pdf):
    for _, slots in shards_pdf.groupby("shard").slot:
        assert sorted(slots) == list(range(len(slots)))


def test_sample_documents_split_into_forty_balanced_shards(spark, sample_data):
    rows = read_rows(sample_data(0.1), "documents")
    texts = {row["doc_id"]: row["text"].encode() for row in rows}
    shards_pdf = queries.document_shards(spark, sample_data(0.1)).toPandas()
    assert sorted(
        zip(shards_pdf.doc_id, shards_pdf["size"], shards_pdf.text_crc32)
    ) == sorted(
        (doc_id, len(text) + 16, zlib.crc32(text)) for doc_id, text in texts.items()
    )
    sizes = shards_pdf.groupby("shard")["size"].sum()
    assert list(sizes.index) == list(range(40))
    assert (sizes - sizes.mean()).abs().max() <= shards_pdf["size"].max()
    assert_contiguous_slots(shards_pdf)


def test_splits_on_widest_dimension_until_leaves_reach_target_size(spark):
    docs = make_documents_df(
        spark, make_document_rows([f"{i:04}" for i in range(1600)])
    )
    x = F.col("doc_id") % 40
    y = F.floor(F.col("doc_id") / 40)
    shards_pdf = assign_shards(
        docs, [F.lit(7), x * 1000, y], target_bytes=400 * 20
    ).toPandas()
    quadrants = 2 * (shards_pdf.doc_id % 40 // 20) + shards_pdf.doc_id // 800
    assert (shards_pdf.shard == quadrants).all()
    assert_contiguous_slots(shards_pdf)


def test_splits_large_duplicate_group_and_colocates_small_groups(spark):
    rng = random.Random(0)
    duplicate_pairs = [f"{i} " + "x" * rng.randrange(40) for i in range(1500)] * 2
    docs = make_documents_df(
        spark, make_document_rows([*duplicate_pairs, *["y" * 24] * 3000])
    )
    shards_pdf = assign_shards(docs, [F.length("text")], shards=5).toPandas()
    sizes = shards_pdf.groupby("shard")["size"].sum()
    shards_per_text = shards_pdf.groupby("text").shard.nunique()
    assert (sizes / sizes.mean()).between(0.95, 1.05).all()
    assert list(shards_per_text.index[shards_per_text > 1]) == ["y" * 24]


def test_edge_case_rows_are_assigned_and_written_in_slot_order(spark, tmp_path):
    rows = make_document_rows([*EDGE_CASE_TEXTS, "z" * 10**6]) + [{"text": "twice"}] * 2
    dimensions = [F.length("text"), F.lit(float("nan")), F.col("doc_id") * float("inf")]
    assigned_df = assign_shards(
        with_conflicting_columns(make_documents_df(spark, rows)), dimensions, shards=3
    )
    write_shards(assigned_df, str(tmp_path / "shards"))
    shards_pdf = pq.read_table(tmp_path / "shards").to_pandas().astype({"shard": int})
    assert len(shards_pdf) == len(rows) and set(shards_pdf.point) == {"mine"}
    assert shards_pdf.groupby("shard").slot.is_monotonic_increasing.all()
    assert_contiguous_slots(shards_pdf)
