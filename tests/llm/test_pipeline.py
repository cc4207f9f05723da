"""Tests for the end-to-end corpus pipeline and for queries on empty or all-null tables."""

import re
from collections import Counter

import pytest

import corpus_pipeline
from shelfline.llm import queries
from shelfline.llm.__main__ import main
from shelfline.llm.bpe import decode
from shelfline.scratch import materialize
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    make_document_rows,
    prose,
    with_conflicting_columns,
    write_corpus,
)
from tests.support.tables import collect_rows

NATIVE_SPARK_QUERIES = [
    queries.source_mix,
    queries.document_shards,
    queries.texts_without_boilerplate,
    queries.license_findings,
]
PER_DOCUMENT_QUERIES = [
    *NATIVE_SPARK_QUERIES,
    queries.near_duplicate_groups,
    queries.toxicity_scores,
    queries.token_digests,
    queries.quality_verdicts,
    queries.document_languages,
]


def test_each_stage_processes_previous_stage_output(spark):
    footer = prose(0, 8)
    # Texts 6 and 7 become duplicates only after the footer is removed.
    texts = [f"{prose(seed, 30)}\n{footer}" for seed in range(1, 8)]
    texts += [prose(7, 30), None, "", "12 34", "우유 한 잔"]
    rows = [
        {"doc_id": i, "text": text, "lang": "aa" if i < 7 else None, "source": f"s{i}"}
        for i, text in enumerate(texts)
    ]
    rows[0]["source"] = rows[1]["doc_id"] = None
    docs = input_df = with_conflicting_columns(
        make_documents_df(spark, [*rows, rows[2]])
    )
    results = []
    for _, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_df.dtypes
        docs = materialize(stage(spark, docs, ""))
        results.append(collect_rows(docs))
    identified, cleaned, deduplicated, mixed, _ = (
        Counter(row["doc_id"] for row in result) for result in results
    )

    assert identified == cleaned == Counter([0, None, 2, 2, 3, 4, 5, 6, 7])
    for row in results[1]:
        assert footer not in row["text"] and row["n_chars"] == len(row["text"])
    assert deduplicated == Counter([0, None, 2, 3, 4, 5, 6])
    assert mixed != deduplicated and max(mixed.values()) == 2
    assert all(row in results[2] and row["key"] == "mine" for row in results[3])
    decoded_df = docs.select(
        decode("token_ids", queries.load_production_vocabulary()).cast("string")
    )
    assert sorted(decoded_df.collect()) == sorted((row["text"],) for row in results[3])


def test_tokenize_reports_whether_text_round_trips(spark):
    # The last text is deliberately invalid UTF-8, which the encoder has to repair.
    texts = [None, *(text.encode() for text in EDGE_CASE_TEXTS[1:]), b"mi\xfflk"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text binary")
    tokens_df = corpus_pipeline.tokenize(
        spark, docs.withColumn("text", docs.text.cast("string")), ""
    )
    assert tokens_df.columns == ["doc_id", "token_ids", "n_tokens", "round_trips"]
    actual = [row.round_trips for row in sorted(tokens_df.collect())]
    assert actual == [True] * len(EDGE_CASE_TEXTS) + [False]


def test_cli_writes_job_output(spark, tmp_path):
    data_dir = write_corpus(
        tmp_path, documents=make_document_rows(["Released under the MIT License."])
    )
    main(["license_findings", data_dir, f"{tmp_path}/found"])
    assert spark.read.parquet(f"{tmp_path}/found").first().labels == "mit"


@pytest.mark.parametrize(
    "query", [*PER_DOCUMENT_QUERIES, queries.nearest_embeddings, corpus_pipeline.run]
)
def test_empty_tables(spark, tmp_path, query):
    assert query(spark, write_corpus(tmp_path)).collect() == []


@pytest.mark.parametrize("query", PER_DOCUMENT_QUERIES)
def test_duplicate_all_null_rows(spark, tmp_path, capsys, query):
    result_df = query(
        spark, write_corpus(tmp_path, documents=[{}] * 3, labels=[{}] * 3)
    )
    assert len(result_df.collect()) == 3
    result_df.explain()
    forbidden_operators = "Cartesian|NestedLoop" + "|Python|Arrow|Pandas" * (
        query in NATIVE_SPARK_QUERIES
    )
    assert not re.search(forbidden_operators, capsys.readouterr().out)
