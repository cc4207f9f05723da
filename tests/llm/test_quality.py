"""Tests for quality metrics and likelihood-ratio classification of held-out documents."""

import numpy as np

from shelfline.llm import queries
from shelfline.llm.quality import evaluate_quality
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    make_documents_df,
    make_document_rows,
    prose,
    with_conflicting_columns,
    split_words,
    write_corpus,
)
from tests.support.tables import read_rows, collect_rows


def reference_metrics(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    starts_by_ngram = {}
    for start in range(len(words) - 4):
        starts_by_ngram.setdefault(tuple(words[start : start + 5]), []).append(start)
    repeated_starts = [
        start
        for starts in starts_by_ngram.values()
        if len(starts) > 1
        for start in starts
    ]
    repeated_positions = {
        start + offset for start in repeated_starts for offset in range(5)
    }
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(character in "#*$%&|<>" for character in text or ""),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_positions),
        "base_failed": len(words) < 10
        or 100 * len(repeated_positions) > 20 * len(words),
    }


def test_metrics_match_reference_on_edge_case_texts(spark):
    boundary_texts = [
        f"a b c d e {prose(1, filler_words)} a b c d e" for filler_words in (39, 40)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *boundary_texts,
        "x " * 6,
        "<b>50% & #1|$2*</b>",
        prose(2, 300_000),
    ]
    docs = with_conflicting_columns(
        make_documents_df(spark, make_document_rows(texts) + [{}] * 2)
    )
    rows = collect_rows(evaluate_quality(docs, log_ratios=np.zeros(8)))
    assert len(rows) == len(texts) + 2
    for row in rows:
        expected = reference_metrics(row["text"])
        assert row == row | expected | {
            "kept": not expected["base_failed"],
            "measures": "mine",
        }


def test_classifies_held_out_documents_correctly(spark, sample_data, tmp_path):
    labels = read_rows(sample_data(0.1), "labels")
    held_out_labels = labels[::4]
    train_labels = [row for i, row in enumerate(labels) if i % 4]
    documents = read_rows(sample_data(0.1), "documents")
    data_dir = write_corpus(tmp_path, documents=documents, labels=train_labels)
    predictions = collect_by_doc_id(queries.quality_verdicts(spark, data_dir))

    def compute_pass_rate(quality):
        rows = [
            predictions[row["doc_id"]]
            for row in held_out_labels
            if row["quality"] == quality
        ]
        return np.mean([row["kept"] for row in rows if not row["base_failed"]])

    assert compute_pass_rate(1) > 0.99 and compute_pass_rate(0) < 0.1
