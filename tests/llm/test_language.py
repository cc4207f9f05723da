"""Tests for PPM code lengths and language identification of held-out documents."""

import math
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from shelfline.llm import language, queries
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    make_documents_df,
    make_document_rows,
    prose,
    with_conflicting_columns,
)
from tests.support.tables import read_rows

ALPHABETS = {"aa": "aeiourstnlmd", "bb": "aéöükzwchgs", "cc": "аеиопрстнк"}
EXAMPLES = {
    lang: [prose(seed, 200, letters) for seed in range(8)]
    for lang, letters in ALPHABETS.items()
}


def examples(spark):
    rows = [
        row
        for lang, texts in EXAMPLES.items()
        for row in make_document_rows([*texts, None], lang=lang)
    ]
    return make_documents_df(spark, rows + make_document_rows(["without a language"]))


@pytest.fixture(scope="module")
def model(spark):
    return language.train_language_model(examples(spark), order=3)


def iter_ngram_contexts(text, order):
    padded = b"\xff" * order + text.encode()
    for i in range(order, len(padded)):
        yield [padded[i - length : i] for length in range(order, -1, -1)], padded[i]


def reference_bits(training_texts, text, order):
    context_counts, bits = defaultdict(Counter), 0.0
    for contexts, byte in (
        pair
        for example in training_texts
        for pair in iter_ngram_contexts(example, order)
    ):
        for context in contexts:
            context_counts[context][byte] += 1
    for contexts, byte in iter_ngram_contexts(text, order):
        excluded = set()
        for counts in filter(None, map(context_counts.get, contexts)):
            total = len(counts) + sum(
                n for symbol, n in counts.items() if symbol not in excluded
            )
            bits += math.log2(total / (counts[byte] or len(counts)))
            if counts[byte]:
                break
            excluded |= set(counts)
        else:
            bits += math.log2(256 - len(excluded))
    return bits


def test_code_lengths_match_reference_across_slice_boundaries(model, monkeypatch):
    monkeypatch.setattr(language, "SLICE_BYTES", 7)
    texts = [
        *EDGE_CASE_TEXTS[1:],
        "",
        *(prose(99, 30, letters) for letters in ALPHABETS.values()),
    ]
    expected = [
        [reference_bits(EXAMPLES[lang], text, 3) for text in texts]
        for lang in model.trees
    ]
    assert language.compute_code_lengths(pa.array(texts), model) == pytest.approx(
        np.array(expected)
    )


def test_pruned_tree_respects_node_limit_and_stays_normalized(spark):
    pruned_model = language.train_language_model(
        examples(spark), order=2, max_nodes=300
    )
    for tree in pruned_model.trees.values():
        assert 50 < len(tree.grams) <= 100
        for context in (b"\xff\xff", b" a", b"st", "а".encode(), b"??"):
            ngrams = int.from_bytes(b"\x01" + context + b"\x00") + np.arange(256)
            assert np.exp2(
                -language._gram_bits(ngrams, tree, 2)
            ).sum() == pytest.approx(1)


def test_pruned_counts_go_to_escape_symbol_not_retained_ngrams(spark, model):
    pruned_model = language.train_language_model(
        examples(spark), order=3, max_nodes=300
    )
    for lang, full_tree in model.trees.items():
        is_retained = np.isin(full_tree.grams, pruned_model.trees[lang].grams)
        assert not is_retained.all() and pruned_model.trees[lang].bits == pytest.approx(
            full_tree.bits[is_retained]
        )


def test_many_languages_do_not_cause_pruning(spark):
    rare_languages_df = make_documents_df(
        spark, [{"text": "zq", "lang": f"rare {i}"} for i in range(1000)]
    )
    large_model = language.train_language_model(
        examples(spark).unionByName(rare_languages_df)
    )
    texts = [EXAMPLES["aa"][0], prose(99, 30)]
    bits_by_lang = dict(
        zip(
            large_model.trees,
            language.compute_code_lengths(pa.array(texts), large_model),
        )
    )
    assert len(bits_by_lang) == 1003
    assert bits_by_lang["aa"] == pytest.approx(
        [reference_bits(EXAMPLES["aa"], text, 4) for text in texts]
    )


def test_rejects_texts_without_letters_or_in_unknown_languages(spark, model):
    known_texts = [prose(50, 12, letters) for letters in ALPHABETS.values()] + [
        prose(51, 500_000)
    ]
    docs = with_conflicting_columns(
        make_documents_df(
            spark, make_document_rows([*known_texts, None, "", "12 !?", "우유 한 잔"])
        )
    )
    predictions = [
        row
        for _, row in sorted(
            collect_by_doc_id(language.identify_languages(docs, model)).items()
        )
    ]
    assert [row["lang_pred"] for row in predictions[:7]] == [
        *ALPHABETS,
        "aa",
        "und",
        "und",
        "und",
    ]
    assert [round(row["score"], 3) for row in predictions[:7]] == [1, 1, 1, 1, 0, 0, 0]
    identified_df = language.drop_unidentified(docs, model)
    assert identified_df.dtypes == docs.dtypes and sorted(
        collect_by_doc_id(identified_df)
    ) == [0, 1, 2, 3]


def test_held_out_accuracy_on_sample_documents(spark, sample_data):
    predictions = collect_by_doc_id(
        queries.document_languages(spark, sample_data(0.01))
    )
    is_correct = [
        predictions[row["doc_id"]]["lang_pred"] == row["lang"]
        for row in read_rows(sample_data(0.01), "documents")
        if predictions[row["doc_id"]]["held_out"]
    ]
    assert len(is_correct) > 150 and np.mean(is_correct) > 0.98
