"""Tests for deobfuscation and toxicity scoring. All texts and obfuscations are synthetic."""

from itertools import product

import pytest

from shelfline.llm import deobfuscation, queries
from shelfline.llm.toxicity import score_toxicity, train_toxicity_model
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    make_documents_df,
    make_document_rows,
    prose,
    with_conflicting_columns,
)
from tests.support.tables import read_rows

OBFUSCATED_TEXTS = {
    "1d10t": "idiot",
    "I D I O T!": "idiot!",
    "i.d.1.o.t": "idiot",
    "i  d  i  o  t": "idiot",
    "i - d - 1 - o - t": "idiot",
    "idiooooot": "idiot",
    "id*ot": "idiot",
    "w0rthle$$": "worthless",
    "worthlessssss": "worthless",
    "$7up!d": "stupid",
    "s t u p i d i d i o t": "stupid idiot",
    "stupid$$$": "stupid$$$",
}


@pytest.fixture(scope="module")
def model(spark):
    insults = ["idiot", "worthless", "stupid"]
    toxic_texts = [
        f"{prose(seed)} {insults[seed % 3]}, {prose(-seed, 9)}" for seed in range(45)
    ]
    docs = make_documents_df(
        spark, make_document_rows([*toxic_texts, *map(prose, range(45, 150))])
    )
    labels = [(doc_id, int(doc_id < 45)) for doc_id in range(150)] * 2 + [
        (None, 1),
        (149, None),
        (150, 1),
    ]
    return train_toxicity_model(
        docs, spark.createDataFrame(labels, "doc_id long, toxic int")
    )


def test_obfuscated_words_are_restored_and_score_same_as_plain_words(spark, model):
    def score_words(words):
        texts = [f"{prose(900, 20)} {word} {prose(901, 20)}" for word in words]
        predictions = collect_by_doc_id(
            score_toxicity(make_documents_df(spark, make_document_rows(texts)), model)
        )
        return [
            (row["restored_text"], row["score"])
            for _, row in sorted(predictions.items())
        ]

    plain_results = score_words(OBFUSCATED_TEXTS.values())
    assert score_words(OBFUSCATED_TEXTS) == plain_results
    for word, (text, score) in zip(OBFUSCATED_TEXTS.values(), plain_results):
        assert word in text and score > 0.5


def test_clean_and_edge_case_texts_score_low_and_preserve_numbers(spark, model):
    numeric_text = "room 101 costs $5, or 1 000 + 4 = 1004 in 2025"
    texts = [numeric_text, *EDGE_CASE_TEXTS, prose(999, 200_000), "a1" * 3000]
    predictions = collect_by_doc_id(
        score_toxicity(
            with_conflicting_columns(
                make_documents_df(spark, make_document_rows(texts))
            ),
            model,
        )
    )
    assert (
        predictions[0]["restored_text"] == numeric_text
        and predictions[1]["restored_text"] == ""
    )
    assert all(
        0 <= row["score"] < 0.5 and row["verdict"] == "mine"
        for row in predictions.values()
    )


@pytest.mark.parametrize("span", ["1d10t", "s-t-u", "le$$$", "ooo1", "*a*", "7 7 e"])
def test_viterbi_finds_minimum_cost_path(model, span):
    def compute_path_cost(path):
        bits, word = 0, " "
        for decoded_char, channel_bits in [*path, (" ", 0)]:
            bits += channel_bits
            if not decoded_char and word == " ":
                return float("inf")
            if decoded_char.isalpha() or (decoded_char and word != " "):
                word += decoded_char if decoded_char.isalpha() else " "
                bits += model.characters.bits(word[-5:])
            if word.endswith(" "):
                word = " "
        return bits

    min_cost = min(map(compute_path_cost, product(*deobfuscation.build_lattice(span))))
    assert deobfuscation.decode_span(span, model.characters)[0] == pytest.approx(
        min_cost
    )


def test_single_class_model_scores_every_text_with_class_prior(spark):
    docs = make_documents_df(spark, make_document_rows([prose(1), prose(2), None]))
    labels_df = spark.createDataFrame([(0, 1), (1, 1)], "doc_id long, toxic int")
    scores = (
        score_toxicity(docs, train_toxicity_model(docs, labels_df))
        .select("score")
        .collect()
    )
    assert [score for (score,) in scores] == pytest.approx([0.7] * 3)


def test_held_out_recall_and_precision_on_sample_documents(spark, sample_data):
    predictions = collect_by_doc_id(queries.toxicity_scores(spark, sample_data(0.1)))
    outcomes = [
        (row["toxic"], predictions[row["doc_id"]]["predicted"])
        for row in read_rows(sample_data(0.1), "labels")
        if predictions[row["doc_id"]]["held_out"]
    ]
    true_pos, false_neg, false_pos = map(outcomes.count, [(1, 1), (1, 0), (0, 1)])
    assert (
        true_pos / (true_pos + false_neg) > 0.85
        and true_pos / (true_pos + false_pos) > 0.95
    )
