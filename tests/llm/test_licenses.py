"""Tests for exact matching of key phrases and fuzzy matching of license notices."""

import random
import re

import pytest

from shelfline.llm import queries
from shelfline.llm.license_templates import NOTICES, Template
from shelfline.llm.licenses import scan_licenses
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    make_documents_df,
    lower_ascii,
    make_document_rows,
    prose,
    with_conflicting_columns,
    write_corpus,
)
from tests.support.tables import collect_rows

PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}


def reference_findings(text):
    words = re.findall("[0-9a-z\x80-\U0010ffff]+", lower_ascii(text))
    matches = [
        (start, label)
        for start in range(len(words))
        for phrase, label in PHRASES.items()
        if " ".join(words[start : start + phrase.count(" ") + 1]) == phrase
    ]
    return {
        "n_words": len(words),
        "n_base": len(matches),
        "first_word": matches[0][0] if matches else None,
        "last_word": matches[-1][0] if matches else None,
        "base_labels": ",".join(sorted({label for _, label in matches})),
    }


def test_key_phrases_match_brute_force_search(spark, tmp_path):
    rng = random.Random(0)
    fragments = [
        "CC",
        "by",
        "cc-by",
        "All rights",
        "RESERVED.",
        "general\npublic",
        "license",
        "byé",
    ]
    random_texts = [" ".join(rng.choices(fragments, k=length)) for length in range(60)]
    texts = [
        *EDGE_CASE_TEXTS,
        *random_texts,
        "cc by " * 2000,
        f"{prose(1, 100_000)} CC_BY",
    ]
    data_dir = write_corpus(tmp_path, documents=make_document_rows(texts) * 2)
    rows = collect_rows(queries.license_findings(spark, data_dir))
    assert len(rows) == 2 * len(texts)
    for row in rows:
        expected = reference_findings(texts[row["doc_id"]])
        assert row == row | expected | {"labels": expected["base_labels"]}
        assert row["score"] == bool(expected["n_base"])


def test_votes_on_adjacent_diagonals_merge_into_one_verified_span(spark):
    words = [f"w{i}" for i in range(40)]
    template = Template("made-up", " ".join(words), must_keep="w30 w31")
    variants = [
        (words, [(3, 42, 1)]),
        ([*words, *words], [(3, 42, 1), (43, 82, 1)]),
        ([*words[:9], "x", "y", *words[9:20], *words[21:]], [(3, 43, 39 / 41)]),
        ([*words[:9], "x", *words[10:]], [(3, 42, 39 / 40)]),
        (words[8:], [(3, 34, 0.8)]),
        (words[9:], []),
        ([*words[:30], "x", *words[31:]], []),
        ([*words[20:], *words[:20]], []),
        ([*words[:20], *"x" * 30, *words[20:]], []),
    ]
    rows = make_document_rows(
        [f"One, two, three: {' '.join(variant)}. End" for variant, _ in variants]
    )
    findings = collect_by_doc_id(
        scan_licenses(
            with_conflicting_columns(make_documents_df(spark, rows)), [template]
        )
    )
    for doc_id, (_, expected_spans) in enumerate(variants):
        matches = findings[doc_id]["matches"]
        assert [
            (match["first_word"], match["last_word"], match["score"])
            for match in matches
        ] == expected_spans


def test_each_notice_matches_own_label_and_not_related_licenses(spark):
    rows = make_document_rows([template.wording for template in NOTICES])
    findings = collect_by_doc_id(scan_licenses(make_documents_df(spark, rows), NOTICES))
    for doc_id, template in enumerate(NOTICES):
        labels = {match["label"] for match in findings[doc_id]["matches"]}
        assert template.label in labels and all(map(template.label.startswith, labels))


def test_rejects_template_missing_its_required_words(spark):
    with pytest.raises(ValueError, match="must keep"):
        scan_licenses(
            make_documents_df(spark, []),
            [Template("label", "some wording", "other words")],
        )
