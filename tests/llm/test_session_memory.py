"""Tests that driver memory is released after building models and dictionaries."""

import pyarrow as pa
import pytest

from shelfline.llm import bpe, language
from tests.llm.corpus import make_documents_df, make_document_rows, prose


@pytest.fixture
def docs(spark):
    return make_documents_df(
        spark, make_document_rows([prose(seed, 200) for seed in range(4)], lang="aa")
    )


@pytest.fixture
def events(docs, monkeypatch):
    """Record calls to `toArrow` and `release_memory` in order."""
    calls, original_to_arrow = [], type(docs).toArrow

    def recording_to_arrow(df):
        calls.append("collected")
        return original_to_arrow(df)

    monkeypatch.setattr(type(docs), "toArrow", recording_to_arrow)
    for module in (language, bpe):
        monkeypatch.setitem(
            vars(module), "release_memory", lambda: calls.append("released")
        )
    return calls


def test_training_releases_memory_except_model_arrays(docs, events):
    model = language.train_language_model(docs)
    assert all(column.flags.owndata for column in model.trees["aa"])
    assert events == ["collected", "released"]


def test_encoding_releases_dictionary_after_broadcast(docs, events):
    bpe.encode(docs, [bytes([byte]) for byte in range(256)])
    assert events == ["collected", "released"]
