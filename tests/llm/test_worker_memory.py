"""Tests that Python workers use bounded memory per batch of texts and release it afterwards."""

import tracemalloc

import pyarrow as pa

from shelfline.llm import batches
from shelfline.llm.word_splitting import build_character_class_table, split_words


def test_word_splitting_memory_overhead_is_below_input_size():
    texts = pa.array(["one two three four " * 100] * 4000)
    char_classes = build_character_class_table()
    split_words(texts[:1], char_classes)
    tracemalloc.start()
    try:
        words = split_words(texts, char_classes)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert words.value_lengths().to_pylist() == [401] * len(texts)
    assert peak_bytes - words.nbytes < texts.nbytes


def test_memory_is_released_after_last_slice_of_batch(monkeypatch):
    events = []
    monkeypatch.setattr(batches, "release_memory", lambda: events.append("released"))
    events.extend(batches.iter_text_slices(pa.array(["abc", "def"]), slice_bytes=4))
    assert events == [slice(0, 1), slice(1, 2), "released"]
