"""Pre-tokenization: split texts into the words that a byte-level tokenizer encodes separately.

The words are exactly the matches of `SPLIT_PATTERN`. Match boundaries depend only on nearby
characters, so vectorized array operations find them several times faster than the regex.
"""

import sys

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

from shelfline.llm.batches import as_bytes, compute_text_slices

# The split pattern of the public 50k byte-level vocabularies, and its contraction suffixes.
SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
CONTRACTIONS = ["s", "t", "re", "ve", "m", "ll", "d"]

OTHER, LETTER, NUMBER, WHITE = range(4)
# Boundary detection uses many times the input size in memory, so it runs in chunks of this size.
WINDOW_BYTES = 1 << 18


def build_character_class_table() -> np.ndarray:
    """Build a lookup table from Unicode code point to character class."""
    kinds = np.full(sys.maxunicode + 1, OTHER, np.uint8)
    all_chars = (
        np.arange(len(kinds), dtype="<u4")
        .tobytes()
        .decode("utf-32-le", "surrogatepass")
    )
    for kind, pattern in ((LETTER, r"\p{L}+"), (NUMBER, r"\p{N}+"), (WHITE, r"\s+")):
        for match in regex.finditer(pattern, all_chars):
            kinds[match.start() : match.end()] = kind
    return kinds


def split_words(texts: pa.Array, kinds: np.ndarray) -> pa.ListArray:
    """Split each text into a list of words that concatenate back to the original text."""
    return pa.concat_arrays(
        [
            _split_window(texts[window], kinds)
            for window in compute_text_slices(texts, WINDOW_BYTES)
        ]
    )


def _split_window(texts: pa.Array, kinds: np.ndarray) -> pa.ListArray:
    data = b"".join(as_bytes(texts))
    code_points = np.frombuffer(data.decode().encode("utf-32-le"), "<u4")
    text_char_offsets = np.cumulative_sum(pc.utf8_length(texts), include_initial=True)
    is_word_start = _word_bounds(code_points, kinds[code_points], text_char_offsets)
    is_start_byte = np.append(np.frombuffer(data, np.uint8) & 0xC0 != 0x80, True)
    is_start_byte[is_start_byte.copy()] = is_word_start
    word_offsets = np.flatnonzero(is_start_byte).astype(np.int32)
    words = pa.StringArray.from_buffers(
        len(word_offsets) - 1, pa.py_buffer(word_offsets), pa.py_buffer(data)
    )
    text_byte_offsets = np.cumulative_sum(pc.binary_length(texts), include_initial=True)
    return pa.ListArray.from_arrays(
        np.searchsorted(word_offsets, text_byte_offsets), words
    )


def _word_bounds(
    code_points: np.ndarray, kinds: np.ndarray, text_char_offsets: np.ndarray
) -> np.ndarray:
    """Return a per-character mask of word starts, with an extra entry for the end of the input."""
    is_text_boundary = np.zeros(len(code_points) + 1, bool)
    is_text_boundary[text_char_offsets] = True
    is_word_start = is_text_boundary.copy()
    is_word_start[1:-1] |= kinds[1:] != kinds[:-1]

    # Split off the last character of a whitespace run; a plain space attaches to the next word.
    is_last_whitespace = (
        (kinds[:-1] == WHITE) & (kinds[1:] != WHITE) & ~is_text_boundary[1:-1]
    )
    is_word_start[:-2] |= is_last_whitespace
    is_word_start[1:-1] &= ~(is_last_whitespace & (code_points[:-1] == ord(" ")))

    apostrophes = np.flatnonzero(is_word_start[:-1] & (code_points == ord("'")))
    for suffix in CONTRACTIONS:
        matches = apostrophes
        for offset, letter in enumerate(suffix, start=1):
            matches = matches[~is_text_boundary[matches + offset]]
            matches = matches[code_points[matches + offset] == ord(letter)]
        is_word_start[matches + 1] = False
        is_word_start[matches + 1 + len(suffix)] = True
    return is_word_start
