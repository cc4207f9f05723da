"""Deobfuscate words ("1d10t", "i d i o t", "idiooot") with a noisy-channel model.

The channel model maps each observed character to its candidates: itself, a lookalike letter, or a
deletion if it is a separator or a repeat. The candidates form a lattice, and the Viterbi algorithm
finds the path with the lowest combined cost in bits under the channel and a character language
model. Text without leetspeak, spaced-out letters or repeated letters is not decoded.
"""

import re
from collections.abc import Iterator
from functools import cache
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfline.llm.bounded import keep_most_frequent
from shelfline.llm.columns import text_or_empty

# Candidate letters for each leetspeak digit or symbol. An asterisk can mask any vowel.
LOOKALIKES = {
    "0": "o",
    "1": "il",
    "2": "z",
    "3": "e",
    "4": "a",
    "5": "s",
    "6": "bg",
    "7": "t",
    "8": "b",
    "9": "g",
    "@": "a",
    "$": "s",
    "!": "il",
    "|": "il",
    "+": "t",
    "*": "aeiou",
}
SEPARATORS = " ._*-"
# Channel costs in bits: substitute a lookalike, drop a repeat, drop a separator, keep a symbol.
LOOKALIKE_BITS = 3
REPEAT_BITS = 2
SPACER_BITS = 1
SIGN_BITS = 7
UNSEEN_LETTER_BITS = 16
# The language model's symbol for the start and the end of a word.
WORD_BOUNDARY = " "

_LETTER = r"[^\W\d_]"
_DIGIT_OR_SYMBOL = r"[0-9@$!|+*]"
_SINGLE_CHAR = r"(?:[^\W_]|[@$!|+])"
_SPACED_OUT = rf"{_SINGLE_CHAR}(?:[{SEPARATORS}]+{_SINGLE_CHAR}(?![^\W_])){{2,}}"
_OBFUSCATED_SPELLING = rf"[\w@$!|+*]*?(?:({_LETTER})(?:\1\1|[0-9@$])|{_DIGIT_OR_SYMBOL}{_LETTER})(?:[!|+*]*[\w@$])*"
_OBFUSCATED_SPAN = re.compile(
    rf"(?<![\w@$!|+*])(?:{_SPACED_OUT}|{_OBFUSCATED_SPELLING})"
)


class CharacterModel(NamedTuple):
    """A within-word character n-gram back-off model with Witten-Bell escape probabilities."""

    order: int
    gram_bits: dict[str, float]
    escape_bits: dict[str, float]

    def bits(self, gram: str) -> float:
        """Return the cost in bits of the n-gram's last character given the preceding ones."""
        backoff_bits = 0.0
        while gram and gram not in self.gram_bits:
            backoff_bits += self.escape_bits.get(gram[:-1], 0.0)
            gram = gram[1:]
        return backoff_bits + self.gram_bits.get(gram, UNSEEN_LETTER_BITS)


def train_character_model(
    docs: DataFrame, order: int = 5, max_grams: int = 200_000
) -> CharacterModel:
    """Train a model on the most frequent within-word n-grams of up to `order` characters.

    Words with the same letter three times in a row are excluded, so that elongated spellings are
    not learned as valid.
    """
    tokens = F.regexp_extract_all(text_or_empty("text"), F.lit(r"\p{L}+"), 0)
    word_counts = docs.select(F.explode(tokens).alias("word")).groupBy("word").count()
    padded = F.concat(F.lit(WORD_BOUNDARY), F.lower("word"), F.lit(WORD_BOUNDARY))
    words = word_counts.filter(~padded.rlike(r"(.)\1\1")).withColumn(
        "chars", F.split(padded, "")
    )
    shifted = [F.slice("chars", start + 1, F.size("chars")) for start in range(order)]
    windows = words.select("count", F.inline(F.arrays_zip(*shifted)))
    char_columns = windows.columns[1:]
    grams = F.array([F.concat(*char_columns[: last + 1]) for last in range(order)])
    counts = (
        windows.select("count", F.explode(grams).alias("gram"))
        .dropna()
        .groupBy("gram")
        .agg(F.sum("count").alias("n"))
    )
    window = Window.partitionBy("context")
    mass = F.sum(F.col("n") + 1).over(window)
    table = (
        keep_most_frequent(counts, max_grams)
        .withColumn("context", F.left("gram", F.length("gram") - 1))
        .select(
            "gram",
            "context",
            F.log2(mass / F.col("n")),
            F.log2(mass / F.count("*").over(window)),
        )
        .toArrow()
    )
    grams, contexts, bits, escape_bits = (
        column.to_pylist() for column in table.columns
    )
    return CharacterModel(
        order, dict(zip(grams, bits)), dict(zip(contexts, escape_bits))
    )


def restore_texts(texts: pa.Array, model: CharacterModel) -> pa.Array:
    """Lowercase the texts and replace each obfuscated span with its most likely decoding."""
    restore = cache(lambda span: decode_span(span, model)[1])
    restored = [
        _OBFUSCATED_SPAN.sub(lambda match: restore(match[0]), text.lower())
        for text in texts.to_pylist()
    ]
    return pa.array(restored, pa.string())


def decode_span(span: str, model: CharacterModel) -> tuple[float, str]:
    """Return the cost in bits and the text of the Viterbi path through the span's lattice.

    A state is the suffix of the current word, limited to the model's context length. Each state
    stores its lowest cost and a linked list of the characters on that path.
    """
    states = {WORD_BOUNDARY: (0.0, ())}
    for candidates in [*build_lattice(span), [(WORD_BOUNDARY, 0)]]:
        next_states = {}
        for context, (cost, path) in states.items():
            for char, channel_bits in candidates:
                if char.isalpha():
                    next_context = (context + char)[1 - model.order :]
                    total = cost + channel_bits + model.bits(context + char)
                elif context != WORD_BOUNDARY:
                    next_context = WORD_BOUNDARY if char else context
                    total = (
                        cost
                        + channel_bits
                        + (model.bits(context + WORD_BOUNDARY) if char else 0)
                    )
                elif char:
                    next_context = WORD_BOUNDARY
                    total = cost + channel_bits
                else:
                    # Deletions are not allowed between words.
                    continue
                if (
                    next_context not in next_states
                    or total < next_states[next_context][0]
                ):
                    next_states[next_context] = (total, (char, path))
        states = next_states
    cost, (_, path) = states[WORD_BOUNDARY]
    reversed_chars = []
    while path:
        char, path = path
        reversed_chars.append(char)
    return cost, "".join(reversed(reversed_chars))


def build_lattice(span: str) -> Iterator[list[tuple[str, int]]]:
    """Yield the (candidate, cost) pairs for each observed character. '' denotes a deletion."""
    for prev_char, char in zip("\n" + span, span):
        is_repeat = char == prev_char
        is_letter_or_space = char.isalpha() or char == " "
        candidates = [
            (char, 0 if is_letter_or_space else REPEAT_BITS if is_repeat else SIGN_BITS)
        ]
        candidates += [(letter, LOOKALIKE_BITS) for letter in LOOKALIKES.get(char, "")]
        if is_repeat or char in SEPARATORS:
            candidates.append(("", REPEAT_BITS if is_repeat else SPACER_BITS))
        yield candidates
