"""Byte-level byte-pair encoding (BPE) and decoding using a token rank file.

Merges are implemented as a fold over each word's bytes using Spark higher-order functions, with the
ranks in a map literal. Frequent words are encoded once into a size-bounded dictionary. Tasks split
texts into words and look them up, encoding any missing words inline. As a result, neither texts nor
tokens are shuffled.
"""

import base64
from collections.abc import Callable, Iterator, Sequence
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfline.llm.batches import map_texts, release_memory, iter_text_slices
from shelfline.llm.bounded import keep_most_frequent
from shelfline.llm.columns import large_literal, pack_rows, text_or_empty, unpack_rows
from shelfline.llm.word_splitting import build_character_class_table, split_words

# Slice size for word counting. Larger slices have a lower proportion of distinct words.
SPLIT_BYTES = 1 << 23
# For words longer than this many bytes, each step merges every occurrence of the best pair.
LONG_WORD_PARTS = 64
_PAIR_HASH_MULTIPLIER = 997

PairRank = Callable[[Column, Column], Column]


def read_vocabulary(path: str | Path) -> list[bytes]:
    """Return tokens in rank order from a local file with a base64 token and its rank per line."""
    lines = map(bytes.split, Path(path).read_bytes().splitlines())
    tokens = {int(rank): base64.b64decode(token) for token, rank in filter(None, lines)}
    return [tokens[rank] for rank in range(len(tokens))]


def encode(
    docs: DataFrame, vocabulary: Sequence[bytes], max_dictionary_size: int = 1_000_000
) -> DataFrame:
    """Add `token_ids`, encoding each word from `word_splitting` independently.

    Null text produces no tokens. The vocabulary must contain all 256 single bytes and rank each
    token after the two it is merged from, as BPE training does. The broadcast dictionary is capped
    at `max_dictionary_size` words of up to `LONG_WORD_PARTS` bytes; the cap doesn't affect the ids.
    """
    char_classes = build_character_class_table()
    merges = _build_merge_table(docs.sparkSession, vocabulary)

    def apply_bpe(word: Column) -> Column:
        """Encode a word, referencing `merges` only once so the optimizer inlines the constant."""
        return _let(
            F.col("merges"), lambda table: _encode_word(word, table, len(vocabulary))
        )

    counts = (
        docs.select(text_or_empty("text").alias("text"))
        .mapInArrow(partial(_count_words, kinds=char_classes), "word string, n long")
        .filter(F.octet_length("word") <= LONG_WORD_PARTS)
        .groupBy("word")
        .agg(F.sum("n").alias("n"))
    )
    sc = docs.sparkSession.sparkContext
    top_words = keep_most_frequent(counts, max_dictionary_size).repartition(
        sc.defaultParallelism
    )
    encoded_word = apply_bpe(F.col("word")).alias("ids")
    dictionary = top_words.withColumn("merges", merges).select("word", encoded_word)
    broadcast_dictionary = sc.broadcast(dictionary.toArrow())
    release_memory()
    segments = map_texts(
        "text",
        partial(
            _look_up_token_ids, kinds=char_classes, dictionary=broadcast_dictionary
        ),
        "array<struct<rare_word: string, known_ids: array<int>>>",
    )
    token_ids = F.transform(
        "stretches",
        lambda segment: F.concat(apply_bpe(segment["rare_word"]), segment["known_ids"]),
    )
    return unpack_rows(
        pack_rows(docs, stretches=segments, merges=merges),
        token_ids=F.flatten(token_ids),
    )


def decode(token_ids: Column | str, vocabulary: Sequence[bytes]) -> Column:
    """Decode token ids to bytes, which may not be valid UTF-8. Null input returns null."""
    tokens = large_literal(
        [base64.b64encode(token).decode() for token in vocabulary], "array<binary>"
    )
    # Casts between binary and string are lossless, and only strings can be joined in one pass.
    tokens = tokens.cast("array<string>")
    return F.array_join(
        F.transform(token_ids, lambda token_id: tokens[token_id]), ""
    ).cast("binary")


def _build_merge_table(spark: SparkSession, vocabulary: Sequence[bytes]) -> Column:
    """Build a lookup of the token id for each byte and the rank for each mergeable pair of ids.

    Spark map lookups are linear scans, so pairs are hashed into many small maps. The left id is the
    map key, and together with the bucket index it determines the right id. The literal is wrapped
    in a scalar subquery to keep its contents out of every plan that Spark prints and retains.
    """
    ranks = {token: rank for rank, token in enumerate(vocabulary)}
    byte_ids = [ranks.get(bytes([byte])) for byte in range(256)]
    if None in byte_ids:
        raise ValueError("a byte-level vocabulary must hold all 256 single bytes")
    buckets = [{} for _ in vocabulary]
    for token, rank in ranks.items():
        for split_pos in range(1, len(token)):
            left = ranks.get(token[:split_pos], rank)
            right = ranks.get(token[split_pos:], rank)
            if max(left, right) < rank:
                buckets[(left * _PAIR_HASH_MULTIPLIER + right) % len(buckets)][
                    left
                ] = rank
    id_type = pa.int32()
    struct_type = pa.struct(
        {"byte_ids": pa.list_(id_type), "ranks": pa.list_(pa.map_(id_type, id_type))}
    )
    return spark.createDataFrame(
        pa.table({"table": pa.array([(byte_ids, buckets)], struct_type)})
    ).scalar()


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once and pass it to `body`.

    Spark doesn't eliminate common subexpressions inside lambdas. Aggregating an empty array passes
    the initial value straight to the finish function without allocating.
    """
    return F.aggregate(F.array(), value, lambda acc, _: acc, lambda acc: body(acc))


def _encode_word(word: Column, table: Column, num_buckets: int) -> Column:
    """Encode a word's bytes as token ids by merging the best-ranked pair until none remain."""

    def apply_merges(ids: Column, buckets: Column) -> Column:
        def pair_rank(left: Column, right: Column) -> Column:
            return buckets[(left * _PAIR_HASH_MULTIPLIER + right) % num_buckets][left]

        short_ids = _merge_one_by_one(ids, pair_rank)
        long_ids = _merge_rank_by_rank(ids, pair_rank)
        return F.when(F.size(ids) <= LONG_WORD_PARTS, short_ids).otherwise(long_ids)

    # Latin-1 maps each byte to the code point with the same value.
    characters = F.split(F.decode(word.cast("binary"), "ISO-8859-1"), "")
    byte_ids = F.transform(
        characters, lambda character: table["byte_ids"][F.ascii(character)]
    )
    return _let(byte_ids, lambda ids: _let(table["ranks"], partial(apply_merges, ids)))


def _get_pair_ranks(ids: Column, pair_rank: PairRank) -> Column:
    """Return the rank of each id paired with its predecessor, or null if they can't be merged."""
    return F.transform(
        ids, lambda right, index: pair_rank(F.get(ids, index - 1), right)
    )


def _merge_one_by_one(ids: Column, pair_rank: PairRank) -> Column:
    """Merge one pair per step, keeping ranks in the accumulator so each step needs two lookups."""

    def make_state(tokens: Column, ranks: Column) -> Column:
        return F.struct(tokens.alias("ids"), ranks.alias("ranks"))

    def merge_step(acc: Column, _: Column) -> Column:
        tokens, ranks = acc["ids"], acc["ranks"]

        def merge(best_rank: Column, pos: Column) -> Column:
            def splice(items: Column, *replacements: Column) -> Column:
                tail = F.slice(items, pos + len(replacements), LONG_WORD_PARTS)
                return F.concat(
                    F.slice(items, 1, pos - 2), F.array(*replacements), tail
                )

            neighbor_ranks = pair_rank(F.get(tokens, pos - 3), best_rank), pair_rank(
                best_rank, F.get(tokens, pos)
            )
            return make_state(splice(tokens, best_rank), splice(ranks, *neighbor_ranks))

        def merge_first(best_rank: Column) -> Column:
            pos = F.array_position(ranks, best_rank).cast("int")
            return F.when(best_rank.isNull(), acc).otherwise(
                _let(pos, partial(merge, best_rank))
            )

        return _let(F.array_min(ranks), merge_first)

    initial_state = make_state(ids, _get_pair_ranks(ids, pair_rank))
    return F.aggregate(ids, initial_state, merge_step, lambda acc: acc["ids"])


def _merge_rank_by_rank(ids: Column, pair_rank: PairRank) -> Column:
    """Merge all occurrences of a pair per step, so the vocabulary size bounds the step count.

    A merge only creates pairs with a later rank, so the other occurrences would merge next anyway.
    """

    def make_state(tokens: Column, done: bool) -> Column:
        return F.struct(tokens.alias("ids"), F.lit(done).alias("done"))

    def merge_step(acc: Column, _: Column) -> Column:
        tokens = acc["ids"]

        def merge(ranks: Column, best_rank: Column) -> Column:
            pair = F.slice(
                tokens, F.array_position(ranks, best_rank).cast("int") - 1, 2
            )
            merged_state = make_state(
                _replace(tokens, pair, F.array(best_rank)), done=False
            )
            return F.when(best_rank.isNull(), make_state(tokens, done=True)).otherwise(
                merged_state
            )

        def merge_best(ranks: Column) -> Column:
            return _let(F.array_min(ranks), partial(merge, ranks))

        ranks = _get_pair_ranks(tokens, pair_rank)
        return F.when(acc["done"], acc).otherwise(_let(ranks, merge_best))

    def run_steps(acc: Column, exponent: Column) -> Column:
        steps = F.slice(acc["ids"], 2, (LONG_WORD_PARTS * 2**exponent).cast("int"))
        return F.when(acc["done"], acc).otherwise(F.aggregate(steps, acc, merge_step))

    # `aggregate` can't exit early, so run steps in batches of doubling size until no merges remain.
    exponents = F.sequence(F.lit(0), F.floor(F.log2(F.size(ids) / LONG_WORD_PARTS + 1)))
    return F.aggregate(exponents, make_state(ids, done=False), run_steps)["ids"]


def _replace(ids: Column, old: Column, new: Column) -> Column:
    """Replace each occurrence of the `old` id sequence with `new`, from left to right."""

    def serialize(items: Column) -> Column:
        return F.concat(
            F.lit("<"), F.array_join(items.cast("array<string>"), "><"), F.lit(">")
        )

    replaced = F.replace(*map(serialize, [ids, old, new]))
    return F.split(F.btrim(replaced, F.lit("<>")), "><").cast("array<int>")


def _count_words(
    batches: Iterator[pa.RecordBatch], kinds: np.ndarray
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for text_slice in iter_text_slices(batch["text"], SPLIT_BYTES):
            counts = (
                split_words(batch["text"][text_slice], kinds).flatten().value_counts()
            )
            yield pa.record_batch(counts.flatten(), ["word", "n"])


def _find_word_indices(words: pa.Array, known_words: pa.ChunkedArray) -> np.ndarray:
    """Return each word's index in the distinct `known_words`, or -1 if it is missing.

    The hash table is built from `words`, which has far fewer distinct values.
    """
    encoded = words.dictionary_encode()
    matches = pc.index_in(known_words, encoded.dictionary).fill_null(-1).to_numpy()
    indices = np.full(len(encoded.dictionary), -1, np.int32)
    matched = np.flatnonzero(matches >= 0)
    indices[matches[matched]] = matched
    return indices[encoded.indices.to_numpy()]


def _look_up_token_ids(
    texts: pa.Array, kinds: np.ndarray, dictionary: Broadcast
) -> pa.Array:
    """Split texts into segments of one out-of-dictionary word and the following known words' ids.

    The first word of a text always starts a segment, so it is also encoded inline.
    """
    word_lists = split_words(texts, kinds)
    words = word_lists.flatten()
    text_starts = word_lists.offsets.to_numpy()
    indices = _find_word_indices(words, dictionary.value["word"])
    is_rare = np.append(indices < 0, True)
    is_rare[text_starts] = True
    ids = (
        dictionary.value["ids"]
        .take(pa.array(indices, mask=is_rare[:-1]))
        .combine_chunks()
    )
    id_offsets = np.cumulative_sum(
        pc.list_value_length(ids).fill_null(0), include_initial=True
    )
    segment_starts = np.flatnonzero(is_rare)
    segments = {
        "rare_word": words.take(segment_starts[:-1]),
        "known_ids": pa.ListArray.from_arrays(
            id_offsets[segment_starts], ids.flatten()
        ),
    }
    return pa.ListArray.from_arrays(
        np.searchsorted(segment_starts, text_starts),
        pa.record_batch(segments).to_struct_array(),
    )
