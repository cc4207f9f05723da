"""Tests that SimHash fingerprints and near-duplicate groups match a brute-force reference."""

import random
import re
from itertools import combinations

import numpy as np
import pytest
import xxhash

from shelfline.llm import hamming_index, queries
from shelfline.llm.simhash import drop_near_duplicates
from shelfline.scratch import materialize
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    lower_ascii,
    make_document_rows,
    prose,
    with_conflicting_columns,
    split_words,
    write_corpus,
)


def plain_fingerprint(text):
    words = split_words(lower_ascii(text))
    shingles = [words[i : i + 4] for i in range(max(len(words) - 3, bool(words)))]
    hashes = [
        xxhash.xxh64(" ".join(shingle), seed=42).intdigest() for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def is_within_hamming_distance(left, right, max_distance=4):
    return ((left ^ right) % 2**64).bit_count() <= max_distance


def reference_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def make_mutated_fingerprints(count, bit_positions, seed):
    """Generate fingerprints by flipping a few of `bit_positions` in earlier fingerprints.

    This produces chains, dense clusters and pairs just beyond the distance threshold.
    """
    rng = random.Random(seed)
    fingerprints = [rng.getrandbits(64)]
    while len(fingerprints) < count:
        flipped_bits = rng.sample(bit_positions, rng.choice([1, 4, 4, 5, 5, 12]))
        fingerprints.append(
            rng.choice(fingerprints) ^ sum(1 << bit for bit in flipped_bits)
        )
    return np.unique(np.array(fingerprints, np.uint64).view(np.int64))


def test_groups_match_brute_force(spark, tmp_path):
    long_text = prose(0, 3000)
    edited_texts = [f"{long_text} {prose(seed, 4 * seed)}" for seed in range(25)]
    texts = [
        *EDGE_CASE_TEXTS,
        *edited_texts,
        long_text.upper(),
        *map(prose, range(1, 20)),
        *[prose(7)] * 30,
    ]
    fingerprints = list(map(plain_fingerprint, texts))
    doc_ids = range(len(texts))
    edges = [
        pair
        for pair in combinations(doc_ids, 2)
        if is_within_hamming_distance(*(fingerprints[i] for i in pair))
    ]
    assert any(fingerprints[src] != fingerprints[dst] for src, dst in edges)
    component_ids = reference_connected_components(doc_ids, edges)
    groups_df = queries.near_duplicate_groups(
        spark, write_corpus(tmp_path, documents=make_document_rows(texts))
    )
    assert sorted(groups_df.collect()) == [
        (i, f"{fingerprints[i]:016x}", component_ids[i]) for i in doc_ids
    ]


def test_skewed_multi_page_tree_preserves_connected_components(spark, monkeypatch):
    monkeypatch.setattr(hamming_index, "PAGE_SIZE", 16)
    fingerprints = make_mutated_fingerprints(400, range(30, 64), seed=1).tolist()
    fingerprints_df = spark.createDataFrame(
        [(value,) for value in fingerprints], "fingerprint long"
    )
    edges = hamming_index.link_fingerprints(fingerprints_df, max_distance=4).collect()
    expected = reference_connected_components(
        fingerprints,
        [p for p in combinations(fingerprints, 2) if is_within_hamming_distance(*p)],
    )
    assert 20 < len(set(expected.values())) < 300
    assert reference_connected_components(fingerprints, edges) == expected


@pytest.mark.parametrize("distance", [0, 1, 4, 9])
def test_page_pair_traversal_finds_exactly_the_pairs_within_distance(
    monkeypatch, distance
):
    monkeypatch.setattr(hamming_index, "NODE_PAIRS_PER_STEP", 5)
    fingerprints = make_mutated_fingerprints(700, range(64), seed=distance)
    left = fingerprints[:600]
    right = fingerprints[::9]
    batches = hamming_index._find_pairs_within_distance(left, right, distance)
    actual = sorted(pair for batch in batches for pair in zip(*batch))
    hamming_distances = np.bitwise_count((left[:, None] ^ right).view(np.uint64))
    assert actual == list(zip(*np.nonzero(hamming_distances <= distance)))


@pytest.mark.parametrize(("count", "trees"), [(10**3, 5), (10**9, 15), (10**13, 35)])
def test_close_fingerprints_share_a_tree_at_every_corpus_size(count, trees):
    masks = hamming_index._tree_masks(count, 4)
    rng = random.Random(0)
    assert len(masks) == trees
    for _ in range(3000):
        differing_bits = sum(1 << bit for bit in rng.sample(range(64), 4))
        assert any(differing_bits & mask == 0 for mask in masks)


def test_deduplication_keeps_one_unchanged_row_per_group(spark):
    rows = [
        *make_document_rows([prose(1), prose(1).upper(), prose(2)], first=5) * 2,
        {"doc_id": None, "text": prose(1)},
        {"doc_id": None, "text": prose(3)},
        {"doc_id": 7, "text": prose(4)},
        *make_document_rows([None, "", " "], first=10),
    ]
    docs = with_conflicting_columns(make_documents_df(spark, rows))
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.dtypes == docs.dtypes
    expected = [
        (5, prose(1)),
        (7, prose(2)),
        (None, prose(3)),
        (7, prose(4)),
        (10, None),
    ]
    assert sorted((row[:2] for row in deduplicated_df.collect()), key=str) == sorted(
        expected, key=str
    )


def test_deduplication_shuffles_text_once(spark, configure, capsys):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    docs = materialize(
        make_documents_df(spark, make_document_rows([prose(1), prose(2)] * 3))
    )
    drop_near_duplicates(docs).explain("formatted")
    exchange_inputs = re.findall(
        r"\) Exchange\nInput \[\d+\]: (.*)", capsys.readouterr().out
    )
    # Deduplication shuffles rows in an aggregation buffer, identified by valueSet in the plan.
    assert (
        sum("row#" in columns or "valueSet#" in columns for columns in exchange_inputs)
        == 1
    )
    assert not any("text#" in columns for columns in exchange_inputs)
