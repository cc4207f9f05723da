"""Tests for nearest-neighbour recall, distances and ordering, checked against brute force."""

from itertools import product

import numpy as np
import pytest

from shelfline.llm import neighbours, queries
from shelfline.llm.stable_hashing import HashTables
from tests.llm.corpus import write_corpus
from tests.support.tables import read_rows


def brute_force_knn(vectors, query_ids, k=10):
    ids = np.array(list(vectors))
    matrix = np.array(list(vectors.values()), float)
    results = []
    for query_id in query_ids:
        distances = np.sqrt(((matrix - vectors[query_id]) ** 2).sum(axis=1))
        top_k = [i for i in np.lexsort((ids, distances)) if ids[i] != query_id][:k]
        results += [
            (query_id, rank, ids[i], distances[i]) for rank, i in enumerate(top_k, 1)
        ]
    return results


def recall(actual, expected):
    return len({row[::2] for row in actual} & {row[::2] for row in expected}) / len(
        expected
    )


def test_recall_on_sample_embeddings(spark, sample_data):
    vectors = {
        row["vec_id"]: row["embedding"]
        for row in read_rows(sample_data(0.1), "embeddings")
    }
    actual = sorted(
        queries.nearest_embeddings(spark, sample_data(0.1), query_every=50).collect()
    )
    expected = brute_force_knn(
        vectors, sorted(vec_id for vec_id in vectors if vec_id % 50 == 0)
    )
    assert [row[:2] for row in actual] == [row[:2] for row in expected]
    assert recall(actual, expected) >= 0.9
    assert actual == sorted(
        actual, key=lambda row: (row.query_id, row.score, row.vec_id)
    )
    for query_id, _, neighbour_id, score in actual:
        exact_distance = np.linalg.norm(
            np.subtract(vectors[query_id], vectors[neighbour_id])
        )
        assert score == pytest.approx(exact_distance, rel=1e-14)


def test_clusters_hash_to_separate_buckets_and_oversized_cells_are_tiled(
    spark, monkeypatch
):
    monkeypatch.setattr(neighbours, "CELL_ROWS", 100)
    rng = np.random.default_rng(0)
    centres = rng.normal(size=(40, 12)) * 10
    points = centres[rng.integers(-20, 40, 1500).clip(min=0)] + rng.normal(
        size=(1500, 12)
    )
    vectors = dict(enumerate(points.tolist()))
    embeddings_df = spark.createDataFrame(
        vectors.items(), "vec_id long, embedding array<double>"
    )
    index = neighbours.build_index(embeddings_df)
    assert len(np.unique(index.tables.locate(points)[0][:, 0])) > 40
    actual = neighbours.search(index, embeddings_df).collect()
    assert (
        len(actual) == 15_000
        and recall(actual, brute_force_knn(vectors, vectors)) >= 0.9
    )


def test_handles_ties_duplicates_outliers_and_invalid_vectors(spark, tmp_path):
    valid_vectors = {vec_id: [1.0, 2.0] for vec_id in range(1, 301)} | {
        0: [1.0, 3.0],
        400: [-9e9, 9e9 / 8],
    }
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, np.nan],
        [np.inf, 2.0],
        [1.0, 2.0, 0.0],
    ]
    pairs = [
        *valid_vectors.items(),
        *valid_vectors.items(),
        *zip(range(-700, 0, 100), invalid_vectors),
        (None, [1, 2]),
    ]
    rows = [{"vec_id": vec_id, "embedding": vector} for vec_id, vector in pairs]
    result_df = queries.nearest_embeddings(
        spark, write_corpus(tmp_path, embeddings=rows)
    )
    float32_vectors = {
        vec_id: np.float32(vector).tolist() for vec_id, vector in valid_vectors.items()
    }
    assert sorted(result_df.collect()) == brute_force_knn(
        float32_vectors, [0, 100, 200, 300, 400]
    )


def test_returns_all_neighbours_when_fewer_than_k_exist(spark, tmp_path):
    vectors = {0: [1.0], 1: [4.0], 2: [-2.0], 3: [1000.0]}
    rows = [
        {"vec_id": vec_id, "embedding": vector} for vec_id, vector in vectors.items()
    ]
    result_df = queries.nearest_embeddings(
        spark, write_corpus(tmp_path, embeddings=rows)
    )
    assert sorted(result_df.collect()) == [(0, 1, 1, 3), (0, 2, 2, 3), (0, 3, 3, 999)]


def test_probes_are_ordered_by_distance_to_bucket_boundaries():
    tables = HashTables.draw(tables=1, hashes=5, dimension=4, width=1.0, probes=40)
    vector = np.array([[0.3, -1.2, 2.0, 0.1]])
    base_bucket, offsets = (values[0, 0] for values in tables.locate(vector))
    perturbations = np.array(list(product([-1, 0, 1], repeat=5)))
    scores = (
        (perturbations == -1) * offsets**2 + (perturbations == 1) * (1 - offsets) ** 2
    ).sum(axis=1)
    expected = (
        base_bucket + perturbations[np.argsort(scores)[:40]] @ tables.multipliers[0]
    )
    assert tables.probe_sequences(vector)[0, 0].tolist() == expected.tolist()
