from dataclasses import replace

import numpy as np
import pytest

from chatledger.llm import neighbours
from chatledger.llm.multiprobe import (
    NUM_TABLES,
    HashFamily,
    HashTables,
    fit_hash_family,
)
from chatledger.llm.neighbours import measure_recall, find_nearest_neighbours
from tests.llm.brute_force import nearest
from tests.llm.corpora import add_conflicting_columns

EMBEDDING_SCHEMA = "vec_id long, embedding array<double>"


def make_clustered_vectors(count, seed=0):
    rng = np.random.default_rng(seed)
    centroids = rng.standard_normal((count // 20, 32))
    vectors = centroids[np.arange(count) % len(centroids)] + 0.3 * rng.standard_normal(
        (count, 32)
    )
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def test_hit_rate_decreases_along_probe_sequence():
    rng = np.random.default_rng(0)
    family, hits = HashFamily.draw(32, 16, radius=0.5, seed=0), 0
    for query in make_clustered_vectors(100):
        nearby_vectors = query + 0.5 * rng.standard_normal((10, 32)) / 32**0.5
        hits = hits + np.isin(
            family.probe_sequence(query), family.buckets(nearby_vectors)
        )
    hit_rates = [segment.mean() for segment in np.split(hits, [NUM_TABLES, 256, 1024])]
    assert hit_rates == sorted(hit_rates, reverse=True) and hit_rates[-1] > 0


def test_fitted_hash_family_has_high_held_out_recall_with_few_candidates():
    vectors = make_clustered_vectors(4000)
    ground_truth = [
        np.argsort(-vectors @ vectors[query_id])[1:6] for query_id in range(200)
    ]
    family = fit_hash_family(
        vectors[:100], [vectors[ids] for ids in ground_truth[:100]], 0.98, 4000, seed=0
    )

    def evaluate_family(family):
        tables = HashTables(family, vectors)
        candidates = [
            tables.candidates(vectors[query_id]) for query_id in range(100, 200)
        ]
        return (
            np.mean(list(map(np.isin, ground_truth[100:], candidates))),
            np.mean(list(map(len, candidates))) / 4000,
        )

    recall, candidate_fraction = evaluate_family(family)
    assert recall > 0.94 and candidate_fraction < 0.1
    assert evaluate_family(replace(family, probes=family.probes // 8))[0] < recall


def test_recall_across_shards_with_duplicate_vectors(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "SHARD_COMPONENTS", 64 * 140)
    vectors = make_clustered_vectors(1500) * np.arange(1, 1501)[:, None]
    vectors[::3] = vectors[0]
    embeddings_df = spark.createDataFrame(
        list(enumerate(vectors.tolist())), EMBEDDING_SCHEMA
    )
    queries_df = embeddings_df.filter("vec_id % 10 = 0")
    result_df = find_nearest_neighbours(embeddings_df, queries_df, sample_queries=60)

    actual = {(row.query_id, row.vec_id): row for row in result_df.collect()}
    vectors_by_id = dict(enumerate(vectors))
    expected = {
        (q, vec_id): score
        for q in range(0, 1500, 10)
        for vec_id, score in nearest(vectors_by_id, q, 5)
    }
    matched_pairs = actual.keys() & expected.keys()
    assert len(actual) == len(expected) and len(matched_pairs) >= 0.9 * len(expected)
    assert all(
        actual[pair].score == pytest.approx(expected[pair], abs=1e-12)
        for pair in matched_pairs
    )
    assert [actual[30, vec_id].rank for vec_id in (0, 3, 6, 9, 12)] == [1, 2, 3, 4, 5]
    assert measure_recall(result_df, embeddings_df, queries_df) == pytest.approx(
        len(matched_pairs) / len(expected)
    )


def test_skips_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(spark):
    rows = [(1, [1.0, 0.0]), (2, [-1e300, 0.0]), (3, [0.0, 1e-300]), (3, [0.0, 1e-300])]
    rows += [
        (4, None),
        (5, [0.0, 0.0]),
        (6, [1.0, None]),
        (7, [float("nan"), 1.0]),
        (8, []),
    ]
    rows += [(9, [float("inf"), 1.0]), (10, [1.0, 0.0, 0.0]), (None, [1.0, 0.0])]
    embeddings_df = add_conflicting_columns(
        spark.createDataFrame(rows, EMBEDDING_SCHEMA), "vector", "score"
    )
    result_df = find_nearest_neighbours(
        embeddings_df, embeddings_df.filter("vec_id NOT IN (2, 3)")
    )
    assert sorted(map(tuple, result_df.collect())) == [
        (1, 1, 3, 0.0),
        (1, 2, 3, 0.0),
        (1, 3, 2, -1.0),
    ]


def test_empty_input_returns_no_rows(spark):
    empty_df = spark.createDataFrame([], EMBEDDING_SCHEMA)
    assert find_nearest_neighbours(empty_df, empty_df).collect() == []
