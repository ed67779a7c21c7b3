"""Tests for exact top-k search against a brute-force reference."""

import math

import numpy as np
import pytest

from tagloom.llm import queries
from tagloom.llm.top_k import ImpactIndex, top_k_by_inner_product
from tests.llm.corpus import table, with_conflicting_columns

VECTOR_SCHEMA = "vec_id bigint, embedding array<double>"


def brute_force_top_k(
    rows: list[tuple], query_rows: list[tuple], k: int
) -> list[tuple]:
    def quantize_valid_vectors(vectors: list[tuple]) -> list[tuple]:
        return [
            (vec_id, [math.floor(256 * x) for x in vector])
            for vec_id, vector in vectors
            if vec_id is not None
            and vector is not None
            and all(x is not None and abs(x) < 1e9 for x in vector)
        ]

    results = []
    candidates = quantize_valid_vectors(rows)
    for query_id, query in quantize_valid_vectors(query_rows):
        scores = [
            (-sum(map(math.prod, zip(query, vector))), vec_id)
            for vec_id, vector in candidates
            if vec_id != query_id
        ]
        results += [
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(sorted(scores)[:k], 1)
        ]
    return sorted(results)


def run_top_k(
    spark, rows: list[tuple], query_rows: list[tuple], **kwargs
) -> list[tuple]:
    dfs = (
        with_conflicting_columns(table(spark, VECTOR_SCHEMA, vectors))
        for vectors in (rows, query_rows)
    )
    return sorted(top_k_by_inner_product(*dfs, **kwargs).collect())


@pytest.mark.parametrize("tile_rows", [40, 8192])
def test_handles_ties_duplicates_and_edge_case_vectors(spark, tile_rows):
    rng = np.random.default_rng(0)
    edge_cases = [
        None,
        [],
        [0.0] * 6,
        [math.nan],
        [1.0, math.inf],
        [None, 1.0],
        [1e30],
        [0.5] * 9,
    ]
    edge_cases += [[9e6, -1e-9], [-9e6, 0.004]]
    vectors = [
        *edge_cases,
        *rng.normal(size=(200, 6)).tolist(),
        *(rng.integers(-1, 2, (100, 6)) / 256).tolist(),
    ]
    rows = list(enumerate([*vectors, *[[0.7, -0.2, 2.0, 0.0, 0.1, 1.0]] * 150], -20))
    query_rows = [*rows[:12], *rows[12::7], (None, [1.0])]
    rows += [rows[30], rows[30], (None, [9.0] * 6)]
    assert run_top_k(
        spark, rows, query_rows + query_rows[:20], tile_rows=tile_rows
    ) == brute_force_top_k(rows, query_rows, 5)


def test_handles_fewer_than_k_candidates(spark):
    rows = [(0, [1.0]), (1, [-1.0]), (2, [0.0])]
    assert run_top_k(spark, rows, rows[:1]) == [(0, 1, 2, 0), (0, 2, 1, -65536)]
    assert (
        run_top_k(spark, rows[:1], rows[:1])
        == run_top_k(spark, [], rows)
        == run_top_k(spark, rows, [])
        == []
    )


@pytest.mark.parametrize(("power", "share_read"), [(1, 0.9), (3, 0.75)])
def test_search_terminates_early_with_exact_results(power, share_read):
    vectors = np.floor(
        np.random.default_rng(1).uniform(-1, 1, (6000, 32)) ** power * 256
    ).astype(np.int64)
    index = ImpactIndex(np.arange(6000), vectors)
    for query_index, ids, scores in index.search(np.arange(40), vectors[:40], 5):
        exact_scores = vectors @ vectors[query_index]
        expected_ids = [
            vec_id
            for vec_id in np.argsort(-exact_scores, kind="stable")
            if vec_id != query_index
        ][:5]
        assert (ids.tolist(), scores.tolist()) == (
            expected_ids,
            exact_scores[expected_ids].tolist(),
        )
    assert index.postings_read < share_read * 40 * index.postings


def test_sample_data_matches_brute_force(spark, sample_data):
    data_dir = sample_data / "sf0.01"
    rows = (
        queries.read_input_table(spark, data_dir, "embeddings")
        .select("vec_id", "embedding")
        .collect()
    )
    query_rows = [row for row in rows if row.vec_id % 50 == 0]
    assert sorted(
        queries.nearest_vectors(spark, data_dir).collect()
    ) == brute_force_top_k(rows, query_rows, 5)
