"""Test top-k search over vector approximation files against brute-force pairwise scoring."""

from __future__ import annotations

import math

import numpy as np
import pytest

from lossrun.llm import queries, vector_search
from lossrun.llm.vector_search import (
    build_approximation_index,
    to_fixed_point,
    search_top_k,
)
from lossrun.runtime import create_local_df
from tests.llm.support import with_clashing_columns


def create_vectors_df(spark, rows):
    df = create_local_df(spark, rows, "id long, embedding array<double>")
    return to_fixed_point(
        with_clashing_columns(df, "vector", "shard"), 256, "id", "embedding"
    )


@pytest.mark.parametrize("bits, k", [(1, 5), (6, 1), (8, 2000)])
def test_search_matches_brute_force_on_edge_cases(spark, monkeypatch, bits, k):
    monkeypatch.setattr(vector_search, "COMPONENTS_PER_BLOCK", 700)
    valid = np.random.default_rng(bits).normal(0, 0.02, (600, 6)).tolist()
    valid += [valid[0]] * 300 + [[0.0] * 6, [], [1.0], [4e6 + 0.3] * 6, [-4e6] * 6]
    invalid = [None, [1.0, None], [math.nan] * 6, [math.inf] * 6]
    vectors = create_vectors_df(
        spark, [*enumerate(valid + invalid), (7, valid[7]), (None, valid[1])]
    )
    index = build_approximation_index(vectors, bits)
    result = search_top_k(index, vectors.filter("vec_id % 7 = 0 OR vec_id > 899"), k)

    fixed_point = [[math.floor(256 * x) for x in vector] for vector in valid]
    expected = []
    for query_id in (i for i in range(len(fixed_point)) if i % 7 == 0 or i > 899):
        scores = [
            sum(x * y for x, y in zip(fixed_point[query_id], vector))
            for vector in fixed_point
        ]
        top_k = sorted((-score, i) for i, score in enumerate(scores) if i != query_id)[
            :k
        ]
        expected += [
            (query_id, rank, i, -score) for rank, (score, i) in enumerate(top_k, 1)
        ]
    assert sorted(map(tuple, result.collect())) == expected


def test_score_bounds_prune_most_exact_vector_reads(spark, monkeypatch):
    embeddings = np.random.default_rng(0).normal(0, 0.2, (16_000, 16)).tolist()
    shard = build_approximation_index(
        create_vectors_df(spark, enumerate(embeddings))
    ).toArrow()[:1]
    scanner = vector_search.ShardScanner(shard)
    read_counts = []
    original_exact_scores = scanner.exact_scores

    def spy_exact_scores(query_batch, rows):
        read_counts.append(rows.size)
        return original_exact_scores(query_batch, rows)

    monkeypatch.setattr(scanner, "exact_scores", spy_exact_scores)
    scanner.best(
        scanner.ids[:20], scanner.exact.take(np.arange(20)), 5, exclude_own=True
    )
    assert sum(read_counts) < 0.25 * 20 * len(scanner.ids)


def test_query_fetches_few_pages_from_saved_index(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(vector_search, "PAGE_BYTES", 512)
    embeddings = np.random.default_rng(0).normal(0, 0.2, (16_000, 16))
    index = build_approximation_index(
        create_vectors_df(spark, enumerate(embeddings.tolist())), 6, str(tmp_path)
    )
    assert len(list(tmp_path.glob("*/*.vectors"))) == index.count()
    scanner = vector_search.ShardScanner(index.toArrow()[:1])
    fixed_point = np.floor(256 * embeddings).astype(np.int64)
    _, _, scores = scanner.best(np.array([0]), fixed_point[:1], 5, exclude_own=False)
    assert (
        scores.tolist()
        == sorted(fixed_point[scanner.ids] @ fixed_point[0], reverse=True)[:5]
    )
    assert 0 < scanner.exact.fetched.mean() < 0.5


def test_empty_vectors_tie_with_zero_score(spark):
    vectors = create_vectors_df(spark, [(vec_id, []) for vec_id in range(4)])
    result = search_top_k(
        build_approximation_index(vectors), vectors.filter("vec_id = 1"), 2
    )
    assert sorted(map(tuple, result.collect())) == [(1, 1, 0, 0), (1, 2, 2, 0)]


def test_scores_saturate_and_small_inputs_return_fewer_than_k_results(spark):
    vectors = create_vectors_df(
        spark, [(0, [1e30, 1e30]), (1, [1e30, 1.0]), (2, [-1e30, 0.0])]
    )
    index = build_approximation_index(vectors)
    query_vectors = vectors.filter("vec_id = 0")
    assert sorted(map(tuple, search_top_k(index, query_vectors, 5).collect())) == [
        (0, 1, 1, 2**63 - 1),
        (0, 2, 2, -(2**63)),
    ]
    assert search_top_k(index, create_vectors_df(spark, []), 5).collect() == []
    assert (
        search_top_k(
            build_approximation_index(create_vectors_df(spark, [])), query_vectors, 5
        ).collect()
        == []
    )
