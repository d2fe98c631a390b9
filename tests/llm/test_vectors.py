"""Test embedding deduplication and top-k search against brute-force pairwise comparisons."""

import math

import numpy as np
import pytest

from barcast.cluster.results import create_small_df
from barcast.llm import cover_tree
from barcast.llm.embedding_dedup import (
    PivotIndex,
    cosine_upper_bounds,
    link_similar_vectors,
    quantize_vectors,
)
from barcast.llm.vector_search import top_k_inner_products
from tests.llm.corpus import collect_by_key, reference_components, with_clashing_columns

INVALID_VECTORS = {
    9000: None,
    9100: [math.nan] * 8,
    9002: [math.inf] * 8,
    9003: [1.0] * 7 + [None],
}


def embeddings(spark, rows):
    df = create_small_df(spark, rows, "vec_id bigint, embedding array<double>")
    return with_clashing_columns(df, "id", "vector", "score", "rank", "kept", "cell")


def test_high_recall_just_above_threshold_and_no_links_below(spark):
    rng = np.random.default_rng(0)
    bases = np.linalg.qr(rng.standard_normal((1200, 64, 2)))[0]
    cosines = np.where(np.arange(1200) < 1000, 0.9001, 0.8999)[:, None]
    vectors = np.vstack(
        [
            bases[..., 0],
            3 * (cosines * bases[..., 0] + np.sqrt(1 - cosines**2) * bases[..., 1]),
        ]
    )
    actual = collect_by_key(
        link_similar_vectors(embeddings(spark, enumerate(vectors.tolist()))), "vec_id"
    )
    assert (
        sum(actual[1200 + pair]["component_id"] == pair for pair in range(1000)) >= 950
    )
    assert all(actual[pair]["n_links"] <= (pair < 1000) for pair in range(1200))


@pytest.mark.parametrize("width", [1, 2, 64, 1536])
def test_quantized_bounds_never_underestimate_cosine_similarity(width):
    rng = np.random.default_rng(width)
    vectors = np.vstack(
        [rng.standard_normal((100, width)), rng.standard_cauchy((100, width))]
    )
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    slack = (
        cosine_upper_bounds(quantize_vectors(vectors), quantize_vectors(vectors))
        - unit_vectors @ unit_vectors.T
    )
    assert slack.min() >= 0 and slack[:100, :100].max() < 0.05


def test_large_cluster_link_counts_are_exact_across_tiles_with_invalid_vectors(spark):
    rng = np.random.default_rng(1)
    cluster = rng.standard_normal(32) + 0.03 * rng.standard_normal((150, 32))
    vectors = np.vstack(
        [
            cluster,
            cluster[:1].repeat(40, axis=0),
            1e200 * cluster[:1],
            rng.standard_normal((100, 32)),
        ]
    )
    edge_cases = INVALID_VECTORS | {
        9004: [],
        9005: [0.0] * 32,
        9006: [0.0] * 32,
        9007: cluster[0, :31].tolist(),
    }
    rows = [
        *enumerate(vectors.tolist()),
        *edge_cases.items(),
        (None, cluster[0].tolist()),
        (3, cluster[3].tolist()),
    ]
    actual = collect_by_key(
        link_similar_vectors(embeddings(spark, rows), index=PivotIndex(tile_rows=40)),
        "vec_id",
    )
    roots = reference_components(
        [*range(291), *edge_cases], [(0, member) for member in range(191)]
    )
    expected = {
        vec_id: (vec_id, 190 * (root == 0), root, root == vec_id)
        for vec_id, root in roots.items()
    }
    assert {vec_id: tuple(row.values()) for vec_id, row in actual.items()} == expected


def test_diffuse_cluster_links_match_brute_force_inside_and_outside_ball(spark):
    rng = np.random.default_rng(4)
    vectors = np.ones(32) + rng.uniform(0.05, 0.45, (400, 1)) * rng.standard_normal(
        (400, 32)
    )
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    expected_counts = (unit_vectors @ unit_vectors.T >= 0.9).sum(axis=1) - 1
    linked_df = link_similar_vectors(
        embeddings(spark, enumerate(vectors.tolist())), index=PivotIndex(tile_rows=90)
    )
    actual_counts = np.array(
        [row.n_links for row in linked_df.orderBy("vec_id").collect()]
    )
    assert (
        actual_counts <= expected_counts
    ).all() and actual_counts.sum() > 0.999 * expected_counts.sum()


def brute_force_top_k(vectors: dict, query_id: int, k: int) -> list[tuple]:
    quantized = {
        vec_id: [math.floor(1024 * value) for value in vector]
        for vec_id, vector in vectors.items()
    }
    scores = {
        vec_id: sum(a * b for a, b in zip(quantized[query_id], vector))
        for vec_id, vector in quantized.items()
        if vec_id != query_id
    }
    clamped = sorted(
        (-max(min(score, 2**63 - 1), -(2**63)), vec_id)
        for vec_id, score in scores.items()
    )
    return [
        (query_id, rank, vec_id, -neg_score)
        for rank, (neg_score, vec_id) in enumerate(clamped[:k], 1)
    ]


@pytest.mark.parametrize("count, block_rows", [(2500, 300), (4, 8192)])
def test_top_k_matches_brute_force(spark, count, block_rows):
    rng = np.random.default_rng(2)
    points = rng.standard_normal((12, 8))[
        rng.integers(12, size=count)
    ] + 0.2 * rng.standard_normal((count, 8))
    points[::3] = points[0]
    vectors = dict(enumerate(points.tolist())) | {
        5000: [0.0] * 8,
        5100: [],
        5200: [2.0, -1.0],
        5300: [-3e7] * 8,
    }
    vectors[5301] = [-4e6] * 8
    df = embeddings(
        spark,
        [
            *vectors.items(),
            *INVALID_VECTORS.items(),
            (None, [9.0] * 8),
            (1, vectors[1]),
        ],
    )
    actual = top_k_inner_products(
        df.filter("vec_id % 100 = 0"), df, block_rows=block_rows
    ).collect()
    assert sorted(actual) == [
        hit
        for vec_id in vectors
        if vec_id % 100 == 0
        for hit in brute_force_top_k(vectors, vec_id, 10)
    ]


def test_dual_tree_search_prunes_most_pairs_of_clustered_points(monkeypatch):
    rng = np.random.default_rng(3)
    centres = 1024 * rng.standard_normal((40, 16))
    data = np.floor(
        centres[rng.integers(40, size=20_000)] + rng.normal(0, 30, (20_000, 16))
    )
    queries = data[:1000]
    pair_counts = []
    original_exact_scores = cover_tree.exact_scores
    monkeypatch.setattr(
        cover_tree,
        "exact_scores",
        lambda a, b: pair_counts.append(len(a) * len(b)) or original_exact_scores(a, b),
    )
    _, _, scores = cover_tree.dual_tree_search(
        queries, data, 5, np.full(1000, cover_tree.LOWEST), np.full(1000, -1)
    )
    assert (scores.reshape(1000, 5) == -np.sort(-queries @ data.T)[:, :5]).all()
    assert sum(pair_counts) < 0.2 * len(queries) * len(data)


def test_empty_input_returns_no_rows(spark):
    empty_df = embeddings(spark, [])
    assert link_similar_vectors(empty_df).count() == 0
    assert top_k_inner_products(embeddings(spark, [(0, [1.0])]), empty_df).count() == 0
