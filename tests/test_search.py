"""Tests for exact and approximate vector search against a brute-force baseline."""

from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest

from shelfrank.model import recommend
from shelfrank.model.matching import Block
from shelfrank.model.segments import cluster_users
from shelfrank.plans import scoring
from shelfrank.plans.inputs import load_saved_model
from tests.helpers import (
    PAIRS_SCHEMA,
    assert_same_rows,
    brute_force_top_k,
    by_id,
    get_physical_plan,
    table,
    make_vectors,
)


def make_random_vectors(
    prefix: str, count: int, seed: int, rank: int = 4
) -> dict[str, np.ndarray]:
    """Generate vectors with widely varying norms; about a third are identical and some are zero."""
    rng = np.random.default_rng(seed)
    vectors = (rng.random((count, rank)) ** 2 * rng.uniform(0.2, 3, (count, 1))).astype(
        np.float32
    )
    vectors[rng.random(count) < 1 / 3] = vectors.max(axis=0) * 0.6
    vectors[::17] = 0
    return {f"{prefix}{i}": vector.astype(float) for i, vector in enumerate(vectors)}


def normalize_vectors(vectors: dict) -> dict:
    return {
        id_: vector / np.linalg.norm(vector)
        for id_, vector in vectors.items()
        if vector.any()
    }


def check_ranking_and_get_hit_rate(
    ranked_df, queries: dict, candidates: dict, exclude=frozenset(), k: int = 5
) -> float:
    """Assert rankings are complete, sorted and correctly scored; return the fraction of rows with a top-k score."""
    exact_top_k = brute_force_top_k(queries, candidates, k, exclude)
    kth_scores = {query: score for query, _, _, score in exact_top_k}
    rows = sorted(map(tuple, ranked_df.collect()))
    assert [row[:2] for row in rows] == sorted(row[:2] for row in exact_top_k)
    assert len(
        {(query, candidate) for query, _, candidate, _ in rows} - exclude
    ) == len(rows)
    assert all(
        abs(score - queries[query] @ candidates[c]) < 1e-6
        for query, _, c, score in rows
    )
    assert all(a[3] >= b[3] for a, b in zip(rows, rows[1:]) if a[0] == b[0])
    return float(
        np.mean([score >= kth_scores[query] - 1e-6 for query, _, _, score in rows])
    )


def test_matching_across_tiles_breaks_ties_by_id_and_respects_exclusions():
    queries = make_random_vectors("u", 30, seed=1)
    candidates = dict(sorted(make_random_vectors("p", 9000, seed=2).items()))
    exclude = {
        (query, candidate)
        for query, _, candidate, _ in brute_force_top_k(queries, candidates, 40)
    }
    excluded_per_query = [
        [c for q, c in exclude if q == query] + ["unknown"] for query in queries
    ]
    query_table = pa.table(
        {
            "query": list(queries),
            "vector": list(queries.values()),
            "excluded": excluded_per_query,
        }
    )
    candidate_table = pa.table(
        {"candidate": list(candidates), "vector": list(candidates.values())}
    )
    matches = Block.of(candidate_table).best_matches(
        pa.concat_tables([query_table[:11], query_table[11:]]), 7
    )
    assert_same_rows(
        zip(*matches.to_pydict().values()),
        brute_force_top_k(queries, candidates, 7, exclude),
    )


@pytest.mark.parametrize("k, decimals", [(1, None), (5, 0), (200, None)])
def test_norm_pruning_is_exact_for_mixed_sign_vectors(k, decimals):
    rng = np.random.default_rng(0)
    queries = {
        f"u{i}": vector for i, vector in enumerate(rng.integers(-2, 3, (60, 3)) / 4)
    }
    candidates = {
        f"p{i}": vector for i, vector in enumerate(rng.integers(-1, 9, (1500, 3)) / 2)
    }
    query_table = pa.table({"query": list(queries), "vector": list(queries.values())})
    candidate_table = pa.table(
        {"candidate": list(candidates), "vector": list(candidates.values())}
    )
    matches = Block.of(candidate_table, copies=k).best_matches(query_table, k, decimals)
    expected = brute_force_top_k(
        queries, candidates, k, decimals=12 if decimals is None else decimals
    )
    assert_same_rows(zip(*matches.to_pydict().values()), expected)


def test_recommendations_skip_any_number_of_excluded_products(spark, at_any_size):
    users = make_random_vectors("u", 25, seed=3)
    products = make_random_vectors("p", 30, seed=4)
    exclude = (
        {("u1", p) for p in products}
        | {("u2", p) for p in list(products)[2:]}
        | {("u0", "p0"), ("x", "y")}
    )
    ranked_df = recommend.recommend_top_n(
        make_vectors(spark, "user", users),
        make_vectors(spark, "product", products),
        3,
        table(spark, PAIRS_SCHEMA, exclude),
    )
    assert_same_rows(ranked_df, brute_force_top_k(users, products, 3, exclude))


def test_large_catalog_is_not_broadcast(spark, as_if_large):
    users = make_random_vectors("u", 5, seed=5)
    products = make_random_vectors("p", 3, seed=6)
    ranked_df = recommend.recommend_top_n(
        make_vectors(spark, "user", users), make_vectors(spark, "product", products)
    )
    assert "FlatMapCoGroupsInArrow" in get_physical_plan(
        ranked_df
    ) and "Broadcast" not in get_physical_plan(ranked_df)
    assert_same_rows(ranked_df, brute_force_top_k(users, products, 5))


def test_recommend_lists_matches_brute_force_and_avoids_shuffle_for_small_catalog(
    spark, request
):
    users = make_random_vectors("u", 25, seed=3)
    products = make_random_vectors("p", 30, seed=4)
    exact_top_k = brute_force_top_k(users, products, 2)
    expected = [
        (a[0], [a[2], b[2]], a[3], b[3])
        for a, b in zip(exact_top_k[0::2], exact_top_k[1::2])
    ]

    def build_recommendations():
        lists_df = recommend.recommend_lists(
            make_vectors(spark, "user", users),
            make_vectors(spark, "product", products),
            2,
        )
        return lists_df.selectExpr(
            "user_id", "recommendations", "predictions[0]", "predictions[1]"
        )

    assert "Exchange" not in get_physical_plan(build_recommendations())
    assert_same_rows(build_recommendations(), expected)
    request.getfixturevalue("as_if_large")
    assert_same_rows(build_recommendations(), expected)


def test_tolerance_prunes_candidates_and_bounds_relative_error():
    queries = make_random_vectors("u", 200, seed=1, rank=10)
    candidates = make_random_vectors("p", 3000, seed=2, rank=10)
    query_table = pa.table({"query": list(queries), "vector": list(queries.values())})
    block = Block.of(
        pa.table({"candidate": list(candidates), "vector": list(candidates.values())}),
        copies=1,
    )
    exact, approx = (
        block.best_matches(query_table, 5, tolerance=tolerance)["score"].to_numpy()
        for tolerance in (0, 0.3)
    )
    assert (
        (approx < exact).any()
        and (0.7 * exact <= approx).all()
        and (approx <= exact).all()
    )


def test_recommend_top_n_rejects_zero_n(spark):
    with pytest.raises(ValueError):
        recommend.recommend_top_n(
            make_vectors(spark, "user", {}), make_vectors(spark, "product", {}), 0
        )


@pytest.mark.parametrize("tables", ["shop_dir", "odd_dir"])
def test_approx_top_products_meet_min_hit_rate(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    model = load_saved_model(spark, data_dir)
    users = by_id(model.users(), "user_id")
    products = by_id(model.products(), "product_id")
    assert (
        check_ranking_and_get_hit_rate(
            scoring.approx_top_products_per_user(spark, data_dir), users, products
        )
        >= 0.9
    )


def test_approx_top_products_meet_min_hit_rate_for_unit_vectors(spark):
    rng = np.random.default_rng(7)
    users, products = (
        {
            i: v.astype(np.float32).astype(float)
            for i, v in normalize_vectors(
                dict(zip(ids, rng.random((len(ids), 6))))
            ).items()
        }
        for ids in ([f"u{i}" for i in range(2000)], [f"p{i}" for i in range(1500)])
    )
    ranked_df = recommend.recommend_nearly_top_n(
        make_vectors(spark, "user", users), make_vectors(spark, "product", products), 1
    )
    assert check_ranking_and_get_hit_rate(ranked_df, users, products, k=1) >= 0.9


@pytest.mark.parametrize("tables", ["shop_dir", "odd_dir"])
def test_approx_similar_users_meet_min_hit_rate(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    unit_vectors = normalize_vectors(
        by_id(load_saved_model(spark, data_dir).users(), "user_id")
    )
    self_pairs = {(user, user) for user in unit_vectors}
    assert (
        check_ranking_and_get_hit_rate(
            scoring.approx_similar_users(spark, data_dir),
            unit_vectors,
            unit_vectors,
            self_pairs,
        )
        >= 0.8
    )


def test_approx_similar_users_meet_min_hit_rate_with_many_cells_and_duplicate_vectors(
    spark,
):
    users = make_random_vectors("u", 30_000, seed=8, rank=10)
    unit_vectors = normalize_vectors(users)
    neighbors = recommend.find_similar_users(
        make_vectors(spark, "user", users), rank=10
    ).toPandas()
    assert len(neighbors) == 5 * len(unit_vectors)
    matrix = np.array(list(unit_vectors.values()))
    sampled_users = list(unit_vectors)[::50]
    kth_similarities = {
        user: np.partition(matrix @ unit_vectors[user], -6)[-6]
        for user in sampled_users
    }
    sampled_neighbors = neighbors[neighbors.user_id.map(kth_similarities) < 0.9999]
    assert (
        sampled_neighbors.similarity
        >= sampled_neighbors.user_id.map(kth_similarities) - 1e-6
    ).mean() >= 0.8


def check_segments_and_get_variance_ratio(segments_df, users: dict) -> float:
    """Validate segment assignments and centroid distances; return the ratio of within-segment to total variance."""
    rows = segments_df.collect()
    assert sorted(row.user_id for row in rows) == sorted(users)
    members = defaultdict(list)
    segments_by_vector = defaultdict(set)
    for row in rows:
        members[row.segment].append(users[row.user_id])
        segments_by_vector[tuple(users[row.user_id])].add(row.segment)
    assert sorted(members) == list(range(min(8, len(segments_by_vector))))
    assert all(len(segments) == 1 for segments in segments_by_vector.values())
    centroids = np.array(
        [np.mean(members[segment], axis=0) for segment in sorted(members)]
    )
    distances = [np.linalg.norm(centroids - users[row.user_id], axis=1) for row in rows]
    assert [row.distance for row in rows] == pytest.approx(
        [d[r.segment] for d, r in zip(distances, rows)], abs=1e-6
    )
    assert (
        np.mean([row.distance <= d.min() + 1e-6 for d, row in zip(distances, rows)])
        >= 0.95
    )
    vectors = np.array(list(users.values()))
    return sum(row.distance**2 for row in rows) / max(
        np.square(vectors - vectors.mean(axis=0)).sum(), 1e-9
    )


def test_segments_have_low_variance_and_are_deterministic(spark, shop_dir):
    first_run, second_run = (
        scoring.user_taste_segments(spark, shop_dir) for _ in range(2)
    )
    assert (
        check_segments_and_get_variance_ratio(
            first_run, by_id(load_saved_model(spark, shop_dir).users(), "user_id")
        )
        <= 0.45
    )
    assert_same_rows(first_run, second_run)


def test_clustering_is_independent_of_partitioning_and_raises_if_not_converged(spark):
    users_df = make_vectors(spark, "user", make_random_vectors("u", 600, seed=9))
    assert_same_rows(
        cluster_users(users_df.coalesce(1), 4, 3),
        cluster_users(users_df.repartition(7), 4, 3),
    )
    with pytest.raises(RuntimeError, match="not settled"):
        cluster_users(users_df, 4, 3, unsettled=0, max_passes=2)


@pytest.mark.parametrize("loners", [0, 2, 7])
def test_outlier_vectors_get_separate_segments(spark, loners):
    users = {f"copy{i}": np.zeros(2) for i in range(30_000)}
    users |= {f"loner{i}": np.array([2.0**i, 1.0]) for i in range(loners)}
    assert (
        check_segments_and_get_variance_ratio(
            cluster_users(make_vectors(spark, "user", users), rank=2), users
        )
        < 1e-6
    )
