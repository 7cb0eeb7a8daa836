"""Test co-rating, account overlap, k-cores and connected components against Python reference implementations."""

import itertools
import random
import re
from collections import Counter, defaultdict
from unittest.mock import patch

import pytest

from shelfrank.operators import co_rating, graph, overlap
from shelfrank.operators.reviews import rated_pairs
from shelfrank.plans import graph as queries
from shelfrank.plans.inputs import ratings
from shelfrank.workspace import session_settings
from tests.helpers import (
    PAIRS_SCHEMA,
    assert_same_rows,
    get_physical_plan,
    collect_sorted_rows,
    table,
)

NEIGHBORS_SCHEMA = "product_id string, other_id string, similarity double"


def group_by_key(pairs) -> dict[str, set[str]]:
    groups = defaultdict(set)
    for key, member in pairs:
        groups[key].add(member)
    return groups


def overlaps(groups: dict[str, set[str]]) -> list[tuple]:
    """Return ``(a, b, intersection size, Jaccard similarity)`` for every ordered pair of distinct groups."""
    intersection_sizes = (
        (a, b, len(groups[a] & groups[b])) for a, b in itertools.permutations(groups, 2)
    )
    return [
        (a, b, n, n / (len(groups[a]) + len(groups[b]) - n))
        for a, b, n in intersection_sizes
    ]


def make_pairs_with_bulk_accounts() -> list[tuple]:
    rng = random.Random(0)
    products = [f"p{i}" for i in range(60)]
    baskets = {
        f"u{i}": {"p0", *rng.sample(products[:40], rng.randrange(6))} for i in range(90)
    }
    baskets |= {
        "all": products,
        "most": products[5:],
        "half": products[30:],
        "lone": ["niche"],
    }
    baskets |= {f"ring{i}": products[10:18] for i in range(12)}
    baskets |= {f"near{i}": products[11 + i : 19 + i] for i in range(3)}
    return [(user, product) for user, basket in baskets.items() for product in basket]


@pytest.mark.parametrize("min_shared, bulk", [(1, 10), (2, 3), (2, 0)])
def test_co_rating_is_exact_with_bulk_accounts_and_hot_product(
    spark, at_any_size, monkeypatch, min_shared, bulk
):
    monkeypatch.setattr(co_rating, "_PIECE_LENGTH", 7)
    pairs = make_pairs_with_bulk_accounts()
    similarities = [
        row
        for row in overlaps(group_by_key((p, u) for u, p in pairs))
        if row[2] >= min_shared
    ]
    expected = [
        (product, rank, *row[1:])
        for product, rows in itertools.groupby(similarities, key=lambda row: row[0])
        for rank, row in enumerate(
            sorted(rows, key=lambda row: (-row[3], row[1]))[:3], 1
        )
    ]
    assert_same_rows(
        co_rating.co_rated_neighbors(
            table(spark, PAIRS_SCHEMA, pairs), 3, min_shared, bulk
        ),
        expected,
    )


def test_bulk_accounts_are_never_expanded_into_pairs(spark):
    pairs_df = spark.range(600_000).selectExpr(
        "string(id % 3) AS user_id", "string(1000000 + id div 3) AS product_id"
    )
    counts_df = (
        co_rating.co_rated_neighbors(pairs_df, 2)
        .groupBy("rank", "other_id", "shared_users", "similarity")
        .count()
    )
    first = "1000000"
    second = "1000001"
    third = "1000002"
    expected = [
        (1, first, 199_999),
        (1, second, 1),
        (2, second, 199_998),
        (2, third, 2),
    ]
    assert_same_rows(
        counts_df,
        [(rank, other_id, 3, 1.0, count) for rank, other_id, count in expected],
    )


def get_shuffle_keys(df) -> list[list[str]]:
    """Return the hash partitioning columns of each shuffle in the physical plan."""
    return [
        re.findall(r"(\w+)#", keys)
        for keys in re.findall(r"Exchange hashpartitioning(.*)", get_physical_plan(df))
    ]


def get_cooccurrence_shuffles_and_neighbors(
    pairs_df,
) -> tuple[list[list[str]], list[tuple]]:
    """Return the shuffle keys used to compute co-occurrence counts, and each product's nearest neighbor."""
    with patch.object(co_rating, "_best", wraps=co_rating._best) as ranking_spy:
        neighbors = collect_sorted_rows(co_rating.co_rated_neighbors(pairs_df, 1))
    return get_shuffle_keys(ranking_spy.call_args_list[0].args[0]), neighbors


def test_product_pairs_are_counted_without_being_shuffled(spark, at_any_size):
    pairs = [
        (f"u{user}", f"{prefix}{user % 200}") for user in range(400) for prefix in "ab"
    ]
    shuffles, neighbors = get_cooccurrence_shuffles_and_neighbors(
        table(spark, PAIRS_SCHEMA, pairs)
    )
    assert ["code"] in shuffles and not any(
        {"code", "other"} <= set(keys) for keys in shuffles
    )
    expected = [
        (f"{left}{i}", 1, f"{right}{i}", 2, 1.0)
        for i in range(200)
        for left, right in ("ab", "ba")
    ]
    assert_same_rows(neighbors, expected)


def test_hot_product_pairs_are_aggregated_before_shuffle(spark, at_any_size):
    pairs = [
        (f"u{user}", product)
        for user in range(200)
        for product in ("a", "b", f"p{user % 100}")
    ]
    shuffles, neighbors = get_cooccurrence_shuffles_and_neighbors(
        table(spark, PAIRS_SCHEMA, pairs)
    )
    assert ["code", "raters", "mask", "other"] in shuffles
    expected = [
        ("a", 1, "b", 200, 1.0),
        ("b", 1, "a", 200, 1.0),
        *((f"p{i}", 1, "a", 2, 0.01) for i in range(100)),
    ]
    assert_same_rows(neighbors, expected)


def test_neighbor_skew_detection_does_not_recompute_pair_counts(spark, as_if_large):
    with patch.object(
        co_rating, "join_lookup", wraps=co_rating.join_lookup
    ) as join_spy:
        co_rating.co_rated_neighbors(
            table(spark, PAIRS_SCHEMA, itertools.product("uv", "ab"))
        )
    assert get_shuffle_keys(join_spy.call_args.args[0]) == []


def test_co_rating_handles_null_ids_and_duplicate_pairs(spark, at_any_size):
    """Null users count as raters but never as shared raters, null products have no neighbors, and duplicates count."""
    pairs = [
        *itertools.product(["u", "", None], ["a", "", None]),
        ("u", "a"),
        ("lone", ""),
    ]
    neighbors_df = co_rating.co_rated_neighbors(
        table(spark, PAIRS_SCHEMA, pairs), bulk_accounts=0
    )
    assert_same_rows(neighbors_df, [("a", 1, "", 3, 3 / 5), ("", 1, "a", 3, 3 / 5)])


@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
def test_neighbor_scores_are_summed_and_ranked_in_one_shuffle(spark, broadcast_limit):
    pairs_df = table(spark, PAIRS_SCHEMA, [("u", "a"), ("u", "b")])
    neighbors_df = table(
        spark, NEIGHBORS_SCHEMA, [("a", "b", 1.0), ("a", "c", 0.5), ("b", "c", 0.25)]
    )
    with session_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_limit}
    ):
        recommendations_df = co_rating.recommend_from_neighbors(pairs_df, neighbors_df)
        assert [
            keys for keys in get_shuffle_keys(recommendations_df) if "user_id" in keys
        ] == [["user_id"]]
        assert collect_sorted_rows(recommendations_df) == [("u", 1, "c", 0.75)]


def test_hot_user_scores_stay_distributed_across_tasks(spark, as_if_large):
    pairs_df = table(
        spark, PAIRS_SCHEMA, [("u", "p0"), *(("hot", f"p{i}") for i in range(100))]
    )
    neighbors = [
        (f"p{i}", other_id, 0.5) for i in range(100) for other_id in (f"p{i + 1}", "x")
    ]
    recommendations_df = co_rating.recommend_from_neighbors(
        pairs_df, table(spark, NEIGHBORS_SCHEMA, neighbors)
    )
    assert ["user_id", "product_id"] in get_shuffle_keys(recommendations_df)
    expected = [
        ("hot", 1, "x", 50.0),
        ("hot", 2, "p100", 0.5),
        ("u", 1, "p1", 0.5),
        ("u", 2, "x", 0.5),
    ]
    assert_same_rows(recommendations_df, expected)


def test_recommendations_handle_null_ids_duplicate_pairs_and_products_without_neighbors(
    spark, at_any_size
):
    neighbors_df = table(
        spark, NEIGHBORS_SCHEMA, [("a", "b", 0.5), ("a", None, 0.25), (None, "c", 1.0)]
    )
    baskets = {
        "twice": ["a", "a"],
        "has_b": ["a", "b"],
        "has_null": ["a", None],
        None: ["a"],
        "": ["b"],
    }
    pairs_df = table(
        spark,
        PAIRS_SCHEMA,
        [(user, product) for user, basket in baskets.items() for product in basket],
    )
    expected = [
        ("twice", 1, "b", 1.0),
        ("twice", 2, None, 0.5),
        ("has_b", 1, None, 0.25),
        ("has_null", 1, "b", 0.5),
        (None, 1, "b", 0.5),
        (None, 2, None, 0.25),
    ]
    assert_same_rows(
        co_rating.recommend_from_neighbors(pairs_df, neighbors_df), expected
    )
    assert (
        co_rating.recommend_from_neighbors(pairs_df, neighbors_df.limit(0)).collect()
        == []
    )


def check_overlaps(actual, pairs) -> None:
    accounts = {
        user: basket for user, basket in group_by_key(pairs).items() if len(basket) >= 5
    }
    expected = {row for row in overlaps(accounts) if row[0] < row[1] and row[3] >= 0.5}
    actual = collect_sorted_rows(actual)
    false_negatives = expected - set(actual)
    assert expected and len(set(actual)) == len(actual) and set(actual) <= expected
    assert len(false_negatives) <= 0.1 * len(expected) and all(
        row[3] < 1 for row in false_negatives
    )


@pytest.mark.parametrize("tables", ["shop_dir", "odd_dir"])
def test_overlapping_accounts_are_reported_with_exact_similarity(
    spark, request, tables
):
    data_dir = request.getfixturevalue(tables)
    pairs = rated_pairs(ratings(spark, data_dir)).collect()
    check_overlaps(queries.approx_overlapping_accounts(spark, data_dir), pairs)


def test_overlap_handles_review_rings_and_accounts_spanning_multiple_chunks(
    spark, as_if_large, monkeypatch
):
    monkeypatch.setattr(overlap, "_PIECE_LENGTH", 7)
    pairs = make_pairs_with_bulk_accounts()
    actual = collect_sorted_rows(
        overlap.find_overlapping_accounts(
            table(spark, PAIRS_SCHEMA, pairs), miss_rate=1e-4
        )
    )
    check_overlaps(actual, pairs)
    assert ("all", "half", 30, 0.5) in actual


def test_overlap_has_high_recall_at_similarity_threshold(spark):
    pairs = [
        (
            f"{pair_id}{side}",
            f"{pair_id}-{'both' if i < 2 * num_exclusive else side}-{i}",
        )
        for pair_id, num_exclusive in enumerate([2, 3, 10] * 100)
        for side in "ab"
        for i in range(3 * num_exclusive)
    ]
    check_overlaps(
        overlap.find_overlapping_accounts(table(spark, PAIRS_SCHEMA, pairs)), pairs
    )


@pytest.mark.parametrize("size", [18, 300])
def test_false_positive_candidates_are_pruned_before_computing_exact_similarity(
    spark, size
):
    rng = random.Random(size)
    products = [f"p{i}" for i in range(5 * size)]
    baskets = {f"u{i}": rng.sample(products, size) for i in range(80)}
    baskets |= {"a": products[:size], "b": products[size // 3 : size + size // 3]}
    pairs = [(user, product) for user, basket in baskets.items() for product in basket]
    with patch.object(overlap, "_measure", wraps=overlap._measure) as measure_spy:
        overlaps_df = overlap.find_overlapping_accounts(
            table(spark, PAIRS_SCHEMA, pairs), miss_rate=1e-3
        )
    assert collect_sorted_rows(overlaps_df) == [("a", "b", 2 * size // 3, 0.5)]
    assert measure_spy.call_args.args[0].count() <= 3


def core_by_peeling(pairs, k: int) -> list[tuple]:
    while True:
        user_degrees, product_degrees = Counter(u for u, _ in pairs), Counter(
            p for _, p in pairs
        )
        remaining_pairs = [
            (u, p) for u, p in pairs if user_degrees[u] >= k and product_degrees[p] >= k
        ]
        if len(remaining_pairs) == len(pairs):
            return [(u, p, user_degrees[u], product_degrees[p]) for u, p in pairs]
        pairs = remaining_pairs


@pytest.mark.parametrize("tables", ["shop_dir", "odd_dir"])
def test_k_core_matches_reference_peeling(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    expected = core_by_peeling(rated_pairs(ratings(spark, data_dir)).collect(), 5)
    assert expected
    assert_same_rows(queries.rating_graph_k_core(spark, data_dir), expected)


def make_path_graph(length: int, prefix: str = "") -> list[tuple]:
    """Return the edges of a path graph that alternates between users and products, with random IDs."""
    ids = random.Random(length).sample(range(10**6), length + 1)
    return [
        (f"{prefix}{ids[i]}", f"{prefix}{ids[i + step]}")
        for i in range(length)
        for step in (0, 1)
    ]


def test_k_core_prunes_long_chain_in_one_step_without_rewrites(spark, at_any_size):
    path_edges = make_path_graph(400)
    core_edges = [
        (user, product) for user in "abc" for product in ("x", path_edges[-1][1])
    ]
    with (
        patch.object(graph, "_with_degrees", wraps=graph._with_degrees) as degrees_spy,
        patch.object(graph, "_falling", wraps=graph._falling) as pruning_spy,
    ):
        core_df = graph.compute_k_core(
            table(spark, PAIRS_SCHEMA, path_edges + core_edges), k=2
        )
    assert_same_rows(core_df, [(user, product, 2, 3) for user, product in core_edges])
    assert (degrees_spy.call_count, pruning_spy.call_count) == (1, 1)


def test_node_with_degree_k_plus_one_is_pruned_only_after_losing_two_neighbors(
    spark, at_any_size
):
    def make_cycle(prefix: str) -> list[tuple]:
        return [
            (f"{prefix}{i}", f"{prefix}{(i + step) % 30}")
            for i in range(30)
            for step in (0, 1)
        ]

    tree = [(f"t{i}", f"t{parent}") for i in range(2, 16) for parent in (i, i // 2)]
    pairs = (
        make_cycle("a")
        + make_cycle("b")
        + tree
        + [("a0", "t1"), ("bridge", "a5"), ("bridge", "b5"), ("bridge", "leaf")]
    )
    assert_same_rows(
        graph.compute_k_core(table(spark, PAIRS_SCHEMA, pairs), k=2),
        core_by_peeling(pairs, 2),
    )


def test_k_core_prunes_chains_spanning_multiple_tasks(spark, as_if_large):
    cycle = [(f"u{i}", f"p{(i + step) % 25}") for i in range(25) for step in (0, 1)]
    pairs = cycle + make_path_graph(5)
    assert_same_rows(
        graph.compute_k_core(table(spark, PAIRS_SCHEMA, pairs), k=2),
        core_by_peeling(pairs, 2),
    )


def find_connected_components(pairs) -> list[tuple]:
    edges = [(("user", user), ("product", product)) for user, product in pairs]
    adjacency = group_by_key(edges + [(b, a) for a, b in edges])
    unvisited, rows = set(adjacency), []
    while unvisited:
        component = [unvisited.pop()]
        for node in component:
            component += adjacency[node] & unvisited
            unvisited -= adjacency[node]
        products = [id_ for side, id_ in component if side == "product"]
        rows += [
            (*node, min(products), len(component) - len(products), len(products))
            for node in component
        ]
    return rows


@pytest.mark.parametrize("tables", ["shop_dir", "odd_dir"])
def test_connected_components_match_reference_bfs(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    expected = find_connected_components(
        rated_pairs(ratings(spark, data_dir)).collect()
    )
    assert_same_rows(queries.rating_graph_components(spark, data_dir), expected)


def test_connected_components_handle_long_chains_with_shared_user_and_product_ids(
    spark, at_any_size
):
    pairs = (
        make_path_graph(300)
        + make_path_graph(40, "b")
        + make_path_graph(1, "c")
        + [("alone", "alone")]
        + make_pairs_with_bulk_accounts()
    )
    assert_same_rows(
        graph.find_rating_components(table(spark, PAIRS_SCHEMA, pairs)),
        find_connected_components(pairs),
    )
