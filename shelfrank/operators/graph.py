"""K-core and connected components of the bipartite user-product rating graph."""

import itertools
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfrank.operators.indexing import SIDES, union_sides
from shelfrank.operators.skew import join_lookup
from shelfrank.sizing import ROWS_PER_TASK, hot_key_threshold, task_count
from shelfrank.workspace import (
    materialize_with_cleanup,
    materialize,
    materialize_with_metrics,
)

CORE_DEGREE = 5

# Rewrite the pairs only when at least this fraction would be dropped, which bounds the total rewrite cost.
_SHARE_WORTH_REWRITING = 0.1


def compute_k_core(pairs: DataFrame, k: int = CORE_DEGREE) -> DataFrame:
    """Compute the largest subset of distinct pairs in which every user and product has degree at least ``k``.

    Returns ``user_id, product_id, user_degree, product_degree``. While many pairs have a low-degree
    endpoint, they are filtered out in bulk. The remaining removals are propagated on a degree table,
    and the pairs are rewritten once more at the end.
    """
    is_low_degree = f"least(user_degree, product_degree) < {k}"

    def build_core() -> DataFrame:
        remaining = materialize(pairs.select("user_id", "product_id"))
        while True:
            with_degrees, metrics = materialize_with_metrics(
                _with_degrees(remaining),
                pairs="count(*)",
                weak=f"count_if({is_low_degree})",
            )
            remaining = with_degrees.where(f"NOT ({is_low_degree})").select(
                "user_id", "product_id"
            )
            if metrics["weak"] <= _SHARE_WORTH_REWRITING * metrics["pairs"]:
                return (
                    _propagate_removals(with_degrees, k)
                    if metrics["weak"]
                    else with_degrees
                )

    return materialize_with_cleanup(pairs.sparkSession, build_core)


def _propagate_removals(with_degrees: DataFrame, k: int) -> DataFrame:
    """Iteratively remove nodes with degree below ``k`` and decrement their neighbours' degrees."""
    edges = with_degrees.withColumns(
        {side: F.concat(F.lit(side[0]), f"{side}_id") for side in SIDES}
    )
    links = edges.selectExpr(
        "stack(2, user, product, user_degree, product, user, product_degree) AS (node, partner, degree)"
    )
    degrees = links.select("node", "degree").distinct()
    links = links.drop("degree")
    while True:
        degrees, metrics = materialize_with_metrics(
            degrees, weak=f"count_if(degree < {k})"
        )
        if not metrics["weak"]:
            break
        removed = materialize(_falling(links, degrees, k))
        decrements = (
            join_lookup(links, removed, "node", "left_semi")
            .groupBy(F.expr("partner AS node"))
            .count()
        )
        remaining = degrees.join(removed, "node", "left_anti").join(
            decrements, "node", "left"
        )
        degrees = remaining.selectExpr("node", "degree - coalesce(count, 0) AS degree")
    core = edges.drop("user_degree", "product_degree")
    for side in SIDES:
        core = join_lookup(core, degrees.toDF(side, f"{side}_degree"), side)
    return core.select(*with_degrees.columns)


def _falling(links: DataFrame, degrees: DataFrame, k: int) -> DataFrame:
    """Return nodes with degree below ``k`` plus guaranteed cascading removals, so a long chain takes one iteration.

    Removals cascade through nodes with degree close to ``k``. If their subgraph fits in one task, it is
    pruned locally. Otherwise, whole components of nodes with degree at most ``k`` are removed if they
    contain a node below ``k``, since such nodes cannot lose a neighbour and stay in the core.
    """
    low_degree = degrees.where(f"degree < {k}").select("node")
    candidates = degrees.where(f"degree < {2 * k}")
    subgraph = join_lookup(links.where("node < partner"), candidates, "node")
    subgraph, metrics = materialize_with_metrics(
        join_lookup(subgraph, candidates.toDF("partner", "partner_degree"), "partner"),
        links="count(*)",
    )
    if metrics["links"] <= hot_key_threshold(links.sparkSession):
        return low_degree.union(
            subgraph.coalesce(1).mapInPandas(
                lambda batches: _prune_low_degree_nodes(batches, k), "node string"
            )
        )
    critical_links = subgraph.where(f"greatest(degree, partner_degree) <= {k}")
    roots = find_component_roots(critical_links.selectExpr("node AS a", "partner AS b"))
    roots_to_remove = roots.join(low_degree, "node").select("root").distinct()
    return low_degree.union(
        join_lookup(roots, roots_to_remove, "root", "left_semi").select("node")
    )


def _with_degrees(pairs: DataFrame) -> DataFrame:
    result = pairs
    for side in reversed(SIDES):
        degrees = pairs.groupBy(f"{side}_id").agg(F.expr(f"count(*) AS {side}_degree"))
        result = join_lookup(result, degrees, f"{side}_id")
    return result.select("user_id", "product_id", "user_degree", "product_degree")


def _prune_low_degree_nodes(
    batches: Iterator[pd.DataFrame], k: int
) -> Iterator[pd.DataFrame]:
    """Yield nodes whose degree is below ``k`` after pruning this partition's links.

    Global degrees minus local removals are upper bounds, so these nodes are safe to remove.
    """
    for links in _concat_batches(batches):
        codes, nodes = pd.factorize(pd.concat([links["node"], links["partner"]]))
        endpoints = codes.reshape(2, -1)
        degrees = np.zeros(len(nodes), np.int64)
        degrees[codes] = pd.concat([links["degree"], links["partner_degree"]])
        while (to_remove := (degrees[endpoints] < k).any(axis=0)).any():
            np.subtract.at(degrees, endpoints[:, to_remove].ravel(), 1)
            endpoints = endpoints[:, ~to_remove]
        yield pd.DataFrame({"node": nodes[degrees < k]})


def find_rating_components(ratings: DataFrame) -> DataFrame:
    """Return ``side, id, component, component_users, component_products`` for each user and product.

    Each connected component is labelled with its lowest product id. Every user's products are first
    linked to that user's lowest product id, giving a product-only graph with at most one link per rating.
    """
    pairs = materialize(ratings.select("user_id", "product_id"))
    hubs = materialize(pairs.groupBy("user_id").agg(F.expr("min(product_id) AS hub")))
    links = join_lookup(pairs, hubs, "user_id").selectExpr(
        "product_id AS a", "hub AS b"
    )
    roots = find_component_roots(links).withColumnRenamed("node", "product_id")
    products = materialize(
        pairs.select("product_id")
        .distinct()
        .join(roots, "product_id", "left")
        .selectExpr("product_id", "coalesce(root, product_id) AS root")
    )
    users = join_lookup(hubs, products.withColumnRenamed("product_id", "hub"), "hub")
    nodes = union_sides(users, products, "root")
    components = nodes.groupBy("root").agg(
        F.expr("min(id) FILTER (WHERE side = 'product') AS component"),
        F.expr("count_if(side = 'user') AS component_users"),
        F.expr("count_if(side = 'product') AS component_products"),
    )
    return join_lookup(nodes, components, "root").drop("root")


def find_component_roots(links: DataFrame) -> DataFrame:
    """Return the connected components of the edge list ``a, b`` as ``node, root``, ignoring self-loops.

    Uses randomized contraction: each iteration hash-partitions the links, finds components within each
    partition, and merges every node into the lowest-hash node it reached, using a new hash seed each
    time. The graph shrinks by a constant factor per iteration regardless of its diameter
    (Boegeholz et al., 2020).
    """
    contractions = []
    node_type = dict(links.dtypes)["a"]
    for seed in itertools.count():
        canonical_links = links.where("a <> b").selectExpr(
            "least(a, b) AS a", "greatest(a, b) AS b"
        )
        links, metrics = materialize_with_metrics(
            canonical_links.distinct(), links="count(*)"
        )
        if not metrics["links"]:
            break
        num_partitions = _partition_count(links, metrics["links"])
        partitioned = (
            links.repartition(num_partitions, "a", "b")
            if num_partitions > 1
            else links.coalesce(1)
        )
        hashed = partitioned.selectExpr(
            "*", f"xxhash64({seed}, a) AS a_draw", f"xxhash64({seed}, b) AS b_draw"
        )
        local_roots = hashed.mapInPandas(
            _find_local_roots, f"node {node_type}, root {node_type}, draw long"
        )
        min_roots = local_roots.groupBy("node").agg(
            F.expr("min(struct(draw, root)).root AS root")
        )
        contractions.append(materialize(min_roots))
        if num_partitions == 1:
            break
        for endpoint in "ab":
            merged = join_lookup(
                links, contractions[-1].withColumnRenamed("node", endpoint), endpoint
            )
            links = merged.drop(endpoint).withColumnRenamed("root", endpoint)

    roots = contractions.pop() if contractions else links.toDF("node", "root")
    for contraction in reversed(contractions):
        resolved = join_lookup(contraction, roots.toDF("root", "final"), "root", "left")
        roots = materialize(
            resolved.selectExpr("node", "coalesce(final, root) AS root")
        )
    return roots


def _find_local_roots(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Run union-find on a partition's links, rooting each component at its node with the lowest hash (``draw``)."""
    for links in _concat_batches(batches):
        endpoints = pd.concat(
            links[[col, f"{col}_draw"]].set_axis(["root", "draw"], axis=1)
            for col in "ab"
        )
        nodes = endpoints.drop_duplicates("root").sort_values(["draw", "root"])
        a, b = (pd.Index(nodes["root"]).get_indexer(links[col]) for col in "ab")
        parent = np.arange(len(nodes))
        while (unmerged := a != b).any():
            a, b = a[unmerged], b[unmerged]
            np.minimum.at(parent, np.maximum(a, b), np.minimum(a, b))
            while ((grandparent := parent[parent]) != parent).any():
                parent = grandparent
            a, b = parent[a], parent[b]
        yield nodes.iloc[parent].assign(node=nodes["root"].to_numpy())[
            ["node", "root", "draw"]
        ]


def _partition_count(rows: DataFrame, row_count: int) -> int:
    spark = rows.sparkSession
    return task_count(
        spark, row_count, hot_key_threshold(spark), ROWS_PER_TASK.get(spark)
    )


def _concat_batches(batches: Iterator[pd.DataFrame]) -> list[pd.DataFrame]:
    """Concatenate a partition's batches into a list of one DataFrame, or an empty list if there are none."""
    frames = list(batches)
    return [pd.concat(frames, ignore_index=True)] if frames else []
