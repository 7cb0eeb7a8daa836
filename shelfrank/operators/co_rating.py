"""Item-based collaborative filtering from products rated by the same users.

Counting shared raters generates a row for every pair of a user's products, which would be billions
for a bulk account. The largest accounts are therefore encoded in a per-product bitmask instead, and
counted from the bitwise AND of two products' masks. Every user is counted, regardless of account size.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfrank.operators.lists import LIST_LENGTH
from shelfrank.operators.ordering import add_row_index, top_per_group
from shelfrank.operators.skew import SkewedRows, join_lookup
from shelfrank.sizing import fits_broadcast, parallelism
from shelfrank.workspace import materialize, materialize_with_metrics

MIN_SHARED_USERS = 2

# Number of accounts in the bitmask, which bounds the number of distinct masks. The rest are expanded in chunks.
BULK_ACCOUNTS = 10

# Baskets are split into chunks of about this many products, so row size does not grow with account size.
_PIECE_LENGTH = 1_000

_SHARED_BITS = "bigint(bit_count(mask & other_mask))"


def co_rated_neighbors(
    pairs: DataFrame,
    n: int = LIST_LENGTH,
    min_shared: int = MIN_SHARED_USERS,
    bulk_accounts: int = BULK_ACCOUNTS,
) -> DataFrame:
    """Find each product's top ``n`` neighbours by Jaccard similarity of their raters, breaking ties by id.

    ``pairs`` must be unique on ``user_id, product_id`` and is scanned several times. Returns
    ``product_id, rank, other_id, shared_users, similarity``. ``bulk_accounts`` affects only
    performance, never the result.
    """
    if not 0 <= bulk_accounts < 63 or min_shared < 1:
        raise ValueError(
            "bulk_accounts must be from 0 to 62, and min_shared at least 1"
        )
    basket_sizes = materialize(
        pairs.groupBy("user_id").agg(F.expr("count(*) AS basket")).where("basket > 1")
    )
    bulk_ids = [
        row.user_id
        for row in basket_sizes.orderBy(F.desc("basket"), "user_id").take(bulk_accounts)
    ]
    with_bit_index = pairs.withColumn(
        "seat",
        F.array_position(F.lit(bulk_ids).cast("array<string>"), F.col("user_id")),
    )
    product_stats = with_bit_index.groupBy("product_id").agg(
        F.expr("count(*) AS raters"),
        F.expr("bit_or(shiftleft(1L, int(seat))) >> 1 AS mask"),
    )
    products = add_row_index(
        product_stats.where(f"raters >= {min_shared}"), ["product_id"], "code"
    )

    large_baskets = materialize(basket_sizes.where(f"basket > {_PIECE_LENGTH}"))
    entries = join_lookup(
        with_bit_index.where("seat = 0"), large_baskets, "user_id", "left"
    ).selectExpr(
        "user_id",
        "product_id",
        f"coalesce(ceil(basket / {_PIECE_LENGTH}), 1) AS pieces",
    )
    co_rated = _best(_count_shared_raters(entries, products, min_shared), n, min_shared)
    candidates = co_rated.unionByName(
        _best(_bulk_account_candidates(products, n, bulk_accounts), n, min_shared)
    )
    # If a pair appears in both candidate sets, the row from co_rated has the full count.
    full_count = F.max("shared_users").alias("shared_users")
    merged = candidates.groupBy("code", "raters", "other", "other_raters").agg(
        full_count
    )
    # Materialize so that hot-key sampling in the final join does not recompute all pair counts.
    with_ids = materialize(
        _best(merged, n, min_shared).join(products.select("code", "product_id"), "code")
    )
    other_ids = products.selectExpr("code AS other", "product_id AS other_id")
    return join_lookup(with_ids, other_ids, "other").select(
        "product_id", "rank", "other_id", "shared_users", "similarity"
    )


def _best(candidates: DataFrame, n: int, min_shared: int) -> DataFrame:
    scored = candidates.where(
        f"shared_users >= {min_shared} AND code <> other"
    ).selectExpr(
        "code",
        "raters",
        "other",
        "other_raters",
        "shared_users",
        "shared_users / (raters + other_raters - shared_users) AS similarity",
    )
    return top_per_group(scored, "code", "similarity DESC, other", n)


def _count_shared_raters(
    entries: DataFrame, products: DataFrame, min_shared: int
) -> DataFrame:
    """Count all shared raters for product pairs that share a non-bulk rater and could reach ``min_shared``.

    Each pair is counted in the partition of its less-rated product, which receives arrays of codes
    instead of one wide row per pair. The other product's rater count and mask are joined after
    aggregation. Pairs are returned in both directions.
    """
    total_ratings = products.selectExpr("coalesce(sum(raters), 0)").first()[0]
    is_hot = F.col("raters") > total_ratings / _aggregation_task_count(
        products.sparkSession
    )
    counts = _count_partners(
        _repartition_by_key(
            _build_partner_lists(entries, products).where(~is_hot), "code"
        )
    )

    # A hot product's lists would overload one task. They contain only other hot products, so
    # partial aggregation reduces them well before the shuffle.
    hot_products, metrics = materialize_with_metrics(
        products.where(is_hot), products="count(*)"
    )
    if metrics["products"] > 1:
        counts = counts.union(
            _count_partners(_build_partner_lists(entries, hot_products))
        )

    own_cols = "code, raters, mask"
    other_cols = "other, other_raters, other_mask"
    return (
        counts.where(f"count + bit_count(mask) >= {min_shared}")
        .join(
            products.selectExpr(
                "code AS other", "raters AS other_raters", "mask AS other_mask"
            ),
            "other",
        )
        .selectExpr(
            f"count + {_SHARED_BITS} AS shared_users",
            f"stack(2, {own_cols}, {other_cols}, {other_cols}, {own_cols}) AS ({own_cols}, {other_cols})",
        )
    )


def _build_partner_lists(entries: DataFrame, products: DataFrame) -> DataFrame:
    """For each of ``products`` in a basket, collect the codes of the basket's more-rated ones as ``others``.

    Each pair of basket chunks maps to its own tile, so a large basket is distributed across tasks.
    """
    tile_expr = "least(code % pieces, facing) * pieces + greatest(code % pieces, facing) AS tile"
    preceding_codes_expr = """collect_list(code) OVER (
        PARTITION BY user_id, tile ORDER BY raters DESC, code ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    )"""
    others_expr = "if(pieces = 1, ahead, filter(ahead, other -> other % pieces = facing)) AS others"
    return (
        join_lookup(entries, products, "product_id")
        .withColumn("facing", F.expr("explode(sequence(0, pieces - 1))"))
        .selectExpr("user_id", "code", "raters", "mask", "pieces", "facing", tile_expr)
        # Building the lists costs far more than the input size suggests, so these partitions must not be coalesced.
        .repartition(parallelism(entries.sparkSession), "user_id", "tile")
        .withColumn("ahead", F.expr(preceding_codes_expr))
        .selectExpr("code", "raters", "mask", others_expr)
    )


def _count_partners(lists: DataFrame) -> DataFrame:
    exploded = lists.selectExpr("code", "raters", "mask", "explode(others) AS other")
    return exploded.groupBy(*exploded.columns).count()


def _bulk_account_candidates(products: DataFrame, n: int, num_bits: int) -> DataFrame:
    """Return each product's best candidate neighbours, counting only shared bulk accounts.

    For a given shared count, the candidates with the fewest raters are the most similar. Only the first
    few products per mask therefore matter, and the join runs on distinct masks instead of all products.
    """
    bulk_rated = products.where("mask <> 0").select("code", "raters", "mask")
    set_bits_expr = (
        f"explode(filter(sequence(0, {num_bits}), i -> getbit(mask, i) = 1)) AS bit"
    )
    top_per_mask = top_per_group(bulk_rated, "mask", "raters, code", n + 1).selectExpr(
        "code AS other", "raters AS other_raters", "mask AS other_mask", set_bits_expr
    )
    joined = (
        bulk_rated.select("mask")
        .distinct()
        .selectExpr("mask", set_bits_expr)
        .join(top_per_mask, "bit")
    )
    deduplicated = joined.where("mask & other_mask & (shiftleft(1L, bit) - 1) = 0")
    candidates = deduplicated.withColumn("shared_users", F.expr(_SHARED_BITS))
    top_candidates = top_per_group(
        candidates, "mask, shared_users", "other_raters, other", n + 1
    )
    return join_lookup(bulk_rated, materialize(top_candidates), "mask")


def recommend_from_neighbors(
    pairs: DataFrame, neighbors: DataFrame, n: int = LIST_LENGTH
) -> DataFrame:
    """Recommend each user's top ``n`` unrated products among the neighbours of those they rated.

    A candidate's ``strength`` is the sum of its similarities to the rated products that list it as a neighbour.
    """
    lookup = neighbors.selectExpr(
        "product_id", "other_id", "similarity", "true AS is_vote"
    )
    # Add a null sentinel row per product so that the same join also flags already-rated products.
    lookup = lookup.unionByName(
        neighbors.select("product_id").distinct(), allowMissingColumns=True
    )
    contributions = _expand_neighbors(pairs, lookup)

    # One shuffle by user serves both aggregation and ranking. Hot users' rows are distributed by product instead.
    is_hot = SkewedRows(pairs, "user_id").is_hot()
    if fits_broadcast(lookup):
        by_user = _expand_neighbors(
            _repartition_by_key(pairs.where(~is_hot), "user_id"), lookup
        )
    else:
        by_user = _repartition_by_key(contributions.where(~is_hot), "user_id")
    return _rank_candidates(by_user, n).union(
        _rank_candidates(contributions.where(is_hot), n)
    )


def _expand_neighbors(pairs: DataFrame, lookup: DataFrame) -> DataFrame:
    """Expand each pair into one row per neighbour of the product, plus one for the ``rated`` product itself."""
    return join_lookup(pairs, lookup, "product_id", "left").selectExpr(
        "user_id",
        "if(is_vote, other_id, product_id) AS product_id",
        "similarity",
        "is_vote IS NULL AS rated",
    )


def _rank_candidates(contributions: DataFrame, n: int) -> DataFrame:
    candidates = (
        contributions.groupBy("user_id", "product_id")
        .agg(F.expr("sum(similarity) AS strength"), F.expr("max(rated) AS rated"))
        .where("NOT rated")
    )
    # Round so that floating-point summation order does not affect tie-breaking.
    top_candidates = top_per_group(
        candidates, "user_id", "rint(strength * 1e9) DESC, product_id", n
    )
    return top_candidates.select("user_id", "rank", "product_id", "strength")


def _repartition_by_key(rows: DataFrame, key: str) -> DataFrame:
    """Repartition by ``key`` so that later groupings that include it need no additional shuffle."""
    return rows.repartition(_aggregation_task_count(rows.sparkSession), key)


def _aggregation_task_count(spark: SparkSession) -> int:
    """Return twice the usual task count, since each task holds both the partial and the final aggregate."""
    return 2 * parallelism(spark)
