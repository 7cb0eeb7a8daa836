"""Find accounts that rate nearly the same products, such as duplicate accounts and review rings.

Candidates are generated with MinHash-style locality-sensitive hashing (LSH). For each of many random
permutations, the bucket key is built from the first few products in an account's basket (its set of
rated products). Keys match only if all of those products are shared, so a popular product alone never
puts its raters in the same bucket.

Random collisions still grow quadratically with the number of accounts, so they are pruned in the join,
before any pair is shuffled. Each key carries a bitmask of its basket, in which every product flips one
bit. The Hamming distance between two masks never exceeds the size of their baskets' symmetric
difference, so pruning adds no false negatives. Exact similarity is computed for the remaining candidates.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfrank.operators.skew import TILE, join_lookup, tile_groups
from shelfrank.sizing import ROWS_PER_TASK, parallelism
from shelfrank.workspace import materialize

KEY_LENGTH = 3

# Baskets are split into pieces of about this many products to bound row size for large accounts.
_PIECE_LENGTH = 1_000

# Mask name -> (number of 64-bit words, minimum basket size). A mask is selective as long as it has
# two bits per product. Multi-piece baskets have no mask, so they always pass the bitmask filter.
_MASKS = {"narrow": (4, 1), "wide": (32, 96)}
_SPELLED_OUT_WORDS = 4

# Expected number of sampled baskets per full tile of a hot bucket.
_SAMPLED_PER_TILE = 32


def find_overlapping_accounts(
    pairs: DataFrame,
    min_similarity: float = 0.5,
    min_products: int = 5,
    miss_rate: float = 0.02,
    key_length: int = KEY_LENGTH,
) -> DataFrame:
    """Return ``user_a, user_b, shared_products, similarity`` for account pairs that meet ``min_similarity``.

    ``pairs`` must be unique on ``user_id, product_id``. Similarity is the Jaccard index of the two
    baskets. The false negative rate is at most ``miss_rate`` at exactly ``min_similarity``, much lower
    for more similar pairs, and zero for identical baskets. Increasing ``key_length`` by one greatly
    reduces random collisions but requires about twice as many permutations.
    """
    if not 0 < min_similarity < 1 or not 0 < miss_rate < 1:
        raise ValueError("min_similarity and miss_rate must lie between 0 and 1")
    accounts = materialize(_fingerprint_accounts(pairs, min_products))
    pieces = materialize(_split_baskets(pairs, accounts))
    keys = _build_bucket_keys(
        pieces, key_length, min_similarity, min_products, miss_rate
    )
    candidates = materialize(_candidates(_split_hot_buckets(keys), min_similarity))
    similar_pairs = _measure(candidates, pieces).where(
        f"similarity >= {min_similarity}D"
    )
    identical_pairs = (
        pieces.where("owners > 1")
        .selectExpr("basket", "basket", "size", "1D")
        .distinct()
    )
    return _expand_to_account_pairs(
        materialize(similar_pairs.union(identical_pairs)), accounts
    )


def _fingerprint_accounts(pairs: DataFrame, min_products: int) -> DataFrame:
    """Compute a 128-bit ``basket`` fingerprint for each account with at least ``min_products`` products."""
    fingerprint = (
        "struct(bit_xor(xxhash64(0, product_id)), bit_xor(xxhash64(1, product_id)))"
    )
    accounts = pairs.groupBy("user_id").agg(
        F.expr("count(*) AS size"), F.expr(f"{fingerprint} AS basket")
    )
    return accounts.where(f"size >= {min_products}")


def _piece_count(size: str) -> str:
    """Return SQL for a basket's piece count.

    The count is a power of two, so each piece of a larger basket maps to one piece of a smaller basket.
    """
    return f"shiftleft(1L, int(ceil(log2(ceil({size} / {_PIECE_LENGTH})))))"


def _split_baskets(pairs: DataFrame, accounts: DataFrame) -> DataFrame:
    """Deduplicate identical baskets and split each basket's products into pieces by hash."""
    baskets = accounts.groupBy("basket", "size").agg(
        F.expr("min(user_id) AS user_id"), F.expr("count(*) AS owners")
    )
    piece = F.expr(f"pmod(xxhash64(product_id), {_piece_count('size')}) AS piece")
    return (
        join_lookup(pairs, baskets, "user_id")
        .groupBy("basket", "size", "owners", piece)
        .agg(F.expr("collect_list(product_id) AS products"))
    )


def _build_bucket_keys(
    pieces: DataFrame,
    key_length: int,
    min_similarity: float,
    min_products: int,
    miss_rate: float,
) -> DataFrame:
    """Return ``basket, size, bucket`` and the bitmasks, with one row per basket and permutation.

    The number of permutations depends on the basket size.
    """
    min_shared = math.ceil(
        2 * min_products * min_similarity / (1 + min_similarity) - 1e-9
    )
    k = min(key_length, min_shared)
    # Keys match if the first k products in the union of two baskets are all shared.
    union_size = f"greatest(size, {min_shared / min_similarity}D)"
    match_prob = " * ".join(
        f"({min_similarity}D * {union_size} - {i}) / ({union_size} - {i})"
        for i in range(k)
    )
    num_permutations = f"int(ceil({math.log(miss_rate)}D / log1p(-{match_prob})))"

    def bottom_k_sql(hashes: str) -> str:
        return f"slice(sort_array({hashes}), 1, {k})"

    min_hashes = (
        pieces.repartition(parallelism(pieces.sparkSession), "basket", "piece")
        .selectExpr("basket", "size", "transform(products, p -> xxhash64(p)) AS hashes")
        .withColumns({name: _build_bitmask(*spec) for name, spec in _MASKS.items()})
        .selectExpr("*", f"explode(sequence(1, {num_permutations})) AS seed")
        .withColumn(
            "leaders", F.expr(bottom_k_sql("transform(hashes, h -> xxhash64(seed, h))"))
        )
    )
    single_piece = min_hashes.where(f"size <= {_PIECE_LENGTH}").drop("hashes")
    multi_piece = (
        min_hashes.where(f"size > {_PIECE_LENGTH}")
        .groupBy("basket", "size", "seed")
        .agg(F.expr(bottom_k_sql("flatten(collect_list(leaders))")).alias("leaders"))
    )
    keys = single_piece.unionByName(multi_piece, allowMissingColumns=True)
    return keys.selectExpr("basket", "size", "xxhash64(leaders) AS bucket", *_MASKS)


def _build_bitmask(words: int, min_size: int) -> Column:
    """Build a bitmask of ``words`` 64-bit integers by flipping one bit for each of a basket's ``hashes``."""
    bit_sql = (
        f"if(pmod(shiftright(h, 6), {words}) = word, shiftleft(1L, int(h & 63)), 0L)"
    )
    mask_sql = f"transform(sequence(0, {words - 1}), word -> aggregate(hashes, 0L, (bits, h) -> bits ^ {bit_sql}))"
    return F.expr(f"if(size >= {min_size}, {mask_sql}, NULL)")


def _split_hot_buckets(keys: DataFrame) -> DataFrame:
    """Split each hot bucket into tiles and replace it with one bucket per pair of tiles.

    Hot buckets are detected from a sample of baskets. Sampling affects load balance, never the result.
    """
    tile_rows = math.isqrt(ROWS_PER_TASK.get(keys.sparkSession))
    sample_modulus = math.ceil(tile_rows / _SAMPLED_PER_TILE)
    hot_buckets = (
        keys.where(f"pmod(hash(basket), {sample_modulus}) = 0")
        .groupBy("bucket")
        .agg(F.expr(f"ceil(count(*) * {sample_modulus} / {tile_rows}) AS tiles"))
        .where("tiles > 1")
    )
    tiled = join_lookup(keys, materialize(hot_buckets), "bucket", "left").selectExpr(
        "*",
        "pmod(xxhash64(basket), coalesce(tiles, 1)) AS own",
        "explode(sequence(0, coalesce(tiles, 1) - 1)) AS other",
    )
    bucket = F.expr("xxhash64(bucket, least(own, other), greatest(own, other))")
    return tiled.withColumn("bucket", bucket).select(keys.columns)


def _candidates(keys: DataFrame, min_similarity: float) -> DataFrame:
    """Return basket pairs that share a bucket and whose sizes and bitmasks allow ``min_similarity``."""
    # Both sides of the self-join have the same plan, so the keys are computed and shuffled once.
    a, b = (
        keys.selectExpr(
            "bucket",
            *(f"{name} AS {name}_{side}" for name in ("basket", "size", *_MASKS)),
        )
        for side in "ab"
    )
    is_ordered = "if(size_a = size_b, basket_a < basket_b, size_a < size_b)"
    candidates = a.join(b.hint("merge"), "bucket").where(
        f"{is_ordered} AND size_a / size_b >= {min_similarity}D"
    )
    max_distance = (
        f"(size_a + size_b) * {(1 - min_similarity) / (1 + min_similarity)}D + 1e-6"
    )
    for name, (words, _) in _MASKS.items():
        candidates = candidates.where(
            f"coalesce({_hamming_distance_sql(name, words)} <= {max_distance}, true)"
        )
    return candidates.select("basket_a", "size_a", "basket_b", "size_b").distinct()


def _hamming_distance_sql(mask: str, words: int) -> str:
    """Return SQL for the Hamming distance between the two sides' bitmasks.

    Only short masks are unrolled; unrolling a long one makes the join's generated code too large to compile.
    """
    if words <= _SPELLED_OUT_WORDS:
        return " + ".join(
            f"bit_count({mask}_a[{i}] ^ {mask}_b[{i}])" for i in range(words)
        )
    return f"aggregate(zip_with({mask}_a, {mask}_b, (a, b) -> bit_count(a ^ b)), 0, (total, bits) -> total + bits)"


def _measure(candidates: DataFrame, pieces: DataFrame) -> DataFrame:
    """Compute exact Jaccard similarity from per-piece intersections. Requires ``size_a <= size_b``."""
    piece_pairs = candidates.selectExpr(
        "*", f"explode(sequence(0, {_piece_count('size_b')} - 1)) AS piece_b"
    ).selectExpr("*", f"piece_b % {_piece_count('size_a')} AS piece_a")
    for side in "ab":
        side_pieces = pieces.selectExpr(
            *(f"{c} AS {c}_{side}" for c in ("basket", "piece", "products"))
        )
        piece_pairs = join_lookup(
            piece_pairs, side_pieces, [f"basket_{side}", f"piece_{side}"]
        )
    return (
        piece_pairs.groupBy("basket_a", "size_a", "basket_b", "size_b")
        .agg(
            F.expr(
                "sum(size(array_intersect(products_a, products_b))) AS shared_products"
            )
        )
        .selectExpr(
            "basket_a",
            "basket_b",
            "shared_products",
            "shared_products / (size_a + size_b - shared_products) AS similarity",
        )
    )


def _expand_to_account_pairs(basket_pairs: DataFrame, accounts: DataFrame) -> DataFrame:
    """Expand basket pairs into the pairs of accounts that own them."""
    with_owner_a = _tiled_join(
        basket_pairs,
        accounts.selectExpr("basket AS basket_a", "user_id AS owner_a"),
        "basket_a",
        ("basket_b", "owner_a"),
    )
    owner_pairs = _tiled_join(
        with_owner_a,
        accounts.selectExpr("basket AS basket_b", "user_id AS owner_b"),
        "basket_b",
        ("owner_a", "owner_b"),
    )
    return owner_pairs.where("basket_a <> basket_b OR owner_a < owner_b").selectExpr(
        "least(owner_a, owner_b) AS user_a",
        "greatest(owner_a, owner_b) AS user_b",
        "shared_products",
        "similarity",
    )


def _tiled_join(
    left: DataFrame, right: DataFrame, key: str, ids: tuple[str, str]
) -> DataFrame:
    """Run a many-to-many join, distributing each hot key across multiple tasks."""
    tile_rows = math.isqrt(ROWS_PER_TASK.get(left.sparkSession))
    left, right = tile_groups(left, right, key, ids, tile_rows)
    return left.join(right, [key, *TILE]).drop(*TILE)
