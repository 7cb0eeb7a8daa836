"""Holdout strategies for ratings. Each adds a ``split`` column: ``train``, ``validation`` or ``test``."""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfrank.operators.ordering import top_per_group
from shelfrank.operators.skew import join_lookup
from shelfrank.workspace import materialize

SEED = 42
SPLIT_WEIGHTS = (0.8, 0.1, 0.1)
TRAIN = "split = 'train'"
HELD_OUT = "split <> 'train'"

# Split method -> SQL for a value uniformly distributed over [0, 2^32).
_SPLIT_EXPRESSIONS = {
    "hash": "bigint(conv(substr(md5(concat_ws(':', '{seed}', user_id, product_id)), 1, 8), 16, 10))",
    "random": "xxhash64({seed}, review_id) >>> 32",
}
SPLIT_METHODS = tuple(_SPLIT_EXPRESSIONS)


def split_ratings(
    ratings: DataFrame,
    weights: tuple[float, float, float] = SPLIT_WEIGHTS,
    seed: int = SEED,
    method: str = "hash",
) -> DataFrame:
    """Assign each rating to a split with probability proportional to ``weights``.

    ``hash`` assigns by user-product pair, so duplicates cannot leak from train into test and a pair
    keeps its split as the data grows. ``random`` assigns each ``review_id`` independently.
    Neither depends on row order, so results are deterministic across task retries.
    """
    if method not in _SPLIT_EXPRESSIONS:
        raise ValueError(
            f"method must be one of {', '.join(_SPLIT_EXPRESSIONS)}, not {method!r}"
        )
    if len(weights) != 3 or min(weights) < 0 or sum(weights) <= 0:
        raise ValueError(
            "weights must be three non-negative numbers, not all of them zero"
        )
    train, validation, test = (Fraction(str(weight)) for weight in weights)
    scale = 2**32 / (train + validation + test)
    split_sql = f"""
        CASE WHEN _draw < {float(train * scale)}D THEN 'train'
             WHEN _draw < {float((train + validation) * scale)}D THEN 'validation'
             ELSE 'test' END
    """
    hashed = ratings.withColumn(
        "_draw", F.expr(_SPLIT_EXPRESSIONS[method].format(seed=seed))
    )
    return hashed.withColumn("split", F.expr(split_sql)).drop("_draw")


def split_leave_last_out(ratings: DataFrame) -> DataFrame:
    """Hold out each user's most recently rated product for test and the previous one for validation.

    Ratings are deduplicated to the latest per user-product pair, by ``event_time`` and then ``review_id``.
    Users with fewer than three products stay entirely in train, so every held-out user has training data.
    """
    latest = (
        ratings.groupBy("user_id", "product_id")
        .agg(F.expr("max(struct(event_time, review_id, score)) AS latest"))
        .select("user_id", "product_id", "latest.*")
    )
    held_out = (
        top_per_group(latest, "user_id", "event_time DESC, review_id DESC", 3)
        .withColumn("depth", F.expr("count(*) OVER (PARTITION BY user_id)"))
        .where("depth = 3 AND rank < 3")
        .selectExpr(
            "user_id", "product_id", "if(rank = 1, 'test', 'validation') AS split"
        )
    )
    return latest.join(held_out, ["user_id", "product_id"], "left").selectExpr(
        "user_id",
        "product_id",
        "score",
        "event_time",
        "coalesce(split, 'train') AS split",
    )


def cold_start_report(ratings: DataFrame) -> DataFrame:
    """Count scorable and cold-start ratings (user or product missing from train) per held-out split."""
    ratings = materialize(ratings.select("user_id", "product_id", "split"))
    held_out = ratings.where(HELD_OUT)
    for side in ("product", "user"):
        train_ids = (
            ratings.where(TRAIN)
            .selectExpr(f"{side}_id", f"true AS has_{side}")
            .distinct()
        )
        held_out = join_lookup(held_out, train_ids, f"{side}_id", "left")
    status = F.expr("""
        CASE WHEN has_user AND has_product THEN 'scored'
             WHEN has_product THEN 'cold_user'
             WHEN has_user THEN 'cold_product'
             ELSE 'cold_both' END AS status
    """)
    counts = held_out.groupBy("split", status).agg(F.expr("count(*) AS ratings"))
    return counts.selectExpr(
        "*", "ratings / sum(ratings) OVER (PARTITION BY split) AS share"
    )
