"""Taste segments: k-means over all user vectors, in built-in expressions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfrank.functions.vectors import mean_vector, squared_distances
from shelfrank.operators.splits import SEED
from shelfrank.workspace import materialize_with_metrics

SEGMENTS = 8

# Each starting centre is the best of this many drawn users.
_TRIALS = 8

Centres = list[list[float]]


def cluster_users(
    users: DataFrame,
    rank: int,
    segments: int = SEGMENTS,
    seed: int = SEED,
    unsettled: float = 0.01,
    max_passes: int = 100,
) -> DataFrame:
    """``user_id, segment, distance``, where the distance is to the mean of the user's segment.

    Passes over all users move the centres until at most the share ``unsettled`` has a nearer centre
    than its own; it is an error if ``max_passes`` do not get there. A segment that ends up empty starts
    again. All draws are hashes of the seed and the user, so the partitioning does not matter.
    """
    users, totals = materialize_with_metrics(
        users.select("user_id", "features"), users="count(*)"
    )
    if not totals["users"]:
        return users.selectExpr("user_id", "0 AS segment", "0D AS distance")

    before = None
    centres = _add_missing_centres(users, [], segments, rank, seed)
    for _ in range(max_passes):
        placed = users.withColumn("segment", _nearest_centre_index(centres, rank))
        moved = F.count_if(
            F.col("segment") != (_nearest_centre_index(before, rank) if before else -1)
        )
        groups = sorted(
            placed.groupBy("segment")
            .agg(mean_vector("features", rank), moved)
            .collect()
        )
        if before and sum(group[2] for group in groups) <= unsettled * totals["users"]:
            distance = F.sqrt(
                squared_distances("features", centres, rank)[F.col("segment")]
            ).alias("distance")
            return users.withColumn(
                "segment", _nearest_centre_index(before, rank)
            ).select("user_id", "segment", distance)
        means = [group[1] for group in groups]
        if len(means) == len(centres):
            before, centres = centres, means
        else:
            before = None
            centres = _add_missing_centres(users, means, segments, rank, seed)
    raise RuntimeError(f"the segments have not settled after {max_passes} passes")


def _add_missing_centres(
    users: DataFrame, centres: Centres, segments: int, rank: int, seed: int
) -> Centres:
    """Add centres by greedy k-means++ until there are enough or every user sits on one.

    Users are drawn in proportion to their squared distance from the centres so far, by a race of
    exponential clocks, and the one that leaves the least distance over all users is taken.
    """
    while len(centres) < segments:
        gap = (
            F.array_min(squared_distances("features", centres, rank))
            if centres
            else F.lit(1e300)
        )
        apart = users.withColumn("gap", gap)
        clock = f"-ln(((xxhash64({seed}, {len(centres)}, user_id) >>> 11) + 1) / {2.0**53}D)"
        racing = apart.orderBy(
            F.expr(f"try_divide({clock}, gap)").asc_nulls_last(), "user_id"
        )
        drawn = [row.features for row in racing.take(_TRIALS) if row.gap > 0]
        if not drawn:
            break
        tried = apart.withColumn("to_drawn", squared_distances("features", drawn, rank))
        left = tried.selectExpr(
            *(f"float(sum(least(gap, to_drawn[{i}])))" for i in range(len(drawn)))
        ).first()
        centres = [*centres, drawn[left.index(min(left))]]
    return centres


def _nearest_centre_index(centres: Centres, rank: int) -> Column:
    numbered = F.transform(
        squared_distances("features", centres, rank),
        lambda gap, i: F.struct(gap, i.alias("i")),
    )
    return F.array_min(numbered)["i"]
