"""Streaming jobs for a saved model: error monitoring, live recommendations and online learning."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shelfrank.functions.times import SECONDS_PER_DAY, to_epoch_seconds
from shelfrank.model.factors import FactorModel, score_pairs
from shelfrank.model.least_squares import build_normal_equations, solve_vectors
from shelfrank.model.online import INERTIA, LEARNED_SCHEMA, OnlineLearner
from shelfrank.model.params import AlsParams
from shelfrank.model.recommend import build_product_searcher
from shelfrank.operators.events import decode_events, filter_valid_events
from shelfrank.operators.indexing import union_sides
from shelfrank.operators.lists import LIST_LENGTH
from shelfrank.operators.ordering import top_per_group
from shelfrank.operators.skew import join_stream_lookup
from shelfrank.sources.versions import VersionedTable
from shelfrank.streaming.runner import StreamRun
from shelfrank.workspace import materialize

# Additive daily metrics, as SQL aggregates over scored events.
_ERROR_TOTALS = {
    "events": "count(*)",
    "unknown_user": "count_if(user_index IS NULL)",
    "unknown_product": "count_if(product_index IS NULL)",
    "scored": "count(prediction)",
    "squared_error": "sum(pow(score - prediction, 2))",
}


def _error_table(spark: SparkSession, path: str) -> VersionedTable:
    schema = (
        "sent_day date, events bigint, unknown_user bigint, unknown_product bigint, scored bigint,"
        " squared_error double"
    )
    return VersionedTable(spark, path, schema, key=["sent_day"])


def read_model_error(spark: SparkSession, path: str) -> DataFrame:
    """Return event counts (total, unknown user, unknown product, scored) and RMSE per ``sent_day``."""
    totals = _error_table(spark, path).read()
    return totals.selectExpr(
        "* EXCEPT (squared_error)", "sqrt(try_divide(squared_error, scored)) AS rmse"
    )


def track_model_error(
    messages: DataFrame, model: FactorModel, path: str, run: StreamRun
) -> StreamingQuery:
    """Score valid events and upsert daily totals. Falling coverage or rising error signals a need to retrain."""

    def upsert_daily_totals(events: DataFrame, batch_tag: str) -> None:
        table = _error_table(events.sparkSession, path)
        batch_totals = materialize(
            score_pairs(events, model)
            .groupBy(F.expr("date(sent_at) AS sent_day"))
            .agg(
                *(
                    F.expr(f"{aggregate} AS {name}")
                    for name, aggregate in _ERROR_TOTALS.items()
                )
            )
        )
        stored_totals = table.read().join(batch_totals, "sent_day", "left_semi")
        sums = (F.expr(f"sum({name}) AS {name}") for name in _ERROR_TOTALS)
        table.upsert(
            batch_totals.unionByName(stored_totals).groupBy("sent_day").agg(*sums),
            batch_tag,
        )

    return run.for_each_batch(
        filter_valid_events(decode_events(messages)).drop("payload"),
        upsert_daily_totals,
    )


def live_recommendations_table(spark: SparkSession, path: str) -> VersionedTable:
    """Return the table of current ranked recommendations for each user who has sent an event."""
    schema = "user_id string, rank int, product_id string, prediction double"
    return VersionedTable(spark, path, schema, key=["user_id"])


def read_live_recommendations(spark: SparkSession, path: str) -> DataFrame:
    """Return ``user_id, rank, product_id, prediction`` as of the last completed micro-batch."""
    return live_recommendations_table(spark, path).read().where("rank IS NOT NULL")


def serve_live_recommendations(
    messages: DataFrame,
    model: FactorModel,
    path: str,
    run: StreamRun,
    reg_param: float = AlsParams.reg_param,
    n: int = LIST_LENGTH,
) -> StreamingQuery:
    """Refit each user's vector as their events arrive and upsert their top ``n`` unrated products.

    Per-user state holds the fixed-size normal equations and the set of model products the user has
    rated. Its size is bounded regardless of event count, and no micro-batch rereads earlier ones.
    """
    products = model.products()
    searcher = build_product_searcher(products)
    enriched_events = join_stream_lookup(
        filter_valid_events(decode_events(messages)), products, "product_id"
    )
    rated_products = F.expr("collect_set(product_id) AS seen")
    equations = build_normal_equations(
        enriched_events, "user_id", model.rank, reg_param, rated_products
    )

    def upsert_recommendations(updated_equations: DataFrame, _: str) -> None:
        user_vectors = solve_vectors(updated_equations, model.rank)
        users = materialize(
            user_vectors.selectExpr(
                "user_id AS query", "features AS vector", "seen AS excluded"
            )
        )
        ranked = users.select("query").join(searcher.matches(users, n), "query", "left")
        # A user who has rated every product gets a null-rank tombstone row, which replaces their old recommendations.
        live_recommendations_table(updated_equations.sparkSession, path).upsert(
            ranked.toDF("user_id", "rank", "product_id", "prediction")
        )

    return run.for_each_batch(equations, upsert_recommendations)


def _step_ratings_table(spark: SparkSession, base_dir: str) -> VersionedTable:
    schema = "step bigint, user_id string, product_id string, score int"
    return VersionedTable(spark, f"{base_dir}/ratings", schema, clustered_by="step")


def _step_vectors_table(spark: SparkSession, base_dir: str) -> VersionedTable:
    """Return the vector history table, with one row per id for each step that updated it."""
    schema = f"id_hash int, step bigint, {LEARNED_SCHEMA}"
    return VersionedTable(
        spark,
        f"{base_dir}/vectors",
        schema,
        ["id_hash", "side", "id", "step"],
        "id_hash",
    )


def _get_latest_vectors(vectors: DataFrame) -> DataFrame:
    return top_per_group(vectors, "side, id", "step DESC", 1).select(
        "side", "id", "events", "features"
    )


def read_learned_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Return the latest vector for each id updated online, including ids missing from the saved model."""
    return _get_latest_vectors(_step_vectors_table(spark, base_dir).read())


def learn_online(
    messages: DataFrame,
    model: FactorModel,
    base_dir: str,
    run: StreamRun,
    inertia: float = INERTIA,
    step_seconds: int = SECONDS_PER_DAY,
) -> StreamingQuery:
    """Run one :class:`OnlineLearner` step for each window of ``step_seconds`` in which events were sent.

    Each micro-batch recomputes the step of its earliest event and all later steps, so the result does
    not depend on batch boundaries, message order or duplicate delivery.
    """
    learner = OnlineLearner.starting_from(model, inertia)

    def update_vectors(events: DataFrame, batch_tag: str) -> None:
        ratings = _step_ratings_table(events.sparkSession, base_dir)
        vectors = _step_vectors_table(events.sparkSession, base_dir)
        (min_step,) = ratings.upsert(events, batch_tag).agg(F.min("step")).first()
        for (step,) in sorted(
            ratings.read()
            .where(F.col("step") >= min_step)
            .select("step")
            .distinct()
            .collect()
        ):
            step_ratings = ratings.read().where(f"step = {step}").drop("step")
            history = vectors.read_near(
                union_sides(step_ratings, step_ratings).withColumn(
                    "id_hash", F.hash("id")
                )
            )
            updated_vectors = learner.step(
                step_ratings, _get_latest_vectors(history.where(f"step < {step}"))
            )
            vectors.upsert(
                updated_vectors.withColumns(
                    {"id_hash": F.hash("id"), "step": F.lit(step)}
                )
            )

    step = F.floor(to_epoch_seconds("sent_at") / step_seconds).alias("step")
    events = filter_valid_events(decode_events(messages)).select(
        step, "user_id", "product_id", "score"
    )
    return run.for_each_batch(events, update_vectors)
