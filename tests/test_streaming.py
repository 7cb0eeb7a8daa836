"""Tests for streaming jobs under restarts, failures and arbitrary micro-batch boundaries."""

import json
import random
from collections import Counter, defaultdict
from collections.abc import Callable
from functools import partial
from pathlib import Path

import numpy as np
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame

from shelfrank.functions.times import SECONDS_PER_DAY
from shelfrank.jobs.publishing import publish_events
from shelfrank.model.online import INERTIA, get_current_vectors
from shelfrank.operators.events import decode_events, filter_valid_events
from shelfrank.plans import streams
from shelfrank.plans.inputs import (
    load_saved_model,
    read_serving_store,
    read_topic_events,
)
from shelfrank.sources import files
from shelfrank.sources.event_log import read_event_log
from shelfrank.sources.tables import SCHEMAS, read_table
from shelfrank.sources.topics import MESSAGE_SCHEMA, FolderTopic, stream_parquet
from shelfrank.sources.versions import VersionedTable, live_versions
from shelfrank.streaming import aggregates, conversions, ingest, live_model, sessions
from shelfrank.streaming.runner import StreamRun
from shelfrank.workspace import run_concurrently, materialize
from tests.helpers import (
    assert_same_rows,
    brute_force_top_k,
    by_id,
    connect_duckdb,
    fit_nonnegative_ridge,
    make_model,
    root_mean_square,
    collect_sorted_rows,
    table,
)

EVENTS_SCHEMA = "user_id string, product_id string, score int, event_time int"

learn_weekly = partial(live_model.learn_online, step_seconds=7 * SECONDS_PER_DAY)


class StreamReplayHarness:
    """Feeds a topic incrementally and restarts a streaming job to consume the new messages."""

    def __init__(self, spark, base_dir: Path):
        self.spark = spark
        self.topic = FolderTopic(str(base_dir / "topic"))
        self.output = str(base_dir / "output")
        self.run = StreamRun(
            str(base_dir / "checkpoint"), once=True, state_partitions=2
        )

    def drain(self, job: Callable, *inputs) -> None:
        job(
            self.topic.stream(self.run.session(self.spark)),
            *inputs,
            self.output,
            self.run,
        )

    def forget_last_commit(self) -> None:
        """Delete the last checkpoint commit to simulate a crash after the batch's output was written."""
        commits_dir = Path(self.run.checkpoint, "commits")
        last_batch_id = max(int(file.name) for file in commits_dir.glob("[0-9]"))
        for file in commits_dir.glob(f"*{last_batch_id}*"):
            file.unlink()

    def in_pieces(self, data_dir: str, job: Callable, *inputs) -> None:
        """Process all messages in three out-of-order batches, replaying the second batch."""
        for index, batch in enumerate(
            split_randomly(read_table(self.spark, data_dir, "topic_messages"), 3)
        ):
            self.topic.append(table(self.spark, MESSAGE_SCHEMA, batch))
            self.drain(job, *inputs)
            if index == 1:
                self.forget_last_commit()


def split_randomly(df: DataFrame, num_splits: int) -> list[list]:
    rows = df.collect()
    random.Random(0).shuffle(rows)
    return [rows[i::num_splits] for i in range(num_splits)]


@pytest.fixture
def replay(spark, tmp_path) -> StreamReplayHarness:
    return StreamReplayHarness(spark, tmp_path)


def query_expected_rows(data_dir: str, sql: str) -> list[tuple]:
    with connect_duckdb(data_dir) as connection:
        return connection.execute(sql).fetchall()


def make_table_reader(table_factory: Callable) -> Callable:
    return lambda spark, path: table_factory(spark, path).read()


JOBS = {
    "ingest": (ingest.ingest_events, read_event_log, streams.INGEST_EVENT_STREAM_SQL),
    "deduplicate": (
        ingest.ingest_unique_events,
        read_event_log,
        streams.STREAM_DEDUPLICATE_EVENTS_SQL,
    ),
    "sessions": (
        sessions.track_sessions,
        sessions.read_sessions,
        streams.STREAM_USER_SESSIONS_SQL,
    ),
    "daily": (
        aggregates.track_daily_ratings,
        make_table_reader(aggregates.daily_ratings_table),
        streams.STREAM_DAILY_PRODUCT_RATINGS_SQL,
    ),
    "latest": (
        aggregates.track_latest_ratings,
        make_table_reader(aggregates.latest_ratings_table),
        streams.STREAM_UPSERT_LATEST_RATINGS_SQL,
    ),
    "trending": (
        aggregates.track_trending,
        make_table_reader(aggregates.trending_table),
        streams.STREAM_TRENDING_PRODUCTS_SQL,
    ),
}


@pytest.mark.parametrize("name", JOBS)
def test_job_handles_restarts_out_of_order_events_and_batch_replay(
    spark, odd_dir, replay, name
):
    job, read_output, sql = JOBS[name]
    replay.in_pieces(odd_dir, job)
    assert_same_rows(
        read_output(spark, replay.output), query_expected_rows(odd_dir, sql)
    )


def test_model_error_tracking_handles_restarts_and_batch_replay(spark, odd_dir, replay):
    replay.in_pieces(
        odd_dir, live_model.track_model_error, load_saved_model(spark, odd_dir)
    )
    error_df = live_model.read_model_error(spark, replay.output)
    assert_same_rows(
        error_df, query_expected_rows(odd_dir, streams.STREAM_MODEL_ERROR_SQL)
    )


def test_active_ingest_query_processes_new_messages_and_omits_null_fields(
    spark, replay
):
    # The second payload is intentionally malformed.
    replay.topic.publish(
        table(
            spark, "payload binary", [(b'{"user_id": "u", "score": "5", "time": 7}',)]
        )
    )
    query = ingest.ingest_events(
        replay.topic.stream(spark), replay.output, StreamRun(replay.run.checkpoint)
    )
    try:
        query.processAllAvailable()
        replay.topic.publish(table(spark, "payload binary", [(b"ping",)]))
        query.processAllAvailable()
        assert query.isActive
    finally:
        query.stop()
    lines = [
        line
        for file in Path(replay.output).glob("part-*.json")
        for line in file.read_text().splitlines()
    ]
    assert sorted(map(json.loads, lines), key=len) == [{}, {"user_id": "u", "time": 7}]


def test_event_log_ignores_uncommitted_batch_files(spark, replay):
    publish_events(table(spark, EVENTS_SCHEMA, [("u", "p", 5, 1)]), replay.topic)
    replay.drain(ingest.ingest_events)
    replay.forget_last_commit()
    for file in Path(replay.output, "_spark_metadata").iterdir():
        file.unlink()
    replay.drain(ingest.ingest_events)
    assert len(list(Path(replay.output).glob("part-*.json"))) == 2
    assert collect_sorted_rows(read_event_log(spark, replay.output)) == [
        ("u", "p", 5, 1)
    ]


def test_routing_is_idempotent_after_failure_between_sink_writes(
    spark, odd_dir, replay, monkeypatch
):
    def raise_quarantine_error(spark, path) -> VersionedTable:
        raise OSError("the quarantine is out of reach")

    messages_df = read_table(spark, odd_dir, "topic_messages")
    replay.topic.append(messages_df)
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="out of reach"
    ):
        patch.setattr(ingest, "message_quarantine", raise_quarantine_error)
        replay.drain(ingest.route_events)
    replay.drain(ingest.route_events)

    valid_df = ingest.valid_events_table(spark, replay.output).read()
    assert_same_rows(
        valid_df,
        filter_valid_events(decode_events(messages_df)).select(*valid_df.columns),
    )
    quarantined_df = ingest.message_quarantine(spark, replay.output).read()
    assert_same_rows(
        quarantined_df.drop("status"),
        messages_df.join(valid_df, "msg_offset", "left_anti"),
    )


def test_conversions_are_independent_of_stream_arrival_order(
    spark, odd_dir, replay, tmp_path
):
    schema = SCHEMAS["lookup_requests"]
    path = str(tmp_path / "requests")
    messages = split_randomly(read_table(spark, odd_dir, "topic_messages"), 2)
    requests = split_randomly(read_table(spark, odd_dir, "lookup_requests"), 2)
    for message_batch, request_batch in (
        (messages[0], requests[0]),
        (messages[1], []),
        ([], requests[1]),
    ):
        replay.topic.append(table(spark, MESSAGE_SCHEMA, message_batch))
        table(spark, schema, request_batch).write.parquet(path, mode="append")
        replay.drain(
            conversions.track_conversions,
            stream_parquet(spark, path, schema),
            read_serving_store(spark, odd_dir),
        )
        replay.forget_last_commit()
    expected = query_expected_rows(odd_dir, streams.STREAM_LOOKUP_CONVERSIONS_SQL)
    assert len(expected) > 5
    assert_same_rows(
        conversions.conversions_table(spark, replay.output).read(), expected
    )


def test_live_recommendations_match_batch_fit(spark, odd_dir, replay):
    model = load_saved_model(spark, odd_dir)
    replay.in_pieces(odd_dir, live_model.serve_live_recommendations, model)
    check_live_recommendations(
        spark, odd_dir, live_model.read_live_recommendations(spark, replay.output)
    )


def test_live_recommendations_without_broadcast(spark, odd_dir, as_if_large):
    check_live_recommendations(
        spark, odd_dir, streams.stream_live_recommendations(spark, odd_dir)
    )


def check_live_recommendations(
    spark, data_dir: str, recommendations_df: DataFrame
) -> None:
    products = by_id(load_saved_model(spark, data_dir).products(), "product_id")
    events = [
        event
        for event in read_topic_events(spark, data_dir).collect()
        if event.product_id in products
    ]
    samples_by_user = defaultdict(list)
    for event in events:
        samples_by_user[event.user_id].append((products[event.product_id], event.score))
    users = {
        user: fit_nonnegative_ridge(*zip(*rows), ridge=0.1 * len(rows))
        for user, rows in samples_by_user.items()
    }
    rated_pairs = {(event.user_id, event.product_id) for event in events}
    expected = brute_force_top_k(users, products, 5, rated_pairs)

    rows = recommendations_df.collect()
    assert_same_rows(
        [(u, rank, score) for u, rank, _, score in rows],
        [(u, r, s) for u, r, _, s in expected],
        1e-5,
    )
    assert len({(user, product) for user, _, product, _ in rows} - rated_pairs) == len(
        rows
    )
    assert all(
        score == pytest.approx(users[user] @ products[product], abs=1e-4)
        for user, _, product, score in rows
    )


def test_live_recommendations_drop_rated_products_until_empty(spark, replay):
    model = make_model(
        spark, {"other": [1, 1]}, {"a": [1, 0], "b": [1, 1], "c": [0, 1]}
    )
    for product, remaining in (("a", "bc"), ("b", "c"), ("c", "")):
        publish_events(
            table(spark, EVENTS_SCHEMA, [("u", product, 5, 1)]), replay.topic
        )
        replay.drain(live_model.serve_live_recommendations, model)
        recommendations_df = live_model.read_live_recommendations(spark, replay.output)
        assert collect_sorted_rows(
            recommendations_df.select("rank", "product_id")
        ) == list(enumerate(remaining, 1))


def test_online_update_matches_ridge_solution_and_is_idempotent(
    spark, replay, at_any_size
):
    model = make_model(spark, {"u": [1, 0], "idle": [1, 2]}, {"p": [2, 1]})
    publish_events(
        table(
            spark,
            EVENTS_SCHEMA,
            [("u", "p", 5, 1), ("u", "p", 4, 2), ("new", "p", 1, 3)],
        ),
        replay.topic,
    )
    for _ in range(2):
        replay.drain(live_model.learn_online, model)
        replay.forget_last_commit()

    known_user = fit_nonnegative_ridge(
        [[2, 1]] * 2, [5, 4], INERTIA, prior=np.array([1, 0])
    )
    new_user = fit_nonnegative_ridge([[2, 1]], [1], INERTIA, prior=np.array([1, 1]))
    product = fit_nonnegative_ridge(
        [known_user, known_user, new_user], [5, 4, 1], INERTIA, prior=np.array([2, 1])
    )
    vectors_df = get_current_vectors(
        model, live_model.read_learned_vectors(spark, replay.output)
    )
    assert_same_rows(
        [(row.id, row.events, *row.features) for row in vectors_df.collect()],
        [
            ("u", 2, *known_user),
            ("new", 1, *new_user),
            ("p", 3, *product),
            ("idle", 0, 1.0, 2.0),
        ],
        tolerance=1e-5,
    )


def test_online_learning_improves_rmse_and_coverage_on_future_events(
    spark, shop_dir, replay
):
    model = load_saved_model(spark, shop_dir)
    messages_df = read_table(spark, shop_dir, "topic_messages")
    offset_bounds = messages_df.approxQuantile("msg_offset", [0.0, 0.4, 0.8], 0.0)
    for start, end in zip(offset_bounds, offset_bounds[1:]):
        replay.topic.append(
            messages_df.where(f"msg_offset >= {start} AND msg_offset < {end}")
        )
        replay.drain(learn_weekly, model)
    events = read_topic_events(spark, shop_dir).collect()
    train_pairs = {
        (event.user_id, event.product_id)
        for event in events
        if event.msg_offset < offset_bounds[-1]
    }

    def compute_residuals(learned_df: DataFrame) -> dict[int, float]:
        vectors = {
            row[:2]: np.array(row.features)
            for row in get_current_vectors(model, learned_df).collect()
        }
        return {
            e.msg_offset: e.score
            - vectors["user", e.user_id] @ vectors["product", e.product_id]
            for e in events
            if (e.user_id, e.product_id) not in train_pairs
            and vectors.keys() >= {("user", e.user_id), ("product", e.product_id)}
        }

    learned_df = live_model.read_learned_vectors(spark, replay.output)
    before = compute_residuals(learned_df.limit(0))
    after = compute_residuals(learned_df)
    assert len(after) > len(before)
    assert root_mean_square(after[offset] for offset in before) < root_mean_square(
        before.values()
    )


def test_online_learning_is_independent_of_batching_and_arrival_order(
    spark, odd_dir, replay, tmp_path
):
    model = load_saved_model(spark, odd_dir)
    single_batch = StreamReplayHarness(spark, tmp_path / "at_once")
    single_batch.topic.append(read_table(spark, odd_dir, "topic_messages"))
    single_batch.drain(live_model.learn_online, model)
    replay.in_pieces(odd_dir, live_model.learn_online, model)
    results = (
        live_model.read_learned_vectors(spark, harness.output).collect()
        for harness in (single_batch, replay)
    )
    assert (
        read_topic_events(spark, odd_dir)
        .selectExpr("count(DISTINCT date(sent_at))")
        .first()[0]
        > 1
    )
    assert_same_rows(
        *([(*row[:3], *row.features) for row in rows] for rows in results),
        tolerance=1e-5,
    )


def test_single_event_rewrites_only_one_day_of_sessions_for_high_volume_user(
    spark, replay
):
    history_df = table(
        spark, EVENTS_SCHEMA, [("u", "p", 5, hour * 3600) for hour in range(24_000)]
    )
    for events_df in (
        history_df,
        table(spark, EVENTS_SCHEMA, [("u", "p", 2, 500 * SECONDS_PER_DAY - 1800)]),
    ):
        publish_events(events_df, replay.topic)
        replay.drain(sessions.track_sessions)
    assert (
        spark.read.parquet(live_versions(spark, replay.output)[-1].folder).count() == 24
    )
    sessions_df = sessions.read_sessions(spark, replay.output)
    assert collect_sorted_rows(sessions_df.groupBy("events", "mean_score").count()) == [
        (1, 5.0, 23_998),
        (3, 4.0, 1),
    ]


def test_single_day_scan_stays_bounded_as_history_grows(spark, tmp_path):
    for num_rows in (20_000, 200_000):
        history_table = VersionedTable(
            spark,
            str(tmp_path / str(num_rows)),
            "day int, id bigint",
            clustered_by="day",
        )
        history_table.upsert(
            spark.range(num_rows, numPartitions=1).selectExpr(
                f"int(id % {num_rows // 100}) AS day", "id"
            )
        )
        day_df = history_table.read_near(table(spark, "day int", [(150,)]))
        assert len(day_df.collect()) == 100
        scan = day_df._jdf.queryExecution().executedPlan().collectLeaves().head()
        assert 100 <= scan.metrics().apply("numOutputRows").value() <= 2048


def test_stream_session_does_not_modify_caller_config(spark, replay, as_if_large):
    original_conf = spark.conf.getAll
    session = replay.run.session(spark)
    assert (
        session.conf.get("spark.sql.shuffle.partitions") == "2"
        and session.conf.get("spark.shelfrank.rowsPerTask") == "30"
    )
    assert spark.conf.getAll == original_conf


def test_online_updates_produce_one_valid_vector_per_id(spark, odd_dir):
    rows = streams.stream_online_factor_updates(spark, odd_dir).collect()
    events = read_topic_events(spark, odd_dir).collect()
    event_counts = Counter(
        (side, event[f"{side}_id"]) for event in events for side in ("user", "product")
    )
    assert len({row[:2] for row in rows}) == len(rows)
    assert {row[:2]: row.events for row in rows if row.events} == event_counts
    assert all(
        len(row.features) == 10 and 0 <= min(row.features) <= max(row.features) < 100
        for row in rows
    )


def test_batch_cleans_up_its_intermediate_tables(spark, replay):
    publish_events(table(spark, EVENTS_SCHEMA, [("u", "p", 5, 1)]), replay.topic)
    existing_df = materialize(spark.range(3))
    temp_files = []

    def process_batch(batch_df: DataFrame, _: str) -> None:
        (temp_df,) = run_concurrently(
            batch_df.sparkSession, lambda: materialize(batch_df)
        )
        temp_files.extend(temp_df.inputFiles())

    replay.run.for_each_batch(replay.topic.stream(spark), process_batch)
    assert temp_files and not any(files.exists(spark, path) for path in temp_files)
    assert existing_df.count() == 3


def test_uses_rocksdb_state_store_when_checkpoint_is_on_shared_filesystem(
    spark, replay, monkeypatch
):
    monkeypatch.setattr(files, "is_local", lambda spark, path: False)
    for score in (5, 2):
        publish_events(
            table(spark, EVENTS_SCHEMA, [("u", "p", score, 1)]), replay.topic
        )
        replay.drain(aggregates.track_daily_ratings)
    daily_ratings_df = aggregates.daily_ratings_table(spark, replay.output).read()
    assert collect_sorted_rows(daily_ratings_df.drop("event_day")) == [("p", 2, 3.5, 1)]
    assert list(Path(replay.run.checkpoint).rglob("*.changelog"))
