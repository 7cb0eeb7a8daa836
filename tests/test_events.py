"""Test event publishing, decoding and logging. Corrupted payloads are synthetic."""

import json
import os
import random
from datetime import date, datetime, timedelta

import pytest

from shelfrank.jobs.maintenance import merge_ratings
from shelfrank.jobs.publishing import backfill, publish_reviews
from shelfrank.operators import events
from shelfrank.sources import event_log
from shelfrank.sources.tables import SCHEMAS
from shelfrank.sources.topics import (
    FolderTopic,
    KafkaTopic,
    from_kafka_records,
    open_topic,
)
from tests.helpers import (
    assert_same_rows,
    get_physical_plan,
    make_reviews,
    collect_sorted_rows,
    table,
)

EVENTS_SCHEMA = "user_id string, product_id string, score int, event_time int"
NULL_EVENT = (None, None, None, None)

DECODING_CASES = {
    b'{"time":1,"score":5,"product_id":"p","user_id":"u","x":{"score":1}}': (
        "u",
        "p",
        5,
        1,
    ),
    b'{"user_id":"\\u00e9","score":4.5,"time":1}': ("\xe9", None, None, 1),
    b'{"user_id":7,"product_id":true,"score":"5","time":1}': ("7", "true", None, 1),
    b'{"user_id":"u","score":9,"time":2147483648}': ("u", None, 9, None),
    b'{"score":{"time":3},"time":[4],"product_id":""}': (None, "", None, None),
    b' {"User_Id":"u","score":5.0,"time":-2147483648}\n': (None, None, None, -(2**31)),
    b'{"user_id":"u","product_id":"p","score":5,"time":1': NULL_EVENT,
    b'{"user_id":"u","score":4.5,"product_id":"': NULL_EVENT,
    b'{"user_id":"\xff","score":5}': NULL_EVENT,
    b'{"user_id":"u","product_id":{"sku":oops}}': NULL_EVENT,
    b'[{"user_id":"u"}]': NULL_EVENT,
    **dict.fromkeys(
        [None, b"", b" ", b"{}", b"[]", b"null", b"7", b"oops"], NULL_EVENT
    ),
}

TRUNCATION_CASES = {
    "4.9": 4,
    "-0.5": 0,
    "-1.9": -1,
    " +6 ": 6,
    ".5": 0,
    "7.": 7,
    "1.99e1": 19,
    "1e-999999999": 0,
    "4.99999999999999999999999": 4,
    "9223372036854775807": 2**63 - 1,
    "9.007199254740993e15": 2**53 + 1,
}
UNPUBLISHABLE_VALUES = [
    None,
    "",
    "NaN",
    "Infinity",
    "abc",
    "4d",
    "9223372036854775808",
    "1e19",
    "1e999999999",
]


def test_decoding_nulls_only_invalid_fields(spark):
    decoded_df = events.decode_events(
        table(spark, "payload binary", [(payload,) for payload in DECODING_CASES])
    )
    assert {row[0]: row[1:] for row in decoded_df.collect()} == DECODING_CASES


def test_decoding_matches_json_module_on_random_mistyped_and_truncated_payloads(spark):
    rng, expected = random.Random(0), {}
    values = [
        None,
        "",
        "5",
        'a"\\\n\N{GRAPES}',
        0,
        -3,
        2**31 - 1,
        2**31,
        10**30,
        4.5,
        True,
        [],
        [1],
        {"score": 1},
    ]
    for _ in range(3000):
        field_names = rng.sample(
            ["user_id", "product_id", "score", "time", "Score", "extra"],
            rng.randrange(7),
        )
        message = {name: rng.choice(values) for name in field_names}
        payload = json.dumps(
            message, separators=(",", ":"), ensure_ascii=rng.random() < 0.5
        ).encode()
        ids = [message.get(name) for name in ("user_id", "product_id")]
        numbers = [message.get(name) for name in ("score", "time")]
        expected[payload] = (
            *(
                (
                    x
                    if x is None or isinstance(x, str)
                    else json.dumps(x, separators=(",", ":"))
                )
                for x in ids
            ),
            *(x if type(x) is int and x < 2**31 else None for x in numbers),
        )
        expected[payload[: rng.randrange(len(payload))]] = NULL_EVENT
    decoded_df = events.decode_events(
        table(spark, "payload binary", [(payload,) for payload in expected])
    )
    assert {row[0]: row[1:] for row in decoded_df.collect()} == expected


def test_to_events_truncates_toward_zero_and_drops_invalid_or_overflowing_values(spark):
    time_rows = [
        (str(text), "p", "5", text)
        for text in [*TRUNCATION_CASES, *UNPUBLISHABLE_VALUES]
    ]
    invalid_rows = [
        ("u", "p", "2147483648", "1"),
        ("", "p", "5", "1"),
        ("u", None, "5", "1"),
    ]
    events_df = events.to_events(make_reviews(spark, time_rows + invalid_rows))
    assert dict(events_df.select("user_id", "event_time").collect()) == TRUNCATION_CASES


def test_message_is_json_object_with_exactly_four_fields(spark, tmp_path):
    topic = FolderTopic(str(tmp_path))
    for _ in range(2):
        publish_reviews(
            make_reviews(spark, [(' 0"7\n\xe9', "p", "6.9", "1707868800000")]), topic
        )
    messages = topic.read(spark).collect()
    expected = {
        "user_id": ' 0"7\n\xe9',
        "product_id": "p",
        "score": 6,
        "time": 1707868800000,
    }
    assert [json.loads(message.payload) for message in messages] == [expected] * 2
    assert len({message.msg_offset for message in messages}) == 2


def test_publishing_limit(spark, tmp_path):
    reviews_df = make_reviews(
        spark, [("skipped", "p", "x", "1"), *((user, "p", "0", "1") for user in "cba")]
    )
    topic = FolderTopic(str(tmp_path / "topic"))
    with pytest.raises(ValueError):
        publish_reviews(reviews_df, topic, limit=-1)
    publish_reviews(reviews_df, topic, limit=0)
    assert topic.read(spark).count() == 0
    publish_reviews(reviews_df, topic, limit=2)
    assert collect_sorted_rows(
        events.decode_events(topic.read(spark)).select("user_id")
    ) == [("b",), ("c",)]


def test_backfill_publishes_missing_occurrences_and_is_noop_once_logged(
    spark, tmp_path
):
    reviews_df = make_reviews(
        spark,
        [("u", "p", "5", "1")] * 4 + [("v", "p", "9", "2"), ("w", "p", "5", "3e12")],
    )
    logged_df = table(
        spark, EVENTS_SCHEMA, [("u", "p", 5, 1), ("stray", "p", 5, 1), NULL_EVENT]
    )
    topic = FolderTopic(str(tmp_path))
    assert collect_sorted_rows(backfill(reviews_df, logged_df, topic)) == [
        ("u", "p", 5, 1, 4, 1, 3),
        ("v", "p", 9, 2, 1, 0, 1),
    ]
    published_df = events.decode_events(topic.read(spark)).select(*events.EVENT_FIELDS)
    assert collect_sorted_rows(published_df) == [("u", "p", 5, 1)] * 3 + [
        ("v", "p", 9, 2)
    ]
    assert backfill(reviews_df, logged_df.union(published_df), topic).count() == 0


def test_missing_events_are_replicated_in_chunks(spark):
    missing_df = table(
        spark,
        f"{EVENTS_SCHEMA}, missing bigint",
        [(str(n), "p", 5, 1, n) for n in (1, 3, 4, 10)],
    )
    counts_df = (
        events.replicate_missing_events(missing_df, run_length=3)
        .groupBy("user_id")
        .count()
    )
    assert dict(counts_df.collect()) == {"1": 1, "3": 3, "4": 4, "10": 10}


def test_open_topic_parses_paths_and_kafka_urls():
    assert open_topic("/data/topic") == FolderTopic("/data/topic")
    assert open_topic("kafka://broker:9092") == KafkaTopic("broker:9092", "reviews")
    topic = open_topic("kafka://a:1,b:2/stars", {"startingOffsets": "latest"})
    assert topic.connector_options(
        subscribe=topic.name, startingOffsets="earliest"
    ) == {
        "kafka.bootstrap.servers": "a:1,b:2",
        "subscribe": "stars",
        "startingOffsets": "latest",
    }


def test_kafka_records_convert_to_messages_with_unique_offsets_and_utc_timestamps(
    spark,
):
    records_df = spark.range(2).selectExpr(
        "int(id) AS `partition`",
        "5L AS `offset`",
        "timestamp_millis(1500) AS `timestamp`",
        "binary('x') AS value",
    )
    sent_at = datetime(1970, 1, 1, 0, 0, 1, 500_000)
    assert_same_rows(
        from_kafka_records(records_df), [(5, sent_at, b"x"), (2**48 + 5, sent_at, b"x")]
    )


def test_recent_events_from_log_directory(spark, tmp_path, at_any_size):
    def json_line(user: str) -> str:
        return json.dumps({"user_id": user}) + "\n"

    files = {
        "part-9.json": (json_line("e1") + json_line("e2"), 100),
        "part-2.json": (json_line("e3") + " \n" + "{cut\n" + json_line("e4"), 200),
        "part-3.json": (json_line("e5"), 200),
        "part-4.json": ("", 300),
        "other.json": (json_line("ignored"), 400),
    }
    for name, (text, mtime) in files.items():
        (tmp_path / name).write_text(text)
        os.utime(tmp_path / name, (mtime, mtime))
    recent_df = events.get_recent_events(
        event_log.read_log_files(spark, str(tmp_path)), limit=5
    )
    assert collect_sorted_rows(recent_df.select("rank", "user_id")) == list(
        enumerate(["e3", None, "e4", "e5", "e1"], 1)
    )


@pytest.mark.parametrize("blank_files", [0, 50, 300])
def test_recent_events_skips_any_number_of_blank_files(spark, as_if_large, blank_files):
    contents = ['{"score": 1}', '{"score": 2}', '{"score": 3}', *["\n"] * blank_files]
    start = datetime(2025, 2, 1)
    files = [
        (f"part-{i}.json", start + timedelta(seconds=i), text)
        for i, text in enumerate(contents)
    ]
    recent_df = events.get_recent_events(
        table(spark, SCHEMAS["event_log_files"], files), limit=2
    )
    assert collect_sorted_rows(recent_df.select("rank", "score")) == [(1, 3), (2, 2)]


@pytest.mark.parametrize("limit", [0, 101])
def test_recent_events_rejects_out_of_range_limit(spark, tmp_path, limit):
    with pytest.raises(ValueError, match="from 1 to 100"):
        events.get_recent_events(event_log.read_log_files(spark, str(tmp_path)), limit)


@pytest.mark.parametrize("name", ["", "missing"])
def test_empty_or_missing_log_has_no_events(spark, tmp_path, name):
    path = str(tmp_path / name)
    assert event_log.read_event_log(spark, path).collect() == []
    assert event_log.read_events_by_day(spark, path).collect() == []
    assert (
        events.get_recent_events(event_log.read_log_files(spark, path)).collect() == []
    )


def test_compacted_log_is_overwritten_on_rerun_and_supports_partition_pruning(
    spark, tmp_path
):
    logged_df = table(
        spark,
        EVENTS_SCHEMA,
        [("u", "p", 5, -1), ("u", "p", 5, 86_399), ("u", "p", 5, 86_400), NULL_EVENT],
    )
    for _ in range(2):
        event_log.write_events_by_day(logged_df, str(tmp_path))
    assert_same_rows(
        event_log.read_events_by_day(spark, str(tmp_path)).drop("event_day"), logged_df
    )
    day = date(1970, 1, 1)
    single_day_df = event_log.read_events_by_day(spark, str(tmp_path), day, day)
    assert collect_sorted_rows(single_day_df) == [("u", "p", 5, 86_399, day)]
    assert "PartitionFilters: [isnotnull(" in get_physical_plan(single_day_df)


def test_merge_ratings_follows_precedence_and_is_idempotent(spark, tmp_path):
    reviews_df = table(
        spark,
        EVENTS_SCHEMA,
        [("u", "newer", 1, 9), ("u", "tied", 5, 5), ("u", "older", 5, 1)],
    )
    logged_df = table(
        spark,
        EVENTS_SCHEMA,
        [("u", p, s, 5) for p in ("newer", "tied", "older", "new") for s in (2, 3)],
    )
    expected = [("u", "newer", 1.0, 9, "review")] + [
        ("u", p, 3.0, 5, "event") for p in ("tied", "older", "new")
    ]
    merge_ratings(reviews_df, "review", str(tmp_path))
    for updates_df, source in (
        (logged_df, "event"),
        (logged_df, "event"),
        (reviews_df, "review"),
    ):
        assert_same_rows(merge_ratings(updates_df, source, str(tmp_path)), expected)
