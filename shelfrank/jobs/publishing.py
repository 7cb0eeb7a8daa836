"""Producer jobs that publish each review as a JSON message."""

from pyspark.sql import DataFrame

from shelfrank.operators.events import (
    encode_events,
    limit_events,
    replicate_missing_events,
    to_events,
    find_unlogged_events,
)
from shelfrank.sources.topics import Topic
from shelfrank.workspace import materialize


def publish_events(events: DataFrame, topic: Topic) -> None:
    """Publish one message per event, blocking until all are written."""
    topic.publish(encode_events(events))


def publish_reviews(
    reviews: DataFrame, topic: Topic, limit: int | None = None
) -> DataFrame:
    """Publish all valid reviews, or the first ``limit`` of them, and return the published events.

    Reviews without ids or without a numeric score and time are skipped and do not count toward the limit.
    """
    events = to_events(reviews)
    if limit is not None:
        events = materialize(limit_events(events, limit))
    publish_events(events, topic)
    return events


def backfill(reviews: DataFrame, logged_events: DataFrame, topic: Topic) -> DataFrame:
    """Publish only the occurrences of each review that are missing from the log; return the missing events."""
    missing_events = materialize(
        find_unlogged_events(to_events(reviews), logged_events)
    )
    publish_events(replicate_missing_events(missing_events), topic)
    return missing_events
