"""Scheduled refresh job: publish the reviews, train and export, then drain the topic into the event log."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from shelfrank.jobs.publishing import publish_reviews
from shelfrank.jobs.training import TrainingPaths, train_recommender
from shelfrank.model.params import AlsParams
from shelfrank.operators.lists import LIST_LENGTH
from shelfrank.sources.event_log import read_event_log
from shelfrank.sources.models import read_metrics
from shelfrank.sources.review_csv import read_reviews_csv
from shelfrank.sources.store import read_recommendations
from shelfrank.sources.topics import FolderTopic, Topic
from shelfrank.streaming.ingest import ingest_events
from shelfrank.streaming.runner import StreamRun

REFRESH_PARAMS = AlsParams(max_iter=8)


@dataclass(frozen=True)
class RefreshOutputs:
    """Output locations of a refresh. Later runs in the same directory append to the topic and event log."""

    topic: Topic
    training: TrainingPaths
    log: str
    checkpoint: str

    @classmethod
    def under(cls, base_dir: str, topic: Topic | None = None) -> "RefreshOutputs":
        return cls(
            topic or FolderTopic(f"{base_dir}/topic"),
            TrainingPaths.under(base_dir),
            f"{base_dir}/event_log",
            f"{base_dir}/ingest_checkpoint",
        )


def run_refresh(
    spark: SparkSession,
    csv_path: str,
    out_dir: str,
    topic: Topic | None = None,
    params: AlsParams = REFRESH_PARAMS,
    top_n: int = LIST_LENGTH,
    publish_limit: int | None = None,
    train_limit: int = 0,
) -> RefreshOutputs:
    """Run the publish, train and ingest stages in order, parsing the CSV only once.

    A missing CSV fails the run before anything is written, and a failed stage aborts the remaining ones.
    """
    reviews = read_reviews_csv(spark, csv_path)
    outputs = RefreshOutputs.under(out_dir, topic)
    publish_reviews(reviews, outputs.topic, publish_limit)
    train_recommender(reviews, outputs.training, params, top_n, train_limit)
    run = StreamRun(outputs.checkpoint, once=True)
    ingest_events(outputs.topic.stream(run.session(spark)), outputs.log, run)
    return outputs


def summarize_refresh(spark: SparkSession, outputs: RefreshOutputs) -> DataFrame:
    """Return a one-row summary computed from the persisted topic, event log, store and metrics."""
    message_count = outputs.topic.read(spark).selectExpr("count(*)")
    log_stats = read_event_log(spark, outputs.log).selectExpr(
        "struct(count(*) AS logged, coalesce(sum(score), 0) AS logged_score_sum)"
    )
    store_stats = read_recommendations(spark, outputs.training.store).selectExpr(
        "struct(count(*) AS stored_users, coalesce(sum(size(recommendations)), 0) AS stored_entries)"
    )
    summary = read_metrics(spark, outputs.training.metrics).withColumns(
        {
            "published": message_count.scalar(),
            "log": log_stats.scalar(),
            "store": store_stats.scalar(),
        }
    )
    return summary.selectExpr(
        "published",
        "log.*",
        "rows AS ratings",
        "store.*",
        "validation_rmse",
        "test_rmse",
    )
