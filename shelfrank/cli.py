"""The command line: ``python -m shelfrank <command>``, or the same through ``spark-submit``."""

import argparse
import inspect
import json
import sys
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from shelfrank.jobs import experiments, maintenance, publishing, refresh, training
from shelfrank.model.evaluate import rmse
from shelfrank.model.params import AlsParams
from shelfrank.operators import events, lists, lookups, splits
from shelfrank.operators.reviews import clean_reviews, with_event_time
from shelfrank.plans.catalog import all_queries
from shelfrank.sources import event_log, models, store
from shelfrank.sources.review_csv import read_reviews_csv
from shelfrank.sources.tables import SCHEMAS
from shelfrank.sources.topics import Topic, open_topic, stream_parquet
from shelfrank.streaming import aggregates, conversions, ingest, live_model, sessions
from shelfrank.streaming.runner import StreamRun
from shelfrank.workspace import materialize

NOT_FOUND, BAD_INPUT = 1, 2

_FLAG_HELP = {
    "--csv": "the review export, a CSV file or a folder of them",
    "--log": "the folder of the event log",
    "--metrics": "the JSON file for the run's figures",
    "--model": "the folder of the saved model",
    "--out": "where the output goes",
    "--ratings": "the folder of the table of current ratings",
    "--requests": "the folder of the lookup requests",
    "--store": "the folder of the recommendation store",
    "--tables": "the folder of the Parquet tables",
    "--user": "the exact user id",
}

# Streaming jobs that need nothing but the topic and an output path, and those that need a model too.
_STREAM_JOBS = {
    "deduplicate": ingest.ingest_unique_events,
    "validate": ingest.route_events,
    "daily-ratings": aggregates.track_daily_ratings,
    "latest-ratings": aggregates.track_latest_ratings,
    "trending": aggregates.track_trending,
    "sessions": sessions.track_sessions,
}
_MODEL_STREAM_JOBS = {
    "model-error": live_model.track_model_error,
    "live-recommendations": live_model.serve_live_recommendations,
    "online-learning": live_model.learn_online,
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    args = _build_parser().parse_args(argv)
    builder = SparkSession.builder.appName(f"shelfrank {args.command}")
    spark = builder.config("spark.ui.enabled", args.spark_ui).getOrCreate()
    try:
        return args.run(spark, args) or 0
    except (FileNotFoundError, ValueError) as error:
        print(f"error: {error}", file=sys.stderr)
        return BAD_INPUT


def _train(spark: SparkSession, args: argparse.Namespace) -> None:
    """Fit a model to a review CSV; write the model, each user's best products and the metrics."""
    paths = training.TrainingPaths(args.model, args.metrics, args.store)
    reviews = read_reviews_csv(spark, args.csv)
    run = training.train_recommender(
        reviews, paths, _params(args), args.top_n, args.limit, args.split
    )
    _write_json_if_requested(spark, args, args.store)
    _print_json(run.metrics)


def _publish(spark: SparkSession, args: argparse.Namespace) -> None:
    """Send one JSON message per usable review of a CSV to the topic."""
    publishing.publish_reviews(
        read_reviews_csv(spark, args.csv), _open_topic_from_args(args), args.limit
    )


def _ingest(spark: SparkSession, args: argparse.Namespace) -> None:
    """Append every message of the topic to a JSON-lines event log."""
    messages, run = _open_message_stream(spark, args)
    ingest.ingest_events(messages, args.log, run).awaitTermination()


def _refresh(spark: SparkSession, args: argparse.Namespace) -> None:
    """Publish, train and ingest in one run, with all outputs under one folder."""
    topic = _open_topic_from_args(args) if args.topic else None
    outputs = refresh.run_refresh(
        spark,
        args.csv,
        args.out,
        topic,
        _params(args),
        args.top_n,
        args.publish_limit,
        args.limit,
    )
    _write_json_if_requested(spark, args, outputs.training.store)
    _print_json(*_collect_records(refresh.summarize_refresh(spark, outputs)))


def _tune(spark: SparkSession, args: argparse.Namespace) -> None:
    """Try several ranks and regularisations, and save the model that validates best."""
    _print_json(
        {
            "trials": _collect_records(
                experiments.tune_model(
                    _load_ratings(spark, args), args.model, args.ranks, args.reg_params
                )
            )
        }
    )


def _promote(spark: SparkSession, args: argparse.Namespace) -> None:
    """Train a new model, and let it replace the saved one only if it validates better."""
    _print_json(
        *_collect_records(
            experiments.promote_if_better(
                _load_ratings(spark, args), args.model, _params(args)
            )
        )
    )


def _retrain(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge the reviews and the event log into the table of current ratings, and fit a model to it."""
    maintenance.merge_ratings(
        with_event_time(_load_ratings(spark, args)), "review", args.ratings
    )
    logged = events.filter_valid_events(event_log.read_event_log(spark, args.log))
    held_out = training.retrain(
        maintenance.merge_ratings(logged, "event", args.ratings),
        args.model,
        _params(args),
    )
    _print_json({"errors": _collect_records(rmse(held_out, "split"))})


def _recommend(spark: SparkSession, args: argparse.Namespace) -> None:
    """Rebuild the store from a saved model, or with --log only the lists of the users in that log."""
    model = models.load_model(spark, args.model)
    if args.log:
        logged = events.filter_valid_events(event_log.read_event_log(spark, args.log))
        maintenance.refresh_active_users(logged, model, args.store, args.top_n)
    else:
        training.rebuild_store(model, args.store, args.top_n)


def _quarantine(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write the reviews that training drops to a table, and print how many there are per reason."""
    rejected = maintenance.quarantine_reviews(
        read_reviews_csv(spark, args.csv, all_columns=True), args.out
    )
    _print_json(dict(rejected.groupBy("reason").count().collect()))


def _backfill(spark: SparkSession, args: argparse.Namespace) -> None:
    """Publish only those reviews of a CSV that the event log still lacks."""
    reviews = read_reviews_csv(spark, args.csv)
    logged = event_log.read_event_log(spark, args.log)
    unlogged = publishing.backfill(reviews, logged, _open_topic_from_args(args))
    _print_json(
        *_collect_records(unlogged.selectExpr("coalesce(sum(missing), 0) AS published"))
    )


def _lookup(spark: SparkSession, args: argparse.Namespace) -> int:
    """Print one user's stored recommendations; the exit status is 1 if there are none."""
    read = (
        store.read_recommendation_object
        if args.store.endswith(".json")
        else store.read_recommendations
    )
    (answer,) = _collect_records(
        lookups.recommendations_for_user(read(spark, args.store), args.user)
    )
    _print_json(answer)
    return 0 if answer["found"] else NOT_FOUND


def _recent_events(spark: SparkSession, args: argparse.Namespace) -> None:
    """Print the most recently logged events."""
    recent = events.get_recent_events(
        event_log.read_log_files(spark, args.log), args.limit
    )
    _print_json(
        {"events": _collect_records(events.to_wire_fields(recent.orderBy("rank")))}
    )


def _export(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write the first users' lists as one JSON object, for a service that loads a single file."""
    store.write_recommendation_object(
        store.read_recommendations(spark, args.store), args.out, args.max_users
    )


def _compact_log(spark: SparkSession, args: argparse.Namespace) -> None:
    """Rewrite the event log as a Parquet table that is partitioned by day."""
    event_log.write_events_by_day(event_log.read_event_log(spark, args.log), args.out)


def _stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Keep a table up to date from the topic."""
    messages, run = _open_message_stream(spark, args)
    if args.job in _STREAM_JOBS:
        query = _STREAM_JOBS[args.job](messages, args.out, run)
    elif args.model:
        query = _MODEL_STREAM_JOBS[args.job](
            messages, models.load_model(spark, args.model), args.out, run
        )
    else:
        raise ValueError(f"the {args.job} job needs --model")
    query.awaitTermination()


def _conversions(spark: SparkSession, args: argparse.Namespace) -> None:
    """Match a growing Parquet table of lookup requests with the reviews that follow them."""
    messages, run = _open_message_stream(spark, args)
    requests = stream_parquet(
        messages.sparkSession, args.requests, SCHEMAS["lookup_requests"]
    )
    served = store.read_recommendations(spark, args.store)
    conversions.track_conversions(
        messages, requests, served, args.out, run
    ).awaitTermination()


def _query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a ready-made query on a folder of tables; show its first rows or write it as Parquet."""
    result = all_queries()[args.name](spark, args.tables)
    if args.out:
        result.write.parquet(args.out)
    else:
        result.show()


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "shelfrank", description="Review analytics and recommendations on Spark."
    )
    parser.add_argument(
        "--spark-ui",
        action="store_true",
        help="serve Spark's web page while the command runs",
    )
    commands = parser.add_subparsers(dest="command", required=True)

    def command(run: Callable, *required: str) -> argparse.ArgumentParser:
        name = run.__name__.strip("_").replace("_", "-")
        options = commands.add_parser(name, help=run.__doc__, description=run.__doc__)
        options.set_defaults(run=run)
        for flag in required:
            options.add_argument(flag, required=True, help=_FLAG_HELP[flag])
        return options

    options = command(_train, "--csv", "--model", "--store", "--metrics")
    _add_training_options(options, AlsParams())
    options.add_argument("--split", choices=splits.SPLIT_METHODS, default="hash")

    options = command(_publish, "--csv")
    _add_topic_options(options)
    options.add_argument("--limit", type=int, help="publish only this many reviews")

    _add_stream_options(command(_ingest, "--log"))

    options = command(_refresh, "--csv", "--out")
    _add_topic_options(options, required=False)
    _add_training_options(options, refresh.REFRESH_PARAMS)
    options.add_argument(
        "--publish-limit", type=int, help="publish only this many reviews"
    )

    options = command(_tune, "--csv", "--model")
    options.add_argument(
        "--ranks", type=int, nargs="+", default=experiments.TUNED_RANKS
    )
    options.add_argument(
        "--reg-params", type=float, nargs="+", default=experiments.TUNED_REG_PARAMS
    )

    _add_fit_options(command(_promote, "--csv", "--model"), AlsParams())
    _add_fit_options(
        command(_retrain, "--csv", "--log", "--ratings", "--model"), AlsParams()
    )

    options = command(_recommend, "--model", "--store")
    options.add_argument("--log", help=_FLAG_HELP["--log"])
    options.add_argument(
        "--top-n", type=int, default=lists.LIST_LENGTH, help="products per user"
    )

    command(_quarantine, "--csv", "--out")
    _add_topic_options(command(_backfill, "--csv", "--log"))
    command(_lookup, "--store", "--user")
    command(_recent_events, "--log").add_argument(
        "--limit", type=int, default=events.RECENT_EVENTS
    )
    command(_export, "--store", "--out").add_argument(
        "--max-users", type=int, default=lists.DEFAULT_EXPORTED_USERS
    )
    command(_compact_log, "--log", "--out")

    options = command(_stream, "--out")
    options.add_argument("job", choices=[*_STREAM_JOBS, *_MODEL_STREAM_JOBS])
    options.add_argument("--model", help="the saved model, for the jobs that use one")
    _add_stream_options(options)

    _add_stream_options(command(_conversions, "--requests", "--store", "--out"))

    options = command(_query, "--tables")
    options.add_argument("name", choices=all_queries(), metavar="NAME")
    options.add_argument("--out", help="a new folder for the whole result")
    options.formatter_class = argparse.RawDescriptionHelpFormatter
    options.epilog = "\n".join(
        f"{name}: {inspect.getdoc(query)}" for name, query in all_queries().items()
    )
    return parser


def _add_training_options(
    options: argparse.ArgumentParser, defaults: AlsParams
) -> None:
    options.add_argument(
        "--limit",
        type=int,
        default=0,
        help="train on only this many ratings; 0 means all",
    )
    options.add_argument(
        "--top-n", type=int, default=lists.LIST_LENGTH, help="products per user"
    )
    options.add_argument(
        "--json",
        help="also write the first users' lists to this file, as one JSON object",
    )
    options.add_argument(
        "--max-users",
        type=int,
        default=lists.DEFAULT_EXPORTED_USERS,
        help="users in that file",
    )
    _add_fit_options(options, defaults)


def _add_fit_options(options: argparse.ArgumentParser, defaults: AlsParams) -> None:
    options.add_argument(
        "--rank", type=int, default=defaults.rank, help="the length of the vectors"
    )
    options.add_argument(
        "--max-iter", type=int, default=defaults.max_iter, help="iterations of the fit"
    )
    options.add_argument(
        "--reg-param",
        type=float,
        default=defaults.reg_param,
        help="the penalty on long vectors",
    )
    options.add_argument(
        "--seed", type=int, default=defaults.seed, help="decides the starting vectors"
    )


def _add_topic_options(options: argparse.ArgumentParser, required: bool = True) -> None:
    options.add_argument(
        "--topic", required=required, help="kafka://host:port/name, or a folder"
    )
    options.add_argument(
        "--topic-option", action="append", default=[], metavar="KEY=VALUE"
    )


def _add_stream_options(options: argparse.ArgumentParser) -> None:
    _add_topic_options(options)
    options.add_argument("--checkpoint", required=True)
    pace = options.add_mutually_exclusive_group()
    pace.add_argument(
        "--once", action="store_true", help="drain the backlog, then stop"
    )
    pace.add_argument(
        "--interval", help="the time between batches, such as '5 minutes'"
    )


def _load_ratings(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return materialize(
        clean_reviews(read_reviews_csv(spark, args.csv)).drop("review_id")
    )


def _params(args: argparse.Namespace) -> AlsParams:
    return AlsParams(args.rank, args.max_iter, args.reg_param, args.seed)


def _open_topic_from_args(args: argparse.Namespace) -> Topic:
    return open_topic(
        args.topic, dict(option.split("=", 1) for option in args.topic_option)
    )


def _open_message_stream(
    spark: SparkSession, args: argparse.Namespace
) -> tuple[DataFrame, StreamRun]:
    run = StreamRun(args.checkpoint, args.once, interval=args.interval)
    return _open_topic_from_args(args).stream(run.session(spark)), run


def _write_json_if_requested(
    spark: SparkSession, args: argparse.Namespace, store_path: str
) -> None:
    if args.json:
        store.write_recommendation_object(
            store.read_recommendations(spark, store_path), args.json, args.max_users
        )


def _collect_records(rows: DataFrame) -> list[dict]:
    return [row.asDict() for row in rows.collect()]


def _print_json(answer: dict) -> None:
    print(json.dumps(answer, indent=2, ensure_ascii=False))
