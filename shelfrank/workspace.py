"""Materialize intermediate tables to shared storage so that they survive executor loss."""

import re
import tempfile
import threading
import uuid
from collections.abc import Callable, Hashable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from typing import Any

from pyspark import StorageLevel, inheritable_thread_target
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from shelfrank.sources import files

SHARED_FOLDER_KEY = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_PLAIN_PARQUET = {"parquet.enable.dictionary": "false", "compression": "none"}

_run_folders: dict[tuple[str, str], str] = {}
_lock = threading.RLock()
_scope_folder: ContextVar[str | None] = ContextVar("scope_folder", default=None)


def shared_folder(spark: SparkSession) -> str:
    """The folder named in ``spark.checkpoint.dir``; only a local session may leave it unset."""
    sc = spark.sparkContext
    configured_dir = spark.conf.get(SHARED_FOLDER_KEY, None)
    with _lock:
        if sc.getCheckpointDir() is None:
            if not configured_dir and not re.fullmatch(r"local(\[.*\])?", sc.master):
                raise ValueError(
                    f"set {SHARED_FOLDER_KEY} to a folder that all executors share"
                )
            sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="shelfrank-"))
    return configured_dir or sc.getCheckpointDir()


def work_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under this application's temporary directory, which is deleted when Spark exits."""
    return (
        f"{_scope_folder.get() or _run_folder(spark)}/{prefix}-{uuid.uuid4().hex[:12]}"
    )


@contextmanager
def short_lived_work(spark: SparkSession) -> Iterator[None]:
    """Delete work folders allocated in the ``with`` block on exit, so long-running jobs do not accumulate them."""
    with files.temporary_folder(spark, _run_folder(spark)) as folder:
        token = _scope_folder.set(folder)
        try:
            yield
        finally:
            _scope_folder.reset(token)


def _run_folder(spark: SparkSession) -> str:
    root = shared_folder(spark)
    key = (spark.sparkContext.applicationId, root)
    with _lock:
        if key not in _run_folders:
            _run_folders[key] = files.make_temp_folder(spark, root)
    return _run_folders[key]


def materialize(
    rows: DataFrame, plain: bool = False, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write ``rows`` to a temporary Parquet table and return a DataFrame that reads it.

    This truncates the lineage like a checkpoint, and also provides size statistics for downstream joins
    and column pruning for scans. ``plain`` disables dictionary encoding and compression, which do not
    help on hashes. Filters on the ``partition_by`` columns benefit from partition pruning.
    """
    return _write_and_read_back(
        rows, work_folder(rows.sparkSession, "table"), plain, partition_by
    )


def materialize_with_metrics(
    rows: DataFrame, /, partition_by: Sequence[str] = (), **metrics: str
) -> tuple[DataFrame, dict[str, Any]]:
    """Like :func:`materialize`, but also return the SQL aggregates in ``metrics``, observed during the write."""
    observation = Observation()
    metric_exprs = [
        F.expr(f"{aggregate} AS `{name}`") for name, aggregate in metrics.items()
    ]
    return (
        materialize(
            rows.observe(observation, *metric_exprs), partition_by=partition_by
        ),
        observation.get,
    )


def materialize_with_cleanup(
    spark: SparkSession, build: Callable[[], DataFrame], plain: bool = False
) -> DataFrame:
    """Like :func:`materialize` for a multi-step job, keeping only the final result on disk.

    Intermediate tables written by ``build`` are deleted when the job finishes. Shuffle files are deleted
    after each step instead of waiting for garbage collection.
    """
    path = work_folder(spark, "table")
    with short_lived_work(spark), session_settings(
        spark, {_SHUFFLE_CLEANUP_KEY: "true"}
    ):
        return _write_and_read_back(build(), path, plain)


def _write_and_read_back(
    rows: DataFrame, path: str, plain: bool, partition_by: Sequence[str] = ()
) -> DataFrame:
    writer = rows.write.options(**_PLAIN_PARQUET) if plain else rows.write
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", False).parquet(
        path
    )
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(
    rows: DataFrame, level: StorageLevel = StorageLevel.MEMORY_AND_DISK_DESER
) -> Iterator[DataFrame]:
    """Persist ``rows`` for the duration of a ``with`` block. Lost partitions are recomputed."""
    try:
        yield rows.persist(level)
    finally:
        rows.unpersist()


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], Any], at_once: int = 4
) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in input order."""
    with ThreadPoolExecutor(at_once) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
        return [future.result() for future in futures]


class SharedResultCache:
    """Thread-safe cache of results shared across jobs. The first caller computes a value while others block."""

    def __init__(self) -> None:
        self._locks: dict[Hashable, threading.Lock] = {}
        self._results: dict[Hashable, Any] = {}

    def once(self, key: Hashable, compute: Callable[[], Any]) -> Any:
        with self._locks.setdefault(key, threading.Lock()):
            if key not in self._results:
                self._results[key] = compute()
        return self._results[key]


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Apply Spark settings for the duration of a ``with`` block."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
