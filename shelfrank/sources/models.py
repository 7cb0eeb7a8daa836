"""Persistence for models (factors, id labels and rank under one path) and their run metrics."""

import json
import logging
from collections.abc import Mapping
from dataclasses import dataclass
from datetime import datetime, timezone
from functools import partial
from typing import Any

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from shelfrank.model.factors import FactorModel
from shelfrank.sources import files, versions
from shelfrank.sources.tables import SCHEMAS, create_empty_table, read_table, table_path
from shelfrank.workspace import run_concurrently

log = logging.getLogger(__name__)

MODEL_TABLES = ("user_labels", "user_factors", "product_labels", "product_factors")

METRICS_SCHEMA = (
    "rows bigint, distinct_users bigint, distinct_products bigint, rank int, max_iter int,"
    " reg_param double, top_n int, model_path string, model_saved boolean,"
    " model_save_error string, validation_rmse double, test_rmse double,"
    " validation_scored bigint, test_scored bigint"
)

_WRITE_ERRORS = (OSError, Py4JJavaError, PySparkException)


@dataclass(frozen=True)
class SaveResult:
    """The target path of a model save and, if it failed, the first line of the error."""

    path: str
    error: str | None = None

    @property
    def saved(self) -> bool:
        return self.error is None

    def require_saved(self) -> str:
        """Return the model path, or raise ``OSError`` if the save failed."""
        if self.error is not None:
            raise OSError(f"the model was not saved to {self.path}: {self.error}")
        return self.path


def save_model(model: FactorModel, path: str) -> SaveResult:
    """Overwrite the model at ``path``; readers see the old version until the new one is committed.

    If the old model cannot be replaced because of missing permissions or a conflicting file,
    the new one is saved to ``<path>_<UTC time>``. A failure is returned rather than raised,
    so that a long training run can still write its other outputs.
    """
    spark = model.user_factors.sparkSession
    path = path.rstrip("/")
    try:
        try:
            folder = _reserve_version(spark, path)
        except _WRITE_ERRORS:
            if not files.exists(spark, path):
                raise
            path = f"{path}_{datetime.now(timezone.utc):%Y%m%d%H%M%S}"
            log.warning("the old model cannot be replaced; saving to %s", path)
            folder = _reserve_version(spark, path)
        _write_tables(model, folder)
        promote_model(spark, folder)
    except _WRITE_ERRORS as error:
        reason = _first_line(error)
        log.error("the model was not saved to %s: %s", path, reason)
        return SaveResult(path, reason)
    return SaveResult(path)


def stage_model(model: FactorModel, path: str) -> str:
    """Write a new model version without promoting it, and return its folder."""
    folder = _reserve_version(model.user_factors.sparkSession, path)
    _write_tables(model, folder)
    return folder


def promote_model(spark: SparkSession, folder: str) -> None:
    """Promote the most recently staged model by writing the success marker to its folder."""
    files.write_text(spark, f"{folder}/{versions.MARKER}", "")


def load_model(spark: SparkSession, path: str) -> FactorModel:
    """Load the current model at ``path`` using only its saved files."""
    live = versions.live_versions(spark, path)
    if not live:
        raise FileNotFoundError(f"no saved model at {path}")
    folder = live[0].folder
    rank = json.loads(files.read_text(spark, f"{folder}/model.json"))["rank"]
    return read_model_tables(spark, folder, rank)


def read_model_tables(spark: SparkSession, folder: str, rank: int) -> FactorModel:
    """Build a model from the four label and factor tables in ``folder``."""
    return FactorModel(
        rank, **{name: read_table(spark, folder, name) for name in MODEL_TABLES}
    )


def write_metrics(spark: SparkSession, metrics: Mapping[str, Any], path: str) -> None:
    """Overwrite ``path`` with a run's metrics as a JSON object; ``None`` values are written as null."""
    files.write_text(spark, path, json.dumps(metrics, indent=2))


def read_metrics(
    spark: SparkSession, path: str, schema: str = METRICS_SCHEMA
) -> DataFrame:
    """Read a metrics file as a single-row DataFrame."""
    return spark.read.json(path, schema=schema, multiLine=True, mode="FAILFAST")


def _reserve_version(spark: SparkSession, path: str) -> str:
    folder = versions.reserve_version_folder(spark, path)
    files.make_folder(spark, folder)
    return folder


def _write_tables(model: FactorModel, folder: str) -> None:
    spark = model.user_factors.sparkSession

    def write_table(name: str) -> None:
        df = getattr(model, name).to(create_empty_table(spark, SCHEMAS[name]).schema)
        df.write.parquet(table_path(folder, name))

    run_concurrently(spark, *(partial(write_table, name) for name in MODEL_TABLES))
    files.write_text(spark, f"{folder}/model.json", json.dumps({"rank": model.rank}))


def _first_line(error: Exception) -> str:
    message = (
        error.java_exception.toString()
        if isinstance(error, Py4JJavaError)
        else str(error)
    )
    return message.strip().partition("\n")[0] or type(error).__name__
