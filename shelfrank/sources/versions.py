"""Versioned outputs with atomic replacement.

Spark's overwrite mode deletes before it writes, so a job that fails in between leaves no data to
serve. Here every write goes to a new numbered folder, which is committed by its ``_SUCCESS``
marker. Readers see either the old version or the new one, never a mixture. Each output supports one
writer at a time. Superseded folders are retained for rollback until their owner expires them.
A small pointer file tracks the live folders, so reads and writes avoid a full directory listing.
"""

import json
import re
from collections.abc import Sequence
from dataclasses import dataclass

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfrank.sizing import input_bytes
from shelfrank.sources import files
from shelfrank.sources.tables import create_empty_table

MARKER = "_SUCCESS"
WRITE_MARKER = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}
FULL, CHANGE = "full", "change"

# Pending changes slow down reads. Compact once they reach both this count and this fraction of
# the table's size, which bounds write amplification to a fixed multiple of the changes.
CHANGES_BEFORE_COMPACTION = 32
SHARE_BEFORE_COMPACTION = 0.2

_POINTER = "_RECENT"

# Rows per Parquet page in a clustered table. A point lookup reads at least one page.
_PAGE_ROWS = 1024

# Above this many values, reads use a min/max range filter instead of an IN list.
_MOST_LISTED_VALUES = 4096

_FOLDER_NAME = re.compile(r"/version=(\d+)-(full|change)-?([^/]*)$")


@dataclass(frozen=True)
class Version:
    """A version folder holding either a snapshot (``full``) or a delta to apply on top (``change``)."""

    folder: str
    number: int
    kind: str
    tag: str

    @classmethod
    def at(cls, folder: str) -> "Version":
        number, kind, tag = _FOLDER_NAME.search(folder).groups()
        return cls(folder, int(number), kind, tag)


def version_folders(spark: SparkSession, path: str) -> list[str]:
    """List all version folders, committed or not, oldest first."""
    return files.glob_paths(spark, f"{path}/version=*")


def finished_versions(spark: SparkSession, path: str) -> list[Version]:
    """List the committed versions, oldest first."""
    markers = files.glob_paths(spark, f"{path}/version=*/{MARKER}")
    return [Version.at(marker.removesuffix(f"/{MARKER}")) for marker in markers]


def live_versions(spark: SparkSession, path: str) -> list[Version]:
    """Return the latest full version and the changes after it."""
    versions, _ = _recent_versions(spark, path)
    return _since_last_full(versions)


def _recent_versions(spark: SparkSession, path: str) -> tuple[list[Version], int]:
    """Return committed versions, including all live ones, and the highest reserved version number.

    The pointer is written before the folder it reserves. If it is missing or only partially
    written, fall back to listing the folders.
    """
    try:
        names = json.loads(files.read_text(spark, f"{path}/{_POINTER}"))
    except (Py4JJavaError, ValueError):
        folders = version_folders(spark, path)
        return finished_versions(spark, path), (
            Version.at(folders[-1]).number if folders else 0
        )
    (root,) = files.glob_paths(spark, path)
    *committed, reserved = (Version.at(f"{root}/{name}") for name in names)
    return (
        committed + [reserved] * files.exists(spark, f"{reserved.folder}/{MARKER}"),
        reserved.number,
    )


def _since_last_full(versions: list[Version]) -> list[Version]:
    start = max(
        (i for i, version in enumerate(versions) if version.kind == FULL), default=0
    )
    return versions[start:]


def superseded_folders(spark: SparkSession, path: str) -> list[str]:
    """List the folders that can be expired because new readers no longer need them."""
    live = live_versions(spark, path)
    return [
        folder
        for folder in version_folders(spark, path)
        if live and folder < live[0].folder
    ]


def reserve_version_folder(
    spark: SparkSession, path: str, kind: str = FULL, tag: str = ""
) -> str:
    """Reserve a new version and return its folder. Numbers of uncommitted versions are not reused."""
    committed, last_number = _recent_versions(spark, path)
    name = f"version={last_number + 1:010d}-{kind}" + (f"-{tag}" if tag else "")
    live_names = [
        version.folder.rpartition("/")[2] for version in _since_last_full(committed)
    ]
    files.write_text(spark, f"{path}/{_POINTER}", json.dumps([*live_names, name]))
    return f"{path}/{name}"


@dataclass(frozen=True)
class VersionedTable:
    """A Parquet table with atomic replacement and upserts that write only the changed rows.

    An upsert replaces all rows with a matching ``key``, or appends if the table has no key.
    A ``tag`` identifies a write so that retries can be detected. Files are sorted by the
    integer column ``clustered_by``, which must be part of any key, so :meth:`read_near` can skip pages.
    """

    spark: SparkSession
    path: str
    schema: str
    key: Sequence[str] = ()
    clustered_by: str | None = None

    def replace(self, rows: DataFrame, tag: str = "") -> DataFrame:
        """Overwrite the table with ``rows`` and return the written rows."""
        return self._write(rows, FULL, tag)

    def upsert(self, rows: DataFrame, tag: str = "") -> DataFrame:
        """Upsert ``rows``, skipping the write if ``tag`` is set and matches the latest version.

        Returns the written rows in either case.
        """
        live = live_versions(self.spark, self.path)
        if tag and live and live[-1].tag == tag:
            return self._scan([live[-1]]).drop("version")
        if self._worth_compacting(live):
            self.compact()
        return self._write(rows, CHANGE, tag)

    def compact(self) -> None:
        """Merge the pending changes into a new full version."""
        live = live_versions(self.spark, self.path)
        if len(live) > 1:
            df, column = self.read(), self.clustered_by
            repartitioned = (
                df.repartitionByRange(column, F.xxhash64(*df.columns))
                if column
                else df.hint("rebalance")
            )
            self.replace(repartitioned, live[-1].tag)

    def read(self) -> DataFrame:
        """Read the current snapshot, which is empty if the table is missing. Later writes do not affect it."""
        live = live_versions(self.spark, self.path)
        if not live:
            return create_empty_table(self.spark, self.schema)
        if len(live) == 1 or not self.key:
            return self._scan(live).drop("version")
        base = self._scan(live[:1])
        changes = self._scan(live[1:])
        unchanged = base.join(changes.select(*self.key), list(self.key), "left_anti")
        version_rank = F.rank().over(
            Window.partitionBy(*self.key).orderBy(F.desc("version"))
        )
        latest_changes = (
            changes.withColumn("age", version_rank).where("age = 1").drop("age")
        )
        return latest_changes.unionByName(unchanged).drop("version")

    def read_near(self, rows: DataFrame) -> DataFrame:
        """Read the current rows whose ``clustered_by`` value appears in ``rows``. May return a superset."""
        column = self.clustered_by
        values = [
            row[0]
            for row in rows.select(column).distinct().take(_MOST_LISTED_VALUES + 1)
        ]
        if len(values) > _MOST_LISTED_VALUES:
            return self.read().where(
                F.col(column).between(*rows.agg(F.min(column), F.max(column)).first())
            )
        return self.read().where(
            f"{column} IN ({', '.join(map(str, values))})" if values else "false"
        )

    def _worth_compacting(self, live: list[Version]) -> bool:
        if len(live) <= CHANGES_BEFORE_COMPACTION:
            return False
        return input_bytes(
            self._scan(live[1:])
        ) >= SHARE_BEFORE_COMPACTION * input_bytes(self._scan(live[:1]))

    def _write(self, rows: DataFrame, kind: str, tag: str) -> DataFrame:
        folder = reserve_version_folder(self.spark, self.path, kind, tag)
        rows = rows.to(create_empty_table(self.spark, self.schema).schema)
        options = dict(WRITE_MARKER)
        if self.clustered_by:
            rows = rows.sortWithinPartitions(self.clustered_by)
            options["parquet.page.row.count.limit"] = str(_PAGE_ROWS)
        rows.write.options(**options).parquet(folder)
        return self.spark.read.schema(self.schema).parquet(folder)

    def _scan(self, versions: list[Version]) -> DataFrame:
        reader = self.spark.read.schema(f"{self.schema}, version string")
        return reader.option("basePath", self.path).parquet(
            *(v.folder for v in versions)
        )


def replace_table(rows: DataFrame, path: str) -> DataFrame:
    """Overwrite the table at ``path`` with ``rows``, using their schema, and return the written rows."""
    schema = ", ".join(f"`{name}` {data_type}" for name, data_type in rows.dtypes)
    return VersionedTable(rows.sparkSession, path, schema).replace(rows)


def read_replaced_table(spark: SparkSession, path: str) -> DataFrame:
    """Read the latest version that :func:`replace_table` wrote to ``path``."""
    live = live_versions(spark, path)
    if not live:
        raise FileNotFoundError(f"no table at {path}")
    return spark.read.parquet(live[0].folder)
