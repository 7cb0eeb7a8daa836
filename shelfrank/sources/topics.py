"""Review topics backed by Kafka, or by a folder when no broker is available.

Both deliver messages as ``msg_offset bigint, sent_at timestamp_ntz, payload binary``.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from shelfrank.sources import files
from shelfrank.sources.tables import SCHEMAS, create_empty_table

MESSAGE_SCHEMA = SCHEMAS["topic_messages"]
DEFAULT_TOPIC = "reviews"
KAFKA_SCHEME = "kafka://"


def _as_utc(timestamp_expr: str) -> str:
    return f"TIMESTAMP_NTZ '1970-01-01' + unix_micros({timestamp_expr}) * INTERVAL '0.000001' SECOND"


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Requires Spark's Kafka connector; ``options`` are passed through to it."""

    servers: str
    name: str = DEFAULT_TOPIC
    options: Mapping[str, str] = field(default_factory=dict)

    def publish(self, messages: DataFrame) -> None:
        """Send each ``payload`` as an unkeyed message, blocking until the broker has received them all."""
        writer = messages.selectExpr("payload AS value").write.format("kafka")
        writer.options(**self.connector_options(topic=self.name)).save()

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the topic's current messages as a batch."""
        return self._load(spark.read)

    def stream(self, spark: SparkSession) -> DataFrame:
        """Stream messages from the earliest offset, or resume from a checkpoint."""
        return self._load(spark.readStream)

    def connector_options(self, **defaults: str) -> dict[str, str]:
        return {"kafka.bootstrap.servers": self.servers, **defaults, **self.options}

    def _load(self, reader) -> DataFrame:
        options = self.connector_options(
            subscribe=self.name, startingOffsets="earliest"
        )
        return from_kafka_records(reader.format("kafka").options(**options).load())


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Convert Kafka records to messages, packing the partition into the offset's high bits for uniqueness."""
    return records.selectExpr(
        "shiftleft(bigint(`partition`), 48) + `offset` AS msg_offset",
        f"{_as_utc('`timestamp`')} AS sent_at",
        "value AS payload",
    )


@dataclass(frozen=True)
class FolderTopic:
    """A topic stored as Parquet files. ``options`` are passed to the file stream source."""

    path: str
    options: Mapping[str, str] = field(default_factory=dict)

    def publish(self, messages: DataFrame) -> None:
        """Append each ``payload`` with an offset above all existing ones. Offsets are not consecutive."""
        spark = messages.sparkSession
        start_offset = 0
        if files.exists(spark, self.path):
            start_offset = (
                self.read(spark)
                .selectExpr("coalesce(max(msg_offset) + 1, 0)")
                .first()[0]
            )
        self.append(
            messages.selectExpr(
                f"{start_offset} + monotonically_increasing_id() AS msg_offset",
                f"{_as_utc('current_timestamp()')} AS sent_at",
                "payload",
            )
        )

    def append(self, messages: DataFrame) -> None:
        """Append messages that already have an offset and a timestamp, e.g. to mirror another topic."""
        messages.select("msg_offset", "sent_at", "payload").write.parquet(
            self.path, mode="append"
        )

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the topic's current messages as a batch."""
        if not files.exists(spark, self.path):
            return create_empty_table(spark, MESSAGE_SCHEMA)
        return spark.read.schema(MESSAGE_SCHEMA).parquet(self.path)

    def stream(self, spark: SparkSession) -> DataFrame:
        """Stream messages from the earliest offset, or resume from a checkpoint."""
        return stream_parquet(spark, self.path, MESSAGE_SCHEMA, **self.options)


Topic = KafkaTopic | FolderTopic


def open_topic(address: str, options: Mapping[str, str] | None = None) -> Topic:
    """Return a Kafka topic for ``kafka://host:port[,host:port]/name``, or a folder topic otherwise."""
    if not address.startswith(KAFKA_SCHEME):
        return FolderTopic(address, options or {})
    servers, _, name = address.removeprefix(KAFKA_SCHEME).partition("/")
    return KafkaTopic(servers, name or DEFAULT_TOPIC, options or {})


def stream_parquet(
    spark: SparkSession, path: str, schema: str, **options: str
) -> DataFrame:
    """Stream a Parquet table, which may be a growing folder or a single file."""
    if not files.exists(spark, path):
        raise FileNotFoundError(f"nothing to stream at {path}")
    if not files.is_folder(spark, path):
        # The file source requires a folder or a glob pattern, so pass a single file as a glob.
        parent, slash, name = path.rpartition("/")
        path = f"{parent}{slash}{{{name}}}"
    return spark.readStream.schema(schema).options(**options).parquet(path)
