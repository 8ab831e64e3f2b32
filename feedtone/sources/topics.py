"""The message topic between ingestion and scoring, backed by Kafka or a Parquet folder."""

from __future__ import annotations

from dataclasses import dataclass
from urllib.parse import parse_qsl, urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedtone.sources.tables import SCHEMAS, stream_table
from feedtone.storage.batch_folders import BatchFolders
from feedtone.storage.folders import Folder

# Folder topics extend the topic record schema with lineage columns for the source post.
FOLDER_TOPIC_SCHEMA = SCHEMAS["topic_records"] + ", post_id bigint, tag_pos int"
# Default limit on Kafka records per core in one micro-batch; the topic address can override it.
BATCH_RECORDS_PER_CORE = 500_000


@dataclass(frozen=True)
class KafkaTopic:
    """A topic addressed as ``kafka://host:port/name?option=value``.

    Options such as ``kafka.group.id``, ``startingOffsets`` or ``kafka.linger.ms`` are passed to
    Spark's Kafka connector, whose JAR must be on the classpath.
    """

    servers: str
    name: str
    options: dict[str, str]

    @staticmethod
    def is_address(address: str) -> bool:
        return address.startswith("kafka://")

    @staticmethod
    def parse(address: str) -> KafkaTopic:
        parts = urlsplit(address)
        if not (
            KafkaTopic.is_address(address) and parts.netloc and parts.path.strip("/")
        ):
            raise ValueError(f"expected kafka://host:port/topic, got {address}")
        return KafkaTopic(
            parts.netloc, parts.path.strip("/"), dict(parse_qsl(parts.query))
        )

    @property
    def read_options(self) -> dict[str, str]:
        defaults = {"subscribe": self.name, "startingOffsets": "latest"}
        return {"kafka.bootstrap.servers": self.servers, **defaults, **self.options}

    @property
    def write_options(self) -> dict[str, str]:
        defaults = {"topic": self.name, "kafka.acks": "all"}
        return {"kafka.bootstrap.servers": self.servers, **defaults, **self.options}

    def stream(self, spark: SparkSession) -> DataFrame:
        """Subscribe to the topic. Offsets are stored in the stream checkpoint, not the broker."""
        max_records = BATCH_RECORDS_PER_CORE * spark.sparkContext.defaultParallelism
        reader = spark.readStream.format("kafka").option(
            "maxOffsetsPerTrigger", max_records
        )
        return kafka_to_records(reader.options(**self.read_options).load())

    def send(self, records: DataFrame) -> None:
        """Publish ``record_key`` and ``record_value`` as strings with at-least-once delivery."""
        messages = records.selectExpr("record_key AS key", "record_value AS value")
        messages.write.format("kafka").options(**self.write_options).save()


def kafka_to_records(messages: DataFrame) -> DataFrame:
    """Convert Kafka connector rows to topic records with string keys and values."""
    local_time = F.col("timestamp").cast("timestamp_ntz")
    return messages.select(
        F.col("offset").alias("record_offset"),
        F.col("partition").cast("bigint").alias("topic_partition"),
        F.convert_timezone(None, F.lit("UTC"), local_time).alias("published_at"),
        F.col("key").cast("string").alias("record_key"),
        F.col("value").cast("string").alias("record_value"),
    )


def folder_topic(folder: Folder) -> BatchFolders:
    """Return a folder-backed sink for topic records."""
    return BatchFolders(folder, FOLDER_TOPIC_SCHEMA)


def stream_topic(
    spark: SparkSession, address: str, max_files_per_batch: int | None = None
) -> DataFrame:
    """Stream records from a Kafka topic or a folder of Parquet files."""
    if KafkaTopic.is_address(address):
        return KafkaTopic.parse(address).stream(spark)
    return stream_table(spark, "topic_records", address, max_files_per_batch)


def stream_json_messages(
    spark: SparkSession, address: str, max_files_per_batch: int | None = None
) -> DataFrame:
    """Stream JSON messages from a Kafka topic or a folder of Parquet files."""
    if KafkaTopic.is_address(address):
        return records_to_json_messages(KafkaTopic.parse(address).stream(spark))
    return stream_table(spark, "json_records", address, max_files_per_batch)


def records_to_json_messages(records: DataFrame) -> DataFrame:
    """Convert topic records to JSON messages whose ID packs partition (top 16 bits) and offset."""
    return records.select(
        (F.shiftleft("topic_partition", 48) + F.col("record_offset")).alias(
            "message_id"
        ),
        F.col("published_at").alias("received_at"),
        F.col("record_value").alias("payload"),
    )
