"""Message topics backed by Kafka, a directory of JSON Lines files, or a Parquet capture.

Every source streams from its earliest message with the same schema (`partition_id`, `msg_offset`, `broker_time`,
`payload`), so jobs are independent of the backend.
"""

from __future__ import annotations

import re
from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from hallwatch.sinks.folders import LoadId, append_idempotent, read_appended
from hallwatch.sources.tables import MESSAGE_SCHEMA, repartition_for_parsing, table_path
from hallwatch.storage import SharedPath

# Kafka JAAS login module for each username/password SASL mechanism.
_LOGIN_MODULES = {
    "PLAIN": "org.apache.kafka.common.security.plain.PlainLoginModule",
    "SCRAM-SHA-256": "org.apache.kafka.common.security.scram.ScramLoginModule",
    "SCRAM-SHA-512": "org.apache.kafka.common.security.scram.ScramLoginModule",
}
KAFKA_FORMAT = "kafka"
_KAFKA_PREFIX = "kafka://"
_CAPTURE_SUFFIX = ".parquet"


class Source(Protocol):
    def stream(self, spark: SparkSession) -> DataFrame:
        """Read the topic's messages as a streaming DataFrame."""


class Sink(Protocol):
    def publish(self, messages_df: DataFrame, load_id: LoadId) -> None:
        """Write each row's `payload` as one message."""


@dataclass(frozen=True)
class SaslCredentials:
    """SASL credentials. The password is excluded from `repr`."""

    username: str
    password: str = field(repr=False)
    mechanism: str = "PLAIN"
    protocol: str = "SASL_SSL"

    def options(self) -> dict[str, str]:
        username, password = (
            re.sub(r'(["\\])', r"\\\1", text) for text in (self.username, self.password)
        )
        jaas_config = f'{_LOGIN_MODULES[self.mechanism]} required username="{username}" password="{password}";'
        return {
            "kafka.security.protocol": self.protocol,
            "kafka.sasl.mechanism": self.mechanism,
            "kafka.sasl.jaas.config": jaas_config,
        }


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic with at-least-once publishing. Requires Spark's Kafka connector.

    `batch_cap` limits the records per micro-batch. `skip_lost` skips missing offsets instead of failing on
    data loss. `options` are passed through to the connector.
    """

    servers: str
    name: str
    credentials: SaslCredentials | None = None
    batch_cap: int | None = None
    skip_lost: bool = False
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def _connection(self) -> dict[str, str]:
        auth_options = self.credentials.options() if self.credentials else {}
        return {"kafka.bootstrap.servers": self.servers, **auth_options, **self.options}

    def read_options(self) -> dict[str, str]:
        rate_limit_options = (
            {"maxOffsetsPerTrigger": str(self.batch_cap)} if self.batch_cap else {}
        )
        offset_options = {
            "startingOffsets": "earliest",
            "failOnDataLoss": str(not self.skip_lost).lower(),
        }
        return {
            "subscribe": self.name,
            **offset_options,
            **rate_limit_options,
            **self._connection(),
        }

    def write_options(self) -> dict[str, str]:
        return {"topic": self.name, **self._connection()}

    def stream(self, spark: SparkSession) -> DataFrame:
        records_df = (
            spark.readStream.format(KAFKA_FORMAT).options(**self.read_options()).load()
        )
        return repartition_for_parsing(kafka_records_to_messages(records_df))

    def publish(self, messages_df: DataFrame, load_id: LoadId) -> None:
        records_df = messages_df.select(F.col("payload").alias("value"))
        records_df.write.format(KAFKA_FORMAT).options(**self.write_options()).mode(
            "append"
        ).save()


def kafka_records_to_messages(records_df: DataFrame) -> DataFrame:
    """Map Kafka record columns to the common message schema."""
    return records_df.select(
        F.col("partition").cast("bigint").alias("partition_id"),
        F.col("offset").alias("msg_offset"),
        F.col("timestamp").alias("broker_time"),
        F.col("value").cast("string").alias("payload"),
    )


def _lines_to_messages(lines_df: DataFrame) -> DataFrame:
    return lines_df.select(
        F.xxhash64("_metadata.file_path").alias("partition_id"),
        F.xxhash64("value").alias("msg_offset"),
        F.col("_metadata.file_modification_time").alias("broker_time"),
        F.col("value").alias("payload"),
    )


def _build_file_reader(spark: SparkSession, batch_cap: int | None) -> DataStreamReader:
    reader = spark.readStream.option("recursiveFileLookup", True)
    return reader.option("maxFilesPerTrigger", batch_cap) if batch_cap else reader


@dataclass(frozen=True)
class FolderTopic:
    """A directory of text files with one message per line and exactly-once publishing.

    `batch_cap` limits the files per micro-batch. Each file acts as a partition, with its modification time as the
    broker time. Lines have no offsets, so a hash of the line is used instead to keep ordering deterministic.
    """

    path: str
    batch_cap: int | None = None

    def stream(self, spark: SparkSession) -> DataFrame:
        return repartition_for_parsing(
            _lines_to_messages(
                _build_file_reader(spark, self.batch_cap).text(self.path)
            )
        )

    def snapshot(self, spark: SparkSession) -> DataFrame:
        """Read the topic's current messages as a batch DataFrame."""
        return _lines_to_messages(
            spark.read.option("recursiveFileLookup", True).text(self.path)
        )

    def publish(self, messages_df: DataFrame, load_id: LoadId) -> None:
        append_idempotent(messages_df.select("payload"), self.path, load_id, "text")

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the `payload` of every message published so far."""
        return read_appended(spark, self.path, "payload STRING", "text")


@dataclass(frozen=True)
class CapturedTopic:
    """A Parquet file or directory of captured messages. `batch_cap` limits the files per micro-batch."""

    path: str
    batch_cap: int | None = None

    def stream(self, spark: SparkSession) -> DataFrame:
        pattern = self.path
        if SharedPath(spark, self.path).is_file():
            # The file stream source requires a directory or a glob, so match a single file with a glob.
            folder, separator, file_name = pattern.rpartition("/")
            pattern = f"{folder}{separator}{{{file_name}}}"
        return repartition_for_parsing(
            _build_file_reader(spark, self.batch_cap)
            .schema(MESSAGE_SCHEMA)
            .parquet(pattern)
        )

    def snapshot(self, spark: SparkSession) -> DataFrame:
        """Read the topic's current messages as a batch DataFrame."""
        return (
            spark.read.option("recursiveFileLookup", True)
            .schema(MESSAGE_SCHEMA)
            .parquet(self.path)
        )


def sensor_topic(data_dir: str) -> CapturedTopic:
    return CapturedTopic(table_path(data_dir, "sensor_messages"))


def open_alert_topic(data_dir: str) -> CapturedTopic:
    return CapturedTopic(table_path(data_dir, "alert_messages"))


def _parse_kafka_address(address: str) -> tuple[str, str]:
    servers, _, topic_name = address.removeprefix(_KAFKA_PREFIX).partition("/")
    if not servers or not topic_name:
        raise ValueError(
            f"expected {_KAFKA_PREFIX}host:port[,host:port]/topic, got {address!r}"
        )
    return servers, topic_name


def open_source(
    address: str,
    credentials: SaslCredentials | None = None,
    batch_cap: int | None = None,
    skip_lost: bool = False,
    options: Mapping[str, str] | None = None,
) -> Source:
    """Create a source for a `kafka://servers/name` topic, a capture ending in `.parquet`, or a text file directory.

    `options` are Kafka connector options, such as `kafka.ssl.truststore.location`.
    """
    if address.startswith(_KAFKA_PREFIX):
        return KafkaTopic(
            *_parse_kafka_address(address),
            credentials,
            batch_cap,
            skip_lost,
            options or {},
        )
    if address.rstrip("/").endswith(_CAPTURE_SUFFIX):
        return CapturedTopic(address, batch_cap)
    return FolderTopic(address, batch_cap)


def open_sink(
    address: str,
    credentials: SaslCredentials | None = None,
    options: Mapping[str, str] | None = None,
) -> Sink:
    """Create a sink for a `kafka://servers/name` topic or a text file directory."""
    if address.startswith(_KAFKA_PREFIX):
        return KafkaTopic(
            *_parse_kafka_address(address), credentials, options=options or {}
        )
    return FolderTopic(address)
