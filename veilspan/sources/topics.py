"""Session message topics backed by Kafka or a Parquet directory.

Both accept rows of ``record_id, msg_key, msg_value`` and return ``message_id, sent_at, msg_key,
msg_value``. Both keep a device's messages in one partition, ordered by record id.
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from itertools import pairwise
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

from veilspan.sources import schemas, scratch
from veilspan.sources.tables import ParquetTable

# Batch size limits for processing a backlog.
BATCH_BYTES_PER_CORE = 64 * 2**20
BATCH_MESSAGES_PER_CORE = 1_000_000


class Topic(Protocol):
    """Interface that jobs use to publish and consume messages."""

    def publish(
        self, messages: DataFrame, load_id: str, in_id_order: bool = False
    ) -> None:
        """Publish one load. Set ``in_id_order`` only if later partitions have higher record ids."""

    def read(self) -> DataFrame:
        """Read all messages published so far."""

    def read_stream(self) -> DataFrame:
        """Stream all messages, starting from the earliest."""


def stream_parquet(
    spark: SparkSession, path: str, schema: schemas.Schema, limit_batches: bool = True
) -> DataFrame:
    """Stream the Parquet files under ``path``, limiting the micro-batch size by default."""
    reader = spark.readStream.schema(schemas.ddl(schema)).option(
        "recursiveFileLookup", True
    )
    if limit_batches:
        cores = spark.sparkContext.defaultParallelism
        reader = reader.option("maxBytesPerTrigger", BATCH_BYTES_PER_CORE * cores)
    return reader.parquet(str(path))


class ParquetTopic:
    """A Parquet-backed topic with one ``partition=<n>`` directory per partition and load.

    ``headers`` is the schema of additional columns stored with each message.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partitions: int = 8,
        headers: schemas.Schema | None = None,
    ) -> None:
        self.partitions = partitions
        schema = {**schemas.MESSAGE_SCHEMA, **(headers or {}), "partition": "int"}
        self.table = ParquetTable(spark, path, schema, partition_by=["partition"])

    def publish(
        self, messages: DataFrame, load_id: str, in_id_order: bool = False
    ) -> None:
        """Write one load idempotently, using each record id as the message id.

        Multiple tasks write each topic partition as consecutive files, so a high-volume device
        does not overload one task. File name order matches message order.
        """
        topic_messages = messages.selectExpr(
            "*",
            "record_id AS message_id",
            "current_timestamp() AS sent_at",
            f"pmod(hash(msg_key), {self.partitions}) AS partition",
            "spark_partition_id() AS input_split",
        )
        if not in_id_order:
            topic_messages = topic_messages.repartitionByRange(
                "partition", "message_id", "input_split"
            )
        self.table.append(
            topic_messages.sortWithinPartitions("partition", "message_id"), load_id
        )

    def read(self) -> DataFrame:
        """Read all messages published so far, including their headers and ``partition``."""
        return self.table.read()

    def read_stream(self) -> DataFrame:
        """Stream all messages as loads are committed, starting from the earliest."""
        return stream_parquet(
            self.table.spark, self.table.folder.path, schemas.MESSAGE_SCHEMA
        )


class KafkaTopic:
    """A Kafka topic. Requires the ``spark-sql-kafka-0-10`` package on the classpath.

    Spark's Kafka sink provides at-least-once delivery, so use it with the deduplicating encryptor.
    """

    def __init__(
        self,
        spark: SparkSession,
        servers: str,
        name: str,
        options: Mapping[str, str] | None = None,
    ) -> None:
        self.spark = spark
        common_options = {"kafka.bootstrap.servers": servers, **(options or {})}
        self.write_options = {"topic": name, "kafka.linger.ms": "200", **common_options}
        self.read_options = {
            "subscribe": name,
            "startingOffsets": "earliest",
            "maxOffsetsPerTrigger": BATCH_MESSAGES_PER_CORE
            * spark.sparkContext.defaultParallelism,
            **common_options,
        }

    def publish(
        self, messages: DataFrame, load_id: str, in_id_order: bool = False
    ) -> None:
        """Publish the messages. Kafka does not track load ids, so a retry sends duplicates.

        Backfills are sent in sequential chunks to bound the task size for a high-volume device.
        """
        rows_per_chunk = (
            BATCH_MESSAGES_PER_CORE * self.spark.sparkContext.defaultParallelism
        )
        with scratch.scope():
            for chunk in split_by_id_range(messages, rows_per_chunk):
                to_kafka_records(chunk).write.format("kafka").options(
                    **self.write_options
                ).save()

    def read(self) -> DataFrame:
        """Read all messages retained by the brokers."""
        return from_kafka_records(
            self.spark.read.format("kafka").load(**self.read_options)
        )

    def read_stream(self) -> DataFrame:
        """Stream all messages, starting from the earliest offset."""
        return from_kafka_records(
            self.spark.readStream.format("kafka").load(**self.read_options)
        )


def split_by_id_range(messages: DataFrame, rows_per_chunk: int) -> list[DataFrame]:
    """Split messages into consecutive record id ranges of about ``rows_per_chunk`` rows each."""
    materialized, metrics = scratch.save_with_metrics(messages, n="count(*)")
    n_chunks = math.ceil(metrics["n"] / rows_per_chunk)
    if n_chunks < 2:
        return [materialized]
    percentiles_sql = ", ".join(f"{i / n_chunks}D" for i in range(1, n_chunks))
    boundaries = materialized.selectExpr(
        f"approx_percentile(record_id, array({percentiles_sql}))"
    ).first()[0]
    predicates = [
        "false",
        *(f"record_id <= {boundary}L" for boundary in sorted(set(boundaries))),
        "true",
    ]
    return [
        materialized.filter(f"NOT {previous} AND {current}")
        for previous, current in pairwise(predicates)
    ]


def to_kafka_records(messages: DataFrame) -> DataFrame:
    """Convert messages to Kafka records, partitioned by key and sorted by record id.

    Kafka preserves order only per producer, so one task must send all of a device's messages.
    """
    sorted_messages = messages.repartition("msg_key").sortWithinPartitions("record_id")
    return sorted_messages.selectExpr("msg_key AS key", "msg_value AS value")


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Convert Kafka records to messages with offset-ordered ids, unique across partitions."""
    return records.selectExpr(
        "shiftleft(`offset`, 16) + `partition` AS message_id",
        "`timestamp` AS sent_at",
        "string(key) AS msg_key",
        "string(value) AS msg_value",
    )
