"""Run streams as micro-batches with exactly-once semantics for idempotent sinks."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from veilspan.operators.frames import aggregate
from veilspan.sources import scratch
from veilspan.sources.live_tables import ChangeLogTable

# Spark sets this job property to the query id, which is persisted in the checkpoint.
_QUERY_ID_PROPERTY = "sql.streaming.queryId"

_ROWS_PER_TASK = 4000


@dataclass(frozen=True)
class StreamConfig:
    """Checkpoint location and trigger interval for a streaming query.

    Without an interval, the query processes all available data and then stops. The checkpoint may
    contain plaintext state, so it must be stored on the trusted side.
    """

    checkpoint: str
    interval: str | None = "1 second"


@dataclass(frozen=True)
class MicroBatch:
    """A micro-batch and its identifiers.

    After a failure, Spark replays the same rows with the same ``load_id``, so a sink that is
    idempotent by load id writes every row exactly once.
    """

    rows: DataFrame
    number: int
    load_id: str


def start(
    stream: DataFrame,
    handler: Callable[[MicroBatch], object],
    config: StreamConfig,
    output_mode: str = "append",
    reads_once: bool = False,
) -> StreamingQuery:
    """Start a query that calls ``handler`` on each non-empty batch and fails if it raises.

    By default, batches are cached and rebalanced if skewed. With ``reads_once``, ``handler``
    receives every batch directly from the source, so even very large batches use no cache memory.
    """

    @scratch.scope()
    def process_batch(rows: DataFrame, batch_id: int) -> None:
        query_id = rows.sparkSession.sparkContext.getLocalProperty(_QUERY_ID_PROPERTY)
        batch = MicroBatch(rows, batch_id, f"{query_id}-{batch_id:010}")
        if reads_once:
            handler(batch)
            return
        rows.persist()
        try:
            # Counting also commits upstream state, even if every sink skips a replayed load.
            if partition_sizes := _count_rows_per_partition(rows):
                handler(
                    replace(batch, rows=_rebalance_if_skewed(rows, partition_sizes))
                )
        finally:
            rows.unpersist()

    trigger = (
        {"processingTime": config.interval}
        if config.interval
        else {"availableNow": True}
    )
    writer = (
        stream.writeStream.foreachBatch(process_batch)
        .outputMode(output_mode)
        .trigger(**trigger)
    )
    return writer.option("checkpointLocation", str(config.checkpoint)).start()


def _count_rows_per_partition(rows: DataFrame) -> list[int]:
    return [
        row.n
        for row in aggregate(rows, ["spark_partition_id()"], n="count(*)").collect()
    ]


def _rebalance_if_skewed(rows: DataFrame, partition_sizes: list[int]) -> DataFrame:
    """Repartition a skewed batch, e.g. when a high-volume device creates a hot topic partition.

    Small batches keep their partitioning to avoid writing many small files.
    """
    n_partitions = min(
        sum(partition_sizes) // _ROWS_PER_TASK,
        rows.sparkSession.sparkContext.defaultParallelism,
    )
    return (
        rows.repartition(n_partitions)
        if max(partition_sizes) * n_partitions > 2 * sum(partition_sizes)
        else rows
    )


def write_stream_updates(
    updates: DataFrame, table: ChangeLogTable, config: StreamConfig
) -> StreamingQuery:
    """Write the groups of a streaming aggregation that changed in each batch to ``table``."""
    table.changes.create()

    def write_batch(batch: MicroBatch) -> None:
        table.update(batch.rows, batch.number, batch.load_id)

    return start(updates, write_batch, config, "update")


def count_duplicates(stream: DataFrame) -> DataFrame:
    """Return each batch's distinct rows with a running count (``copies``) and a ``new`` flag.

    Unlike ``dropDuplicates``, this aggregates partially before the shuffle, so a heavily
    duplicated row does not overload one task. ``current_timestamp`` is constant within a batch,
    even on replay, so a row is new if all its copies share one timestamp. Requires update mode.
    """
    timestamped = stream.selectExpr("*", "current_timestamp() AS seen")
    return aggregate(
        timestamped, stream.columns, copies="count(*)", new="min(seen) = max(seen)"
    )
