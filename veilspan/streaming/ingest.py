"""Streaming versions of the producer and encryptor jobs."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from veilspan.jobs.encryptor import Encryptor
from veilspan.jobs.producer import BY_FILE, publish_log
from veilspan.jobs.sealing import Sealer
from veilspan.operators.encryption import stored_form
from veilspan.operators.messages import (
    decode_messages,
    select_malformed_messages,
    valid_messages,
    select_well_formed_messages,
)
from veilspan.sources import schemas
from veilspan.sources.reports import ReportTables
from veilspan.sources.tables import ParquetTable
from veilspan.sources.text_files import number_lines
from veilspan.sources.token_index import TokenIndex
from veilspan.sources.topics import Topic
from veilspan.streaming.runner import MicroBatch, StreamConfig, start

LANDED_SESSION_SCHEMA = {"message_id": "bigint", **schemas.SESSION_SCHEMA}
SAMPLE_ROWS = 10


def publish_lines(
    lines: DataFrame,
    topic: Topic,
    reports: ReportTables,
    config: StreamConfig,
    first_id: int = 1,
    legacy_durations: bool = False,
) -> StreamingQuery:
    """Publish incoming log lines, continuing the record id sequence across batches and restarts.

    ``lines`` is a stream of numbered lines or the output of ``text_files.stream_splits``. The
    next available id is saved with the checkpoint after each batch, so a replayed batch assigns
    the same ids.
    """
    id_table = ParquetTable(
        lines.sparkSession,
        f"{config.checkpoint}/ids",
        {"batch": "bigint", "next_id": "bigint"},
    )
    id_table.create()
    next_id = None

    def publish_batch(batch: MicroBatch) -> None:
        nonlocal next_id
        if next_id is None:
            previous_batches = id_table.read().filter(f"batch < {batch.number}")
            next_id = previous_batches.selectExpr(
                f"coalesce(max(next_id), {first_id}L)"
            ).first()[0]
        numbered_lines = (
            batch.rows if "line_id" in lines.columns else number_lines(batch.rows)
        )
        next_id = publish_log(
            numbered_lines,
            topic,
            reports,
            batch.load_id,
            next_id,
            BY_FILE,
            legacy_durations,
        )
        next_id_sql = f"SELECT {batch.number}L AS batch, {next_id}L AS next_id"
        id_table.append(id_table.spark.sql(next_id_sql), batch.load_id)

    return start(lines, publish_batch, config, reads_once=True)


def land_sessions(
    messages: DataFrame,
    table: ParquetTable,
    reports: ReportTables,
    config: StreamConfig,
) -> StreamingQuery:
    """Append well-formed messages to a typed table, and the rest to ``malformed_messages``."""
    table.create()

    def land_batch(batch: MicroBatch) -> None:
        decoded = decode_messages(batch.rows)
        malformed = select_malformed_messages(decoded)
        with reports.for_load(batch.load_id).adding("malformed_messages", malformed):
            table.append(select_well_formed_messages(decoded), batch.load_id)

    return start(messages, land_batch, config)


def encrypt_messages(
    messages: DataFrame,
    encryptor: Encryptor,
    config: StreamConfig,
    deduplicate: bool = False,
    on_sample: Callable[[MicroBatch], object] | None = None,
    index: TokenIndex | None = None,
) -> StreamingQuery:
    """Encrypt and store incoming messages, regardless of how late they arrive.

    With ``deduplicate``, records already in the store are skipped. Deduplicating against the store
    keeps the stream stateless, so it can also be replayed with a new checkpoint.

    ``on_sample`` is called with the first few stored rows of each batch after they are written.
    If ``index`` is given, it is updated before the batch is committed.
    """
    encryptor = encryptor.prepared()
    load_fn = encryptor.load_new_messages if deduplicate else encryptor.load_messages

    def encrypt_batch(batch: MicroBatch) -> None:
        load_fn(batch.rows, batch.load_id)
        if index:
            index.catch_up(encryptor.store)
        if on_sample:
            sessions = valid_messages(decode_messages(batch.rows), encryptor.domain)
            sample = sessions.orderBy("message_id").limit(SAMPLE_ROWS)
            on_sample(replace(batch, rows=stored_form(sample, encryptor.scheme)))

    return start(messages, encrypt_batch, config)


def seal_messages(
    messages: DataFrame, sealer: Sealer, config: StreamConfig
) -> StreamingQuery:
    """Store incoming messages in the sealed layout, regardless of how late they arrive."""
    sealer = sealer.prepared()
    return start(
        messages, lambda batch: sealer.load_messages(batch.rows, batch.load_id), config
    )
