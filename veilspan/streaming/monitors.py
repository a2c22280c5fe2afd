"""Live tables maintained by streaming aggregations over the message stream.

A message can arrive days late and must still update its hour, so these aggregations use no
watermark. State is bounded by the time domain, since sessions outside it are rejected. Use the
RocksDB state store, and keep each table together with its checkpoint.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from veilspan.domain import TimeDomain
from veilspan.functions.times import hour_start
from veilspan.operators.encryption import encrypt_fields
from veilspan.operators.frames import aggregate
from veilspan.operators.messages import (
    decode_messages,
    rejection_reason_sql,
    valid_messages,
)
from veilspan.operators.minutes import explode_by_hour
from veilspan.operators.sessions import join_buildings
from veilspan.sources.live_tables import ChangeLogTable, CounterTable, UpsertTable
from veilspan.streaming.runner import (
    StreamConfig,
    count_duplicates,
    write_stream_updates,
)

SECONDS_PER_HOUR = 3600


@dataclass(frozen=True)
class Monitor:
    """A streaming aggregation and a factory that opens its sink table at a given path."""

    updates: DataFrame
    table_at: Callable[[str], ChangeLogTable]

    def start(self, path: str, config: StreamConfig) -> StreamingQuery:
        """Start streaming updates to the table at ``path``."""
        return write_stream_updates(self.updates, self.table_at(path), config)


def _build_upsert_monitor(updates: DataFrame, key_column: str) -> Monitor:
    value_schema = dict(updates.dtypes)
    key_schema = {key_column: value_schema.pop(key_column)}
    return Monitor(
        updates,
        partial(
            UpsertTable, updates.sparkSession, keys=key_schema, values=value_schema
        ),
    )


def _build_counter_monitor(updates: DataFrame, **counts: str) -> Monitor:
    key_schema = {name: dtype for name, dtype in updates.dtypes if name not in counts}
    return Monitor(
        updates,
        partial(CounterTable, updates.sparkSession, keys=key_schema, counts=counts),
    )


def monitor_hourly_people_count(messages: DataFrame, domain: TimeDomain) -> Monitor:
    """Count distinct devices per access point and event-time hour."""
    sessions = valid_messages(decode_messages(messages), domain)
    device_hours = count_duplicates(
        explode_by_hour(sessions, "access_point", "mac_address").drop("mask")
    )
    increments = device_hours.filter("new").selectExpr(
        "access_point", f"{hour_start('hour', domain)} AS hour_start", "1L AS people"
    )
    return _build_counter_monitor(increments, people="sum")


def monitor_sliding_arrivals(
    messages: DataFrame,
    directory: DataFrame,
    domain: TimeDomain,
    window_minutes: int = 15,
    slide_minutes: int = 5,
) -> Monitor:
    """Count messages and distinct devices per building and sliding window of session start time.

    Each arrival is counted twice: under its device key, to detect devices new to the window, and
    under a null device key, which gives the window's running total.
    """
    sessions = join_buildings(
        valid_messages(decode_messages(messages), domain), directory
    )
    window_sql = f"window(association_time, '{window_minutes} minutes', '{slide_minutes} minutes')"
    arrivals = sessions.selectExpr(
        "building", f"{window_sql}.start AS window_start", "mac_address"
    )
    group_keys = ["building", "window_start"]
    arrival_counts = count_duplicates(
        arrivals.selectExpr(*group_keys, "explode(array(mac_address, NULL)) AS device")
    )
    updates = arrival_counts.selectExpr(
        *group_keys,
        "copies AS n_messages",
        "IF(new AND device IS NOT NULL, 1L, 0L) AS n_devices",
    )
    return _build_counter_monitor(updates, n_messages="max", n_devices="sum")


def monitor_latest_sessions(
    messages: DataFrame, key: bytes, domain: TimeDomain
) -> Monitor:
    """Track each device's latest session by end time, encrypted. Ties go to the later message."""
    sessions = valid_messages(decode_messages(messages), domain)
    latest_sql = "max(struct(end_s, message_id, start_s, access_point, record_id))"
    latest_sessions = aggregate(sessions, ["mac_address"], latest=latest_sql)
    encrypted = encrypt_fields(
        latest_sessions.selectExpr("mac_address", "latest.*"), key
    )
    return _build_upsert_monitor(
        encrypted.selectExpr("c1", "c2", "c4", "record_id", "message_id"), "c1"
    )


def monitor_ingest_health(
    messages: DataFrame, domain: TimeDomain, late_after_s: int = SECONDS_PER_HOUR
) -> Monitor:
    """Track message volume, rejections and lateness per hour of broker ingestion time."""
    validated = decode_messages(messages).selectExpr(
        "*",
        f"{rejection_reason_sql(domain)} AS reason",
        "unix_seconds(sent_at) AS sent_s",
    )
    message_delays = validated.selectExpr(
        "reason",
        f"timestamp_seconds(sent_s - pmod(sent_s, {SECONDS_PER_HOUR})) AS hour_start",
        "IF(reason IS NULL, sent_s - unix_seconds(association_time) - duration_s, NULL) AS delay_s",
    )
    hourly_metrics = aggregate(
        message_delays,
        ["hour_start"],
        n_messages="count(*)",
        n_malformed="count_if(reason = 'malformed')",
        n_invalid="count_if(reason != 'malformed')",
        n_valid="count_if(reason IS NULL)",
        n_late=f"count_if(delay_s > {late_after_s})",
        max_delay_s="max(delay_s)",
    )
    return _build_upsert_monitor(hourly_metrics, "hour_start")
