"""Sessionize the message stream into site visits per device.

Spark's session windows require a watermark, which would drop late messages. Here, an arbitrarily
late message can extend or merge visits, so each batch is merged into the stored table instead.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from veilspan.domain import TimeDomain
from veilspan.operators.frames import aggregate
from veilspan.operators.messages import decode_messages, valid_messages
from veilspan.operators.movement import visit_bucket_sql, with_visit_start
from veilspan.operators.sessions import STAY_COLUMNS
from veilspan.operators.skew import Lookup
from veilspan.sources.live_tables import UpsertTable
from veilspan.streaming.runner import MicroBatch, StreamConfig, count_duplicates, start

_BUCKET_EXPR = "pmod(hash(mac_address), 32) AS bucket"


def open_visit_table(spark: SparkSession, path: str) -> UpsertTable:
    """Open the visit table at ``path``. Its files are sorted by device hash ``bucket`` and time."""
    key_schema = {"bucket": "int", "visit_start": "timestamp", "mac_address": "string"}
    return UpsertTable(
        spark, path, key_schema, {"visit_end": "timestamp", "n_sessions": "bigint"}
    )


def track_visits(
    messages: DataFrame,
    table: UpsertTable,
    domain: TimeDomain,
    config: StreamConfig,
    max_gap_s: int = 1800,
) -> StreamingQuery:
    """Upsert visits into ``table``, merging sessions at most ``max_gap_s`` seconds apart."""
    table.changes.create()
    sessions = valid_messages(decode_messages(messages), domain).selectExpr(
        *STAY_COLUMNS
    )

    def merge_batch(batch: MicroBatch) -> None:
        table.update(
            compute_visit_changes(batch.rows, table, max_gap_s),
            batch.number,
            batch.load_id,
        )

    return start(
        count_duplicates(sessions).filter("new"), merge_batch, config, "update"
    )


def compute_visit_changes(
    new_sessions: DataFrame, table: UpsertTable, max_gap_s: int
) -> DataFrame:
    """Return new and updated visits, plus ``removed`` tombstones for visits merged into them.

    Both sessions and visits are reduced to intervals whose starts are a gap apart, so the time
    domain bounds the number of rows that one device contributes to its task.
    """
    session_intervals = aggregate(
        new_sessions,
        ["mac_address", f"{visit_bucket_sql(max_gap_s)} AS cell"],
        start_s="min(start_s)",
        end_s="max(end_s)",
        n_sessions="count(*)",
    )
    new_intervals = Lookup.save(
        session_intervals.selectExpr("* EXCEPT (cell)", "false AS is_stored")
    )

    candidate_changes = _filter_candidate_changes(
        table.changes.read(), new_intervals, max_gap_s
    )
    stored_visits = table.fold(candidate_changes).selectExpr(
        "mac_address",
        "unix_seconds(visit_start) AS start_s",
        "unix_seconds(visit_end) AS end_s",
        "n_sessions",
        "true AS is_stored",
    )

    merged_visits = aggregate(
        with_visit_start(
            new_intervals.table.unionByName(stored_visits), ["mac_address"], max_gap_s
        ),
        ["mac_address", "visit_s"],
        visit_end="timestamp_seconds(max(end_s))",
        n_sessions="sum(n_sessions)",
        stored_starts="collect_list(IF(is_stored, start_s, NULL))",
        unchanged="bool_and(is_stored)",
    )
    visit_changes = merged_visits.filter("NOT unchanged").selectExpr(
        "*", "explode(array_union(stored_starts, array(visit_s))) AS start_s"
    )
    return visit_changes.selectExpr(
        _BUCKET_EXPR,
        "mac_address",
        "timestamp_seconds(start_s) AS visit_start",
        "visit_end",
        "n_sessions",
        "start_s != visit_s AS removed",
    )


def _filter_candidate_changes(
    changes: DataFrame, new_intervals: Lookup, max_gap_s: int
) -> DataFrame:
    """Filter the change log to visits that each device's new sessions could affect.

    Each bucket has its own lower time bound, so a late message rescans the history of only one
    bucket. A visit's end time never decreases, so these filters cannot expose a stale version.
    """
    device_bounds = aggregate(
        new_intervals.table, ["mac_address"], reach_s=f"min(start_s) - {max_gap_s}"
    )
    bucket_bounds = aggregate(
        device_bounds, [_BUCKET_EXPR], reach_s="min(reach_s)"
    ).collect()
    predicates = [
        f"bucket = {bucket} AND visit_end >= timestamp_seconds({min_end_s}L)"
        for bucket, min_end_s in sorted(bucket_bounds)
    ]
    recent_changes = changes.filter(" OR ".join(predicates or ["false"]))
    device_changes = Lookup(device_bounds, new_intervals.n_bytes).join(
        recent_changes, ["mac_address"]
    )
    return device_changes.filter("visit_end >= timestamp_seconds(reach_s)")
