"""Process streams of range and presence queries."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from veilspan.domain import MINUTES_PER_DAY, TimeDomain
from veilspan.operators.encryption import EncryptionScheme
from veilspan.operators.messages import decode_messages, valid_messages
from veilspan.operators.questions import select_in_domain_queries
from veilspan.operators.search import summarize_ranges
from veilspan.operators.sessions import STAY_COLUMNS
from veilspan.operators.skew import Lookup
from veilspan.operators.store_side import find_new_rows
from veilspan.sources.tables import ParquetTable
from veilspan.sources.token_index import TokenIndex
from veilspan.streaming.runner import MicroBatch, StreamConfig, start

ANSWER_SCHEMA = {
    "query_id": "bigint",
    "status": "string",
    "n_records": "bigint",
    "people": "bigint",
    "n_access_points": "bigint",
}
ALERT_SCHEMA = {
    "query_id": "bigint",
    "record_id": "bigint",
    "access_point": "string",
    "start_time": "timestamp",
    "end_time": "timestamp",
}


def answer_range_queries(
    queries: DataFrame,
    index: TokenIndex,
    scheme: EncryptionScheme,
    answers: ParquetTable,
    config: StreamConfig,
) -> StreamingQuery:
    """Answer each range query once, using the token index as of the query's arrival."""
    answers.create()

    def answer_batch(batch: MicroBatch) -> None:
        answers.append(summarize_ranges(index, batch.rows, scheme), batch.load_id)

    return start(queries, answer_batch, config)


def emit_presence_alerts(
    messages: DataFrame,
    queries: DataFrame,
    alerts: ParquetTable,
    domain: TimeDomain,
    config: StreamConfig,
    n_salts: int = 4,
) -> StreamingQuery:
    """Append an alert for each session that matches a presence query, in either arrival order.

    The stream-stream join is keyed by device and day, and salted with ``n_salts`` values so that
    a placeholder MAC address does not overload one state partition. ``n_salts`` must not change
    for the lifetime of a checkpoint.

    The join is the only stateful operator. Redeliveries are deduplicated against existing alerts,
    which are far fewer than the sessions.
    """
    alerts.create()
    days_sql = f"sequence(first_minute div {MINUTES_PER_DAY}, last_minute div {MINUTES_PER_DAY})"
    session_columns = ("record_id", *STAY_COLUMNS, "first_minute", "last_minute")
    sessions = valid_messages(decode_messages(messages), domain).selectExpr(
        *session_columns,
        f"pmod(hash(message_id), {n_salts}) AS salt",
        f"explode({days_sql}) AS day",
    )
    salted_queries = (
        select_in_domain_queries(queries, domain)
        .selectExpr(
            "query_id",
            "mac_address",
            "access_point AS asked_place",
            "first_minute AS asked_from",
            "last_minute AS asked_until",
            f"explode({days_sql}) AS day",
        )
        .selectExpr("*", f"explode(sequence(0, {n_salts - 1})) AS salt")
    )
    # Match a session and query only on their first overlapping day to avoid duplicates.
    matches = sessions.join(salted_queries, ["mac_address", "day", "salt"]).filter(
        "first_minute <= asked_until AND last_minute >= asked_from"
        " AND (asked_place IS NULL OR asked_place = access_point)"
        f" AND day = greatest(first_minute, asked_from) div {MINUTES_PER_DAY}"
    )
    alert_stream = matches.selectExpr(
        "query_id",
        "record_id",
        "access_point",
        "timestamp_seconds(start_s) AS start_time",
        "timestamp_seconds(end_s) AS end_time",
    )

    def append_new_alerts(batch: MicroBatch) -> None:
        candidates = Lookup.save(batch.rows.distinct())
        alerts.append(
            find_new_rows(candidates, alerts.read(), list(ALERT_SCHEMA)), batch.load_id
        )

    return start(alert_stream, append_new_alerts, config)
