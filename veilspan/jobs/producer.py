"""Producer jobs that publish exported logs or parsed sessions to a topic."""

from typing import NamedTuple

from pyspark.sql import DataFrame

from veilspan.operators import logs, messages
from veilspan.operators.numbering import add_row_numbers_by_block
from veilspan.sources import scratch
from veilspan.sources.reports import ReportTables
from veilspan.sources.topics import Topic


class LineOrder(NamedTuple):
    """Sort columns for numbering lines, and a SQL expression for their blocks of 2**14 lines."""

    block: str
    columns: tuple[str, ...]


BY_LINE_ID = LineOrder("shiftright(line_id, 14)", ("line_id",))
BY_FILE = LineOrder(
    "struct(file_name, shiftright(line_no, 14))", ("file_name", "line_no", "line_id")
)


def assign_record_ids(
    lines: DataFrame,
    reports: ReportTables,
    first_id: int,
    order: LineOrder = BY_LINE_ID,
    legacy_durations: bool = False,
) -> tuple[DataFrame, int]:
    """Parse a log once and return its valid sessions in id order, plus the next available id.

    Invalid lines are quarantined in ``bad_lines`` and don't consume an id. The parsed log is
    materialized in plaintext, so call this inside a ``scratch.scope``.
    """
    parsed_df, metrics = scratch.save_with_metrics(
        logs.parse_lines(lines, legacy_durations), n_good="count_if(reason IS NULL)"
    )
    with reports.adding("bad_lines", logs.select_invalid_lines(parsed_df)):
        numbered_df = add_row_numbers_by_block(
            logs.good_lines(parsed_df), *order, "record_id", first_id
        )
    return numbered_df, first_id + metrics["n_good"]


@scratch.scope()
def publish_log(
    lines: DataFrame,
    topic: Topic,
    reports: ReportTables,
    load_id: str,
    first_id: int = 1,
    order: LineOrder = BY_LINE_ID,
    legacy_durations: bool = False,
) -> int:
    """Publish the valid lines, numbered from ``first_id``, and return the next available id."""
    if topic is None:
        raise ValueError("the producer needs a topic to publish to")
    reports = reports.for_load(load_id)
    numbered_df, next_id = assign_record_ids(
        lines, reports, first_id, order, legacy_durations
    )
    topic.publish(
        messages.encode_messages(numbered_df, "line_id"), load_id, in_id_order=True
    )
    return next_id


@scratch.scope()
def replay_log(
    lines: DataFrame,
    topic: Topic,
    reports: ReportTables,
    load_id: str,
    copies: int,
    days_apart: int,
    first_id: int = 1,
    legacy_durations: bool = False,
) -> int:
    """Publish copies of a log at intervals of ``days_apart`` and return the next available id."""
    reports = reports.for_load(load_id)
    numbered_df, next_id = assign_record_ids(
        lines, reports, first_id, BY_LINE_ID, legacy_durations
    )
    n_sessions = next_id - first_id
    shifted_df = logs.replicate_with_time_shift(
        numbered_df, n_sessions, copies, days_apart
    )
    topic.publish(
        messages.encode_messages(shifted_df, "line_id"),
        load_id,
        in_id_order=copies == 1,
    )
    return first_id + copies * n_sessions


def publish_sessions(
    sessions: DataFrame, topic: Topic, reports: ReportTables, load_id: str
) -> None:
    """Publish parsed sessions with their existing ids, quarantining ``unencodable_sessions``."""
    unencodable_df = messages.select_unencodable_sessions(sessions)
    with reports.for_load(load_id).adding("unencodable_sessions", unencodable_df):
        topic.publish(messages.encode_messages(sessions), load_id)
