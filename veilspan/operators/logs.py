"""Parse lines of exported CSV files into typed, numbered sessions."""

from pyspark.sql import DataFrame

from veilspan.functions.log_text import (
    parse_legacy_duration,
    parse_log_duration,
    parse_log_time,
    split_raw_fields,
    unquote,
)
from veilspan.functions.rules import first_violated_rule
from veilspan.operators.frames import with_columns, with_columns_evaluated_once
from veilspan.sources.schemas import LOG_FIELDS, LOG_LINE_SCHEMA

SECONDS_PER_DAY = 86400

# Rejection reason for an otherwise valid line whose duration the legacy parser cannot read.
LEGACY_REJECT = "no_legacy_duration"

TEXT_FIELDS = tuple(
    name for name in LOG_FIELDS if name not in ("association_time", "session_duration")
)


def split_lines(lines_df: DataFrame) -> DataFrame:
    """Skip each file's header and add a ``malformed`` flag and the 14 text fields.

    A line is malformed if it has too few fields or invalid quoting; its fields are then null.
    Extra fields are ignored, and values are not trimmed.
    """
    split_df = with_columns_evaluated_once(
        lines_df.filter("line_no != 1"), raw=split_raw_fields("line_text")
    )
    validated_df = with_columns_evaluated_once(
        split_df, whole=f"IF(size(raw) >= {len(LOG_FIELDS)}, raw, NULL)"
    )
    field_exprs = (
        f"{unquote(f'get(whole, {index})')} AS {name}"
        for index, name in enumerate(LOG_FIELDS)
    )
    return validated_df.selectExpr(
        *LOG_LINE_SCHEMA, "whole IS NULL AS malformed", *field_exprs
    )


def parse_lines(lines_df: DataFrame, legacy_durations: bool = False) -> DataFrame:
    """Parse the time and duration of each non-header line and validate the line.

    ``reason`` says why a line can't be published and is null for valid lines. Only invalid lines
    keep their ``line_text``. Tabs are rejected because they would shift the fields of a message.

    ``legacy_durations`` parses durations like the legacy producer, to reproduce the stays it stored.
    """
    parse_duration = parse_legacy_duration if legacy_durations else parse_log_duration
    typed_df = with_columns_evaluated_once(
        split_lines(lines_df),
        start_s=parse_log_time("association_time"),
        duration_s=parse_duration("session_duration"),
        has_tab=rf"contains(line_text, '\t') AND contains(concat({', '.join(LOG_FIELDS)}), '\t')",
    )
    rules = {
        "malformed": "malformed",
        "tab_in_field": "has_tab",
        "bad_time": "start_s IS NULL",
    }
    if legacy_durations:
        is_valid_duration = f"{parse_log_duration('session_duration')} IS NOT NULL"
        rules[LEGACY_REJECT] = f"duration_s IS NULL AND {is_valid_duration}"
    reason_expr = first_violated_rule(rules | {"bad_duration": "duration_s IS NULL"})
    return typed_df.selectExpr(
        "line_id",
        "file_name",
        "line_no",
        f"IF({reason_expr} IS NULL, NULL, line_text) AS line_text",
        f"{reason_expr} AS reason",
        "timestamp_seconds(start_s) AS association_time",
        "duration_s",
        *TEXT_FIELDS,
    )


def good_lines(parsed_df: DataFrame) -> DataFrame:
    """Return the sessions from valid lines, each with its ``line_id``."""
    return parsed_df.filter("reason IS NULL").drop("line_text", "reason")


def select_invalid_lines(parsed_df: DataFrame) -> DataFrame:
    """Return the raw invalid lines, each with its rejection ``reason``."""
    return parsed_df.filter("reason IS NOT NULL").selectExpr(*LOG_LINE_SCHEMA, "reason")


def replicate_with_time_shift(
    sessions_df: DataFrame, n_sessions: int, n_copies: int, days_apart: int
) -> DataFrame:
    """Replicate a trace, shifting each copy ``days_apart`` days later than the previous one.

    ``sessions_df`` must have ``n_sessions`` consecutive record ids; each copy continues the sequence.
    """
    if n_copies < 1:
        raise ValueError("at least one copy is needed")
    shift_seconds = f"copy_no * {days_apart * SECONDS_PER_DAY}L"
    return with_columns(
        sessions_df.selectExpr("*", f"explode(sequence(0, {n_copies - 1})) AS copy_no"),
        record_id=f"record_id + copy_no * {n_sessions}L",
        association_time=f"timestamp_seconds(unix_seconds(association_time) + {shift_seconds})",
    )
