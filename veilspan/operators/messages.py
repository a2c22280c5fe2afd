"""Encode and decode session messages: 15 unescaped, tab-separated fields, keyed by device."""

from pyspark.sql import DataFrame

from veilspan.domain import TimeDomain
from veilspan.functions.rules import first_violated_rule, all_rules_pass
from veilspan.functions.times import parse_utc_text, format_utc_text
from veilspan.operators.frames import with_columns_evaluated_once
from veilspan.operators.logs import TEXT_FIELDS
from veilspan.operators.sessions import build_validation_rules, valid_sessions
from veilspan.sources.schemas import MESSAGE_FIELDS, MESSAGE_SCHEMA

_ENCODING_RULES = {
    "missing_field": "association_time IS NULL OR duration_s IS NULL",
    "tab_in_field": rf"contains(concat_ws('', {', '.join(TEXT_FIELDS)}), '\t')",
}
_FORMAT_RULES = {
    "malformed": "association_time IS NULL OR duration_s IS NULL OR record_id IS NULL"
}


def encode_messages(sessions_df: DataFrame, *extra_columns: str) -> DataFrame:
    """Return ``extra_columns`` and ``record_id, msg_key, msg_value`` for each encodable session."""
    field_exprs = {name: f"coalesce({name}, '')" for name in TEXT_FIELDS} | {
        "association_time": format_utc_text("unix_seconds(association_time)"),
        "duration_s": "string(duration_s)",
        "record_id": "string(record_id)",
    }
    return sessions_df.filter(all_rules_pass(_ENCODING_RULES)).selectExpr(
        *extra_columns,
        "record_id",
        f"{field_exprs['mac_address']} AS msg_key",
        rf"concat_ws('\t', {', '.join(field_exprs[name] for name in MESSAGE_FIELDS)}) AS msg_value",
    )


def select_unencodable_sessions(sessions_df: DataFrame) -> DataFrame:
    """Return the sessions that ``encode_messages`` filters out, each with its ``reason``."""
    validated_df = sessions_df.selectExpr(
        "*", f"{first_violated_rule(_ENCODING_RULES)} AS reason"
    )
    return validated_df.filter("reason IS NOT NULL")


def decode_messages(messages_df: DataFrame) -> DataFrame:
    """Add the 15 typed fields to every message; missing or malformed fields are null."""
    split_df = with_columns_evaluated_once(
        messages_df, parts=rf"split(msg_value, '\t', {len(MESSAGE_FIELDS) + 1})"
    )
    field_exprs = {
        name: f"get(parts, {index})" for index, name in enumerate(MESSAGE_FIELDS)
    }
    typed_df = with_columns_evaluated_once(
        split_df,
        association_time=f"timestamp_seconds({parse_utc_text(field_exprs['association_time'])})",
        duration_s=_parse_integer(field_exprs["duration_s"]),
        record_id=_parse_integer(field_exprs["record_id"]),
    )
    select_exprs = (
        f"{field_exprs[name]} AS {name}" if name in TEXT_FIELDS else name
        for name in MESSAGE_FIELDS
    )
    return typed_df.selectExpr(*MESSAGE_SCHEMA, *select_exprs)


def _parse_integer(text: str) -> str:
    return rf"IF({text} RLIKE r'\A-?\d{{1,18}}\z', bigint({text}), NULL)"


def select_well_formed_messages(decoded_df: DataFrame) -> DataFrame:
    """Return the decoded messages whose time, duration and record id all parsed successfully."""
    return decoded_df.filter(all_rules_pass(_FORMAT_RULES))


def select_malformed_messages(decoded_df: DataFrame) -> DataFrame:
    """Return the raw messages whose time, duration or record id failed to parse."""
    return decoded_df.filter(_FORMAT_RULES["malformed"]).selectExpr(
        *MESSAGE_SCHEMA, "'malformed' AS reason"
    )


def rejection_reason_sql(domain: TimeDomain) -> str:
    """Return SQL for a decoded message's rejection reason: ``malformed`` or a failed session rule."""
    return first_violated_rule(_FORMAT_RULES | build_validation_rules(domain))


def valid_messages(decoded_df: DataFrame, domain: TimeDomain) -> DataFrame:
    """Return the decoded messages that contain a valid session, with its minute offsets added."""
    return valid_sessions(select_well_formed_messages(decoded_df), domain)


def rejected_messages(decoded_df: DataFrame, domain: TimeDomain) -> DataFrame:
    """Return the raw messages that are malformed or fail validation, each with its ``reason``."""
    validated_df = decoded_df.selectExpr(
        *MESSAGE_SCHEMA, f"{rejection_reason_sql(domain)} AS reason"
    )
    return validated_df.filter("reason IS NOT NULL")
