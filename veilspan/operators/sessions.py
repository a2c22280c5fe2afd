"""Session validation and conversion to minute intervals.

A session's time bounds are ``start_s`` and ``end_s`` in Unix seconds, plus the inclusive minute
range from ``first_minute`` to ``last_minute``.
"""

from pyspark.sql import DataFrame

from veilspan.domain import TimeDomain
from veilspan.functions.cipher import contains_pad_char
from veilspan.functions.rules import first_violated_rule, all_rules_pass
from veilspan.functions.times import to_minute_offset
from veilspan.operators.frames import repartition_if_large, with_columns
from veilspan.operators.skew import Lookup

# The natural key of a session, independent of its record id.
STAY_COLUMNS = ("mac_address", "access_point", "start_s", "end_s")

_START = "unix_seconds(association_time)"


def build_validation_rules(domain: TimeDomain) -> dict[str, str]:
    """Map each rejection reason to its SQL failure condition, in evaluation order."""
    return {
        "missing_field": (
            "mac_address IS NULL OR mac_address = '' OR access_point IS NULL OR access_point = ''"
            " OR association_time IS NULL OR duration_s IS NULL"
        ),
        "pad_character": f"{contains_pad_char('mac_address')} OR {contains_pad_char('access_point')}",
        "negative_duration": "duration_s < 0",
        "before_epoch": f"association_time < timestamp_seconds({domain.epoch_s}L)",
        # Avoid computing start + duration, which could overflow on a corrupt duration.
        "past_horizon": f"duration_s >= {domain.horizon_s}L - {_START}",
    }


def _build_placement_columns(domain: TimeDomain) -> dict[str, str]:
    end = f"({_START} + duration_s)"
    return {
        "start_s": _START,
        "end_s": end,
        "first_minute": to_minute_offset(_START, domain),
        "last_minute": to_minute_offset(end, domain),
    }


def place_sessions(sessions: DataFrame, domain: TimeDomain) -> DataFrame:
    """Add time bounds to valid sessions and a rejection ``reason`` to invalid ones."""
    validated = sessions.selectExpr(
        "*", f"{first_violated_rule(build_validation_rules(domain))} AS reason"
    )
    time_bounds = {
        name: f"IF(reason IS NULL, {sql}, NULL)"
        for name, sql in _build_placement_columns(domain).items()
    }
    return with_columns(validated, **time_bounds)


def valid_sessions(sessions: DataFrame, domain: TimeDomain) -> DataFrame:
    """Return the sessions that pass validation, with their time bounds."""
    return with_columns(
        sessions.filter(all_rules_pass(build_validation_rules(domain))),
        **_build_placement_columns(domain),
    )


def select_invalid_sessions(sessions: DataFrame, domain: TimeDomain) -> DataFrame:
    """Return the invalid sessions with their original columns and rejection ``reason``."""
    invalid = place_sessions(sessions, domain).filter("reason IS NOT NULL")
    return invalid.selectExpr(*sessions.columns, "reason")


def partition_records(sessions: DataFrame, domain: TimeDomain) -> DataFrame:
    """Select the session columns to store, range-partitioning large inputs by record id.

    Each task then gets a contiguous id range that it can sort into partition directories.
    """
    records = repartition_if_large(
        sessions.select("record_id", *STAY_COLUMNS),
        "record_id",
        *STAY_COLUMNS,
        by_range=True,
    )
    return with_minutes(records, domain)


def with_minutes(sessions: DataFrame, domain: TimeDomain) -> DataFrame:
    """Add ``first_minute`` and ``last_minute``, derived from ``start_s`` and ``end_s``."""
    first = to_minute_offset("start_s", domain)
    last = to_minute_offset("end_s", domain)
    return with_columns(sessions, first_minute=first, last_minute=last)


def join_buildings(sessions: DataFrame, directory: DataFrame) -> DataFrame:
    """Add ``building`` from the access point directory, dropping sessions that have none."""
    buildings = directory.filter("building IS NOT NULL").selectExpr(
        "access_point", "building"
    )
    return Lookup.measure(buildings).join(sessions, ["access_point"])
