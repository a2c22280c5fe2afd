"""Measure how the legacy producer's duration parsing distorts the data it stored."""

from pyspark.sql import DataFrame

from veilspan.domain import MINUTES_PER_DAY, TimeDomain
from veilspan.functions.times import day_date
from veilspan.operators import logs
from veilspan.operators.frames import aggregate
from veilspan.operators.sessions import valid_sessions


def find_legacy_rejected_lines(lines_df: DataFrame) -> DataFrame:
    """Return otherwise valid lines whose duration is rejected only by the legacy parser."""
    invalid_df = logs.select_invalid_lines(
        logs.parse_lines(lines_df, legacy_durations=True)
    )
    return invalid_df.filter(f"reason = '{logs.LEGACY_REJECT}'")


def compare_daily_device_counts(lines_df: DataFrame, domain: TimeDomain) -> DataFrame:
    """Count distinct devices per access point and day under correct and legacy duration parsing."""

    def get_daily_visits(legacy: bool) -> DataFrame:
        sessions_df = valid_sessions(
            logs.good_lines(logs.parse_lines(lines_df, legacy)), domain
        )
        days_expr = f"sequence(first_minute div {MINUTES_PER_DAY}, last_minute div {MINUTES_PER_DAY})"
        return sessions_df.selectExpr(
            "access_point",
            "mac_address",
            f"explode({days_expr}) AS day",
            f"{legacy} AS legacy",
        )

    devices_df = aggregate(
        get_daily_visits(False).union(get_daily_visits(True)),
        ["access_point", f"{day_date('day', domain)} AS day", "mac_address"],
        by_truth="bool_or(NOT legacy)",
        by_legacy="bool_or(legacy)",
    )
    count_aggs = {
        "people": "count_if(by_truth)",
        "legacy_people": "count_if(by_legacy)",
    }
    return aggregate(devices_df, ["access_point", "day"], **count_aggs)
