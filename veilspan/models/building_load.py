"""Forecasting and anomaly detection for hourly building occupancy."""

from pyspark.sql import DataFrame

from veilspan.domain import TimeDomain
from veilspan.functions.times import hour_start
from veilspan.operators.frames import aggregate
from veilspan.operators.minutes import (
    DAY,
    DAYS_PER_WEEK,
    HOURS_PER_DAY,
    explode_by_hour,
)
from veilspan.operators.sessions import join_buildings

_SATURDAY = 5


def building_occupancy(sessions: DataFrame, directory: DataFrame) -> DataFrame:
    """Count distinct devices as ``people`` per ``building`` and ``hour``, omitting empty hours."""
    hourly_sessions = explode_by_hour(
        join_buildings(sessions, directory), "building", "mac_address"
    )
    return aggregate(
        hourly_sessions, ["building", "hour"], people="count(DISTINCT mac_address)"
    )


def detect_occupancy_anomalies(
    sessions: DataFrame,
    directory: DataFrame,
    domain: TimeDomain,
    min_people: int = 5,
    factor: float = 2,
) -> DataFrame:
    """Return hours with occupancy above ``factor`` times the past week's maximum for that hour."""
    past_week_window = (
        f"OVER (PARTITION BY building, hour % {HOURS_PER_DAY} ORDER BY {DAY}"
        f" RANGE BETWEEN {DAYS_PER_WEEK} PRECEDING AND 1 PRECEDING)"
    )
    with_baseline = building_occupancy(sessions, directory).selectExpr(
        "*", f"coalesce(max(people) {past_week_window}, 0) AS baseline"
    )
    anomalies = with_baseline.filter(
        f"{DAY} >= {DAYS_PER_WEEK} AND people >= {min_people} AND people > {factor} * baseline"
    )
    return anomalies.selectExpr(
        "building", f"{hour_start('hour', domain)} AS hour_start", "people", "baseline"
    )


def forecast_occupancy(
    sessions: DataFrame,
    directory: DataFrame,
    domain: TimeDomain,
    history_weeks: int = 3,
) -> DataFrame:
    """Return each building's ``predicted`` and ``actual`` occupancy for the week after the history.

    The prediction is a trimmed mean of the same hour on all past days of the same type (weekday or
    weekend). The highest and lowest values are dropped so a single event or closure cannot skew it.
    """
    if history_weeks < 2:
        raise ValueError("the forecast needs at least two weeks of history")
    history = range(history_weeks * DAYS_PER_WEEK)
    horizon = range(history.stop, history.stop + DAYS_PER_WEEK)

    def get_same_type_days(day: int, candidates: range) -> list[int]:
        is_weekend = {
            i: (domain.first_day.weekday() + i) % 7 >= _SATURDAY for i in range(7)
        }
        return [
            other
            for other in candidates
            if is_weekend[other % 7] == is_weekend[day % 7]
        ]

    target_days = [get_same_type_days(day, horizon) for day in history] + [
        [day] for day in horizon
    ]
    target_arrays = ", ".join(
        f"array({', '.join(map(str, days))})" for days in target_days
    )
    observed = (
        building_occupancy(sessions, directory)
        .filter(f"{DAY} < {horizon.stop}")
        .selectExpr("*", f"explode(array({target_arrays})[int({DAY})]) AS target_day")
        .selectExpr(
            "building",
            f"{HOURS_PER_DAY} * target_day + hour % {HOURS_PER_DAY} AS hour",
            f"IF({DAY} < {horizon.start}, people, NULL) AS past",
            f"IF({DAY} < {horizon.start}, NULL, people) AS actual",
        )
    )
    hours_expr = f"sequence({HOURS_PER_DAY * horizon.start}L, {HOURS_PER_DAY * horizon.stop - 1}L)"
    buildings = (
        directory.filter("building IS NOT NULL").selectExpr("building").distinct()
    )
    building_hours = buildings.selectExpr("building", f"explode({hours_expr}) AS hour")

    history_day_counts = ", ".join(
        str(len(get_same_type_days(day, history))) for day in horizon
    )
    n_days = f"array({history_day_counts})[int({DAY} - {horizon.start})]"
    # A missing row means zero occupancy for that hour, which makes the minimum 0.
    min_occupancy = f"IF(count(past) = {n_days}, min(past), 0)"
    forecast = aggregate(
        observed.unionByName(building_hours, allowMissingColumns=True),
        ["building", "hour"],
        actual="coalesce(max(actual), 0)",
        predicted=f"coalesce(sum(past) - max(past) - {min_occupancy}, 0) / ({n_days} - 2)",
    )
    return forecast.selectExpr(
        "building", f"{hour_start('hour', domain)} AS hour_start", "actual", "predicted"
    )
