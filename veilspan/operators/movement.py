"""Device movement analysis over plaintext sessions, run on the trusted side.

A device's sessions are normally sorted in one task, after a single shuffle. A placeholder MAC
address can account for a large share of all rows, so skewed devices are detected first and split
into time slices that are processed by different tasks.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from veilspan.domain import TimeDomain
from veilspan.functions.times import day_date, minute_start
from veilspan.operators.frames import aggregate, estimate_partition_count
from veilspan.operators.minutes import (
    DAY,
    EARLIEST_MINUTE,
    LATEST_MINUTE,
    explode_by_hour,
    merge_minutes,
)
from veilspan.operators.sessions import STAY_COLUMNS, join_buildings
from veilspan.operators.skew import KeySkew, Lookup
from veilspan.sources import scratch

SLICE_SECONDS = 300


def with_next_stay(sessions: DataFrame) -> DataFrame:
    """Deduplicate stays and add the device's ``next`` stay, or null if there is none.

    Stays are ordered by start, end and access point. Each time slice of a skewed device gets a copy
    of the following slice's first stay, so that ``lead`` works across slice boundaries.
    """
    stays = sessions.selectExpr(*STAY_COLUMNS)
    stay_struct = "struct(start_s, end_s, access_point)"
    skew = KeySkew(stays, ["mac_address"])
    sliced = stays.filter(f"NOT {skew.is_crowded}").selectExpr(
        "*", "0L AS slice", "false AS borrowed"
    )
    if skew.splits:
        skewed_stays = stays.filter(skew.is_crowded).distinct()
        skewed_slices = skewed_stays.selectExpr(
            "*", f"start_s div {SLICE_SECONDS} AS slice", "false AS borrowed"
        )
        boundary_stays = aggregate(
            skewed_slices, ["mac_address", "slice"], head=f"min({stay_struct})"
        ).selectExpr(
            "mac_address",
            "head.*",
            "lag(slice) OVER (PARTITION BY mac_address ORDER BY slice) AS slice",
            "true AS borrowed",
        )
        sliced = sliced.unionByName(skewed_slices).unionByName(
            boundary_stays.filter("slice IS NOT NULL")
        )
    window = (
        "OVER (PARTITION BY mac_address, slice ORDER BY start_s, end_s, access_point)"
    )
    paired = sliced.selectExpr("*", f"lead({stay_struct}) {window} AS next")
    # Among duplicate stays, only the last differs from its successor, so this keeps one copy.
    deduplicated = paired.filter(
        f"NOT borrowed AND next IS DISTINCT FROM {stay_struct}"
    )
    return deduplicated.selectExpr(*STAY_COLUMNS, "next")


def resolve_overlaps(sessions: DataFrame) -> DataFrame:
    """Truncate each stay at the start of the device's next one, so that its stays never overlap."""
    resolved_end = "least(end_s, next.start_s)"
    return with_next_stay(sessions).selectExpr(
        "mac_address",
        "access_point",
        "timestamp_seconds(start_s) AS start_time",
        "timestamp_seconds(end_s) AS end_time",
        f"timestamp_seconds({resolved_end}) AS resolved_end",
        f"end_s - {resolved_end} AS trimmed_s",
    )


def find_moves(sessions: DataFrame, max_gap_s: int = 600) -> DataFrame:
    """Return the stays that are followed within ``max_gap_s`` by one at another access point."""
    is_move = (
        f"next.access_point != access_point AND next.start_s <= end_s + {max_gap_s}"
    )
    stays = with_next_stay(sessions).filter(is_move)
    return stays.selectExpr(
        "mac_address",
        "access_point AS from_ap",
        "start_s",
        "end_s",
        "next.access_point AS to_ap",
        "next.start_s AS arrival_s",
    )


def with_visit_start(
    intervals: DataFrame, keys: Sequence[str], max_gap_s: int
) -> DataFrame:
    """Sessionize intervals at most ``max_gap_s`` apart, adding the visit's start as ``visit_s``.

    All intervals of a key go to one task, so pre-aggregate hot keys with ``visit_bucket_sql``.
    """
    window = f"PARTITION BY {', '.join(keys)} ORDER BY start_s"
    previous_max_end = (
        f"max(end_s) OVER ({window} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    )
    marked = intervals.selectExpr(
        "*", f"IF(start_s <= {previous_max_end} + {max_gap_s}, NULL, start_s) AS opens"
    )
    return marked.selectExpr(
        *intervals.columns, f"max(opens) OVER ({window}) AS visit_s"
    )


def visit_bucket_sql(max_gap_s: int) -> str:
    """Return SQL for a time bucket short enough that all stays starting in it share a visit."""
    return f"start_s div {max_gap_s + 1}"


def building_visits(
    sessions: DataFrame, directory: DataFrame, max_gap_s: int = 900
) -> DataFrame:
    """Merge a device's stays in a building into visits, allowing gaps of up to ``max_gap_s``."""
    visit_keys = ["mac_address", "building"]
    stays = join_buildings(sessions.selectExpr(*STAY_COLUMNS), directory)
    skew = KeySkew(sessions, ["mac_address"])

    def aggregate_visits(labelled_stays: DataFrame) -> DataFrame:
        return aggregate(
            labelled_stays,
            [*visit_keys, "timestamp_seconds(visit_s) AS visit_start"],
            visit_end="timestamp_seconds(max(end_s))",
            n_sessions="count(*)",
            n_access_points="count(DISTINCT access_point)",
        )

    n_partitions = max(
        estimate_partition_count(sessions),
        sessions.sparkSession.sparkContext.defaultParallelism,
    )
    unskewed_stays = (
        stays.filter(f"NOT {skew.is_crowded}")
        .repartition(n_partitions, *visit_keys)
        .distinct()
    )
    visits = aggregate_visits(with_visit_start(unskewed_stays, visit_keys, max_gap_s))
    if not skew.splits:
        return visits

    bucket_keys = [*visit_keys, "cell"]
    skewed_stays = stays.filter(skew.is_crowded).distinct()
    bucketed = scratch.save(
        skewed_stays.selectExpr("*", f"{visit_bucket_sql(max_gap_s)} AS cell")
    )
    intervals = aggregate(
        bucketed, bucket_keys, start_s="min(start_s)", end_s="max(end_s)"
    )
    visit_starts = with_visit_start(intervals, visit_keys, max_gap_s).selectExpr(
        *bucket_keys, "visit_s"
    )
    return visits.unionByName(
        aggregate_visits(Lookup.save(visit_starts).join(bucketed, bucket_keys))
    )


def daily_attendance(sessions: DataFrame, domain: TimeDomain) -> DataFrame:
    """Return first/last seen, distinct minutes and days since last attendance per device and day."""
    attendance = aggregate(
        merge_minutes(explode_by_hour(sessions, "mac_address"), ["mac_address"]),
        ["mac_address", f"{day_date(DAY, domain)} AS day"],
        first_seen=minute_start(f"min({EARLIEST_MINUTE})", domain),
        last_seen=minute_start(f"max({LATEST_MINUTE})", domain),
        n_minutes="sum(bit_count(mask))",
    )
    previous_day = "lag(day) OVER (PARTITION BY mac_address ORDER BY day)"
    return attendance.selectExpr(
        "*", f"datediff(day, {previous_day}) AS days_since_last"
    )


def stay_quantiles(sessions: DataFrame, accuracy: int = 2000) -> DataFrame:
    """Return p50, p90 and p99 stay durations per access point, with rank error up to 1/accuracy."""
    duration_stats = aggregate(
        sessions,
        ["access_point"],
        n_sessions="count(*)",
        quantiles=f"approx_percentile(duration_s, array(0.5, 0.9, 0.99), {accuracy})",
    )
    return duration_stats.selectExpr(
        "access_point",
        "n_sessions",
        "quantiles[0] AS p50_s",
        "quantiles[1] AS p90_s",
        "quantiles[2] AS p99_s",
    )


def trajectory_uniqueness(sessions: DataFrame) -> DataFrame:
    """Return each device's top two access points, and how many devices share the first or both."""
    dwell_times = aggregate(
        sessions.selectExpr(*STAY_COLUMNS).distinct(),
        ["mac_address", "access_point"],
        seconds="sum(end_s - start_s)",
    )
    rank_expr = "row_number() OVER (PARTITION BY mac_address ORDER BY seconds DESC, access_point) AS nth"
    # Valid names are never empty, so '' is a safe join key for a missing second access point.
    devices = scratch.save(
        aggregate(
            dwell_times.selectExpr("*", rank_expr).filter("nth <= 2"),
            ["mac_address"],
            first_place="max(IF(nth = 1, access_point, ''))",
            second_place="max(IF(nth = 2, access_point, ''))",
        )
    )
    pair_keys = ["first_place", "second_place"]
    pair_counts = Lookup.save(aggregate(devices, pair_keys, n_alike_both="count(*)"))
    first_place_counts = aggregate(
        pair_counts.table, ["first_place"], n_alike_first="sum(n_alike_both)"
    )
    with_counts = Lookup(first_place_counts, pair_counts.n_bytes).join(
        pair_counts.join(devices, pair_keys),
        ["first_place"],
        crowding=KeySkew(devices, ["first_place"]),
    )
    return with_counts.selectExpr(
        "mac_address",
        "first_place",
        "nullif(second_place, '') AS second_place",
        "n_alike_first",
        "n_alike_both",
    )
