"""Device mobility analytics over the parsed sessions on the trusted side."""

from pyspark.sql import DataFrame, SparkSession

from veilspan.operators import companions, movement, roaming
from veilspan.plans.workspace import ENV_SETTINGS, Settings, Workspace
from veilspan.sources import scratch


def building_visits(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = ENV_SETTINGS,
    max_gap_s: int = 900,
) -> DataFrame:
    """Merge each device's sessions in a building into visits."""
    workspace = Workspace(spark, data_dir, settings)
    return movement.building_visits(
        workspace.valid_sessions(), workspace.table("access_points"), max_gap_s
    )


def daily_attendance(
    spark: SparkSession, data_dir: str, settings: Settings = ENV_SETTINGS
) -> DataFrame:
    """Summarize each device-day: first and last seen, minutes on site and days since last visit."""
    workspace = Workspace(spark, data_dir, settings)
    return movement.daily_attendance(workspace.valid_sessions(), workspace.domain)


def approx_stay_quantiles(
    spark: SparkSession, data_dir: str, settings: Settings = ENV_SETTINGS
) -> DataFrame:
    """Compute approximate dwell time quantiles per access point."""
    return movement.stay_quantiles(
        Workspace(spark, data_dir, settings).valid_sessions()
    )


def resolve_overlapping_sessions(
    spark: SparkSession, data_dir: str, settings: Settings = ENV_SETTINGS
) -> DataFrame:
    """Truncate stale sessions so that a device is at one access point at a time."""
    return movement.resolve_overlaps(
        Workspace(spark, data_dir, settings).valid_sessions()
    )


def roaming_flows(
    spark: SparkSession, data_dir: str, settings: Settings = ENV_SETTINGS
) -> DataFrame:
    """Count device transitions between access points."""
    return roaming.roaming_flows(Workspace(spark, data_dir, settings).valid_sessions())


@scratch.result_only
def roaming_zones(
    spark: SparkSession, data_dir: str, settings: Settings = ENV_SETTINGS
) -> DataFrame:
    """Group access points into zones based on roaming transitions, without a floor plan."""
    return roaming.roaming_zones(Workspace(spark, data_dir, settings).valid_sessions())


@scratch.result_only
def access_point_rank(
    spark: SparkSession, data_dir: str, settings: Settings = ENV_SETTINGS
) -> DataFrame:
    """Rank access points by centrality in the roaming graph."""
    return roaming.rank_access_points(
        Workspace(spark, data_dir, settings).valid_sessions()
    )


@scratch.result_only
def group_devices_into_people(
    spark: SparkSession, data_dir: str, settings: Settings = ENV_SETTINGS
) -> DataFrame:
    """Group devices that move together so that their owner is counted once."""
    return companions.group_devices(
        Workspace(spark, data_dir, settings).valid_sessions()
    )
