"""Occupancy metrics for facility management and public release."""

from pyspark.sql import DataFrame, SparkSession

from veilspan.operators import occupancy, releases
from veilspan.plans.workspace import ENV_SETTINGS, Settings, Workspace
from veilspan.sources.tables import write_table


def hourly_occupancy(
    spark: SparkSession, data_dir: str, settings: Settings = ENV_SETTINGS
) -> DataFrame:
    """Count devices and device-minutes per access point and hour."""
    workspace = Workspace(spark, data_dir, settings)
    return occupancy.hourly_occupancy(workspace.stored(), workspace.scheme)


def peak_occupancy(
    spark: SparkSession, data_dir: str, settings: Settings = ENV_SETTINGS
) -> DataFrame:
    """Find each building's daily peak of concurrent devices and when it was reached."""
    workspace = Workspace(spark, data_dir, settings)
    return occupancy.peak_occupancy(
        workspace.stored(), workspace.table("access_points"), workspace.scheme
    )


def busiest_access_points(
    spark: SparkSession, data_dir: str, settings: Settings = ENV_SETTINGS, top: int = 10
) -> DataFrame:
    """Rank the busiest access points of each day."""
    workspace = Workspace(spark, data_dir, settings)
    return occupancy.busiest_access_points(workspace.stored(), workspace.scheme, top)


def vacant_periods(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = ENV_SETTINGS,
    min_minutes: int = 60,
) -> DataFrame:
    """Find each floor's vacant periods, for heating, lighting and cleaning schedules."""
    workspace = Workspace(spark, data_dir, settings)
    access_points_df = workspace.table("access_points")
    return occupancy.vacant_periods(
        workspace.stored(), access_points_df, workspace.scheme, min_minutes
    )


def approx_people_count(
    spark: SparkSession, data_dir: str, settings: Settings = ENV_SETTINGS
) -> DataFrame:
    """Write ``daily_sketches`` and estimate distinct visitors per building by day, week and overall."""
    workspace = Workspace(spark, data_dir, settings)
    access_points_df = workspace.table("access_points")
    sketches_df = occupancy.daily_visitor_sketches(
        workspace.stored(), access_points_df, workspace.scheme
    )
    saved_sketches_df = write_table(sketches_df, workspace.output("daily_sketches"))
    return occupancy.estimate_visitors(saved_sketches_df, workspace.domain)


def suppressed_occupancy_release(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = ENV_SETTINGS,
    min_people: int = 5,
) -> DataFrame:
    """Write a ``release`` of hourly counts with small-cell suppression."""
    workspace = Workspace(spark, data_dir, settings)
    access_points_df = workspace.table("access_points")
    release_df = releases.suppressed_occupancy(
        workspace.stored(), access_points_df, workspace.scheme, min_people
    )
    return write_table(release_df, workspace.output("release"))


def noisy_occupancy_release(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = ENV_SETTINGS,
    epsilon: float = 1.0,
) -> DataFrame:
    """Write a ``release`` of daily counts with noise added for device-level differential privacy."""
    workspace = Workspace(spark, data_dir, settings)
    release_df = releases.noisy_occupancy(
        workspace.stored(),
        workspace.table("access_points"),
        workspace.scheme,
        workspace.keys.noise,
        epsilon,
    )
    return write_table(release_df, workspace.output("release"))
