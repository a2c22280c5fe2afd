"""Forecasting, anomaly detection and clustering."""

from pyspark.sql import DataFrame, SparkSession

from veilspan.models import building_load, next_place, profiles, rhythms
from veilspan.operators.logs import SECONDS_PER_DAY
from veilspan.plans.workspace import ENV_SETTINGS, Settings, Workspace


def forecast_occupancy(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = ENV_SETTINGS,
    history_weeks: int = 3,
) -> DataFrame:
    """Forecast a week of hourly occupancy for each building from the domain's first weeks."""
    workspace = Workspace(spark, data_dir, settings)
    sessions_df = workspace.valid_sessions()
    access_points_df = workspace.table("access_points")
    return building_load.forecast_occupancy(
        sessions_df, access_points_df, workspace.domain, history_weeks
    )


def occupancy_anomalies(
    spark: SparkSession, data_dir: str, settings: Settings = ENV_SETTINGS
) -> DataFrame:
    """Flag the hours in which a building's occupancy is far above the previous week's."""
    workspace = Workspace(spark, data_dir, settings)
    sessions_df = workspace.valid_sessions()
    access_points_df = workspace.table("access_points")
    return building_load.detect_occupancy_anomalies(
        sessions_df, access_points_df, workspace.domain
    )


def cluster_access_points(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = ENV_SETTINGS,
    k: int = 5,
    max_iterations: int = 300,
) -> DataFrame:
    """Cluster access points by daily usage pattern to distinguish offices, canteens and residences."""
    workspace = Workspace(spark, data_dir, settings)
    sessions_df = workspace.valid_sessions()
    access_points_df = workspace.table("access_points")
    return rhythms.cluster_access_points(
        sessions_df, access_points_df, k, max_iterations
    )


def infer_device_profile(
    spark: SparkSession, data_dir: str, settings: Settings = ENV_SETTINGS
) -> DataFrame:
    """Infer each device's user type from its usage patterns to show what hashed logs reveal."""
    workspace = Workspace(spark, data_dir, settings)
    return profiles.infer_profiles(workspace.valid_sessions(), workspace.domain)


def predict_next_access_point(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = ENV_SETTINGS,
    history_days: int = 21,
) -> DataFrame:
    """Predict each roaming device's next access point, training on the first ``history_days``."""
    workspace = Workspace(spark, data_dir, settings)
    training_cutoff_s = workspace.domain.epoch_s + history_days * SECONDS_PER_DAY
    return next_place.predict_next_places(workspace.valid_sessions(), training_cutoff_s)
