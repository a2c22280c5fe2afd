"""Leakage analysis for the encrypted store and the hashed log."""

from pyspark.sql import DataFrame, SparkSession

from veilspan.operators import leakage, movement, token_order
from veilspan.plans.workspace import ENV_SETTINGS, Settings, Workspace
from veilspan.sources import scratch


def ciphertext_frequency_leakage(
    spark: SparkSession, data_dir: str, settings: Settings = ENV_SETTINGS
) -> DataFrame:
    """Measure the frequency leakage of each deterministically encrypted column."""
    return leakage.measure_frequency_leakage(
        Workspace(spark, data_dir, settings).stored()
    )


def approx_heavy_ciphertexts(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = ENV_SETTINGS,
    one_in: int = 200,
) -> DataFrame:
    """Find heavy hitters, such as placeholders, among device and access point ciphertexts."""
    workspace = Workspace(spark, data_dir, settings)
    return leakage.find_frequent_ciphertexts(
        workspace.table("encrypted_sessions"), one_in
    )


def frequency_attack_audit(
    spark: SparkSession, data_dir: str, settings: Settings = ENV_SETTINGS
) -> DataFrame:
    """Test which encrypted access points frequency analysis can identify using an auxiliary log."""
    workspace = Workspace(spark, data_dir, settings)
    stored_df = workspace.table("encrypted_sessions")
    return leakage.frequency_attack(
        stored_df, workspace.valid_sessions(), workspace.keys.store
    )


def depth_profile_leakage(
    spark: SparkSession, data_dir: str, settings: Settings = ENV_SETTINGS
) -> DataFrame:
    """Measure how precisely plaintext node depths reveal a session's duration."""
    workspace = Workspace(spark, data_dir, settings)
    return leakage.lengths_by_depth_profile(
        workspace.stored(), workspace.keys.store, workspace.domain
    )


@scratch.result_only
def linkable_token_groups(
    spark: SparkSession, data_dir: str, settings: Settings = ENV_SETTINGS
) -> DataFrame:
    """Find the tokens that the store can link into time ranges through co-occurrence."""
    return leakage.find_linkable_tokens(Workspace(spark, data_dir, settings).stored())


def token_order_recovery(
    spark: SparkSession, data_dir: str, settings: Settings = ENV_SETTINGS
) -> DataFrame:
    """Measure how much of the tokens' time order the store could recover from each signal."""
    workspace = Workspace(spark, data_dir, settings)
    return token_order.score_order_recovery(
        workspace.stored(), workspace.scheme.token_map
    )


def trajectory_uniqueness(
    spark: SparkSession, data_dir: str, settings: Settings = ENV_SETTINGS
) -> DataFrame:
    """Measure the re-identification risk of hashed devices from their top two locations."""
    return movement.trajectory_uniqueness(
        Workspace(spark, data_dir, settings).valid_sessions()
    )


def access_pattern_leakage(
    spark: SparkSession, data_dir: str, settings: Settings = ENV_SETTINGS
) -> DataFrame:
    """Measure how precisely the store can group and date its rows from query access patterns."""
    workspace = Workspace(spark, data_dir, settings)
    return leakage.group_by_access_pattern(
        workspace.stored(), workspace.table("range_queries"), workspace.scheme
    )
