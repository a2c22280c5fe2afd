"""Plans for viewing the store in encrypted or decrypted form."""

from pyspark.sql import DataFrame, SparkSession

from veilspan.operators import encryption, search, store_side
from veilspan.plans.workspace import ENV_SETTINGS, Settings, Workspace


def preview_encrypted(
    spark: SparkSession, data_dir: str, settings: Settings = ENV_SETTINGS, n: int = 2
) -> DataFrame:
    """Return the first ``n`` rows exactly as they appear in the untrusted store."""
    workspace = Workspace(spark, data_dir, settings)
    return store_side.take_first_rows(workspace.table("encrypted_sessions"), n)


def preview_decrypted(
    spark: SparkSession, data_dir: str, settings: Settings = ENV_SETTINGS, n: int = 20
) -> DataFrame:
    """Decrypt the first rows of the store and return one row per record ID."""
    workspace = Workspace(spark, data_dir, settings)
    return search.preview_decrypted(
        workspace.table("encrypted_sessions"), workspace.keys.store, n
    )


def decrypt_sessions(
    spark: SparkSession, data_dir: str, settings: Settings = ENV_SETTINGS
) -> DataFrame:
    """Decrypt the entire store into typed sessions, flagging corrupt rows."""
    workspace = Workspace(spark, data_dir, settings)
    return encryption.decrypt_sessions(
        workspace.stored(), workspace.keys.store, workspace.domain
    ).selectExpr(
        "record_id",
        "mac_address",
        "access_point",
        "timestamp_seconds(start_s) AS start_time",
        "timestamp_seconds(end_s) AS end_time",
        "readable",
    )
