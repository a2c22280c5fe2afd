"""Integrity and reconciliation checks for the encrypted store."""

from pyspark.sql import DataFrame, SparkSession

from veilspan.operators import integrity, sealed_audit
from veilspan.plans.workspace import ENV_SETTINGS, Settings, Workspace


def audit_store_integrity(
    spark: SparkSession, data_dir: str, settings: Settings = ENV_SETTINGS
) -> DataFrame:
    """Find rows that fail to decrypt or whose index doesn't match their encrypted interval."""
    workspace = Workspace(spark, data_dir, settings)
    corrupt_df = integrity.find_corrupt_rows(workspace.stored(), workspace.scheme)
    return corrupt_df.selectExpr("record_id", "finding", "n_missing", "n_extra")


def audit_sealed_store(
    spark: SparkSession, data_dir: str, settings: Settings = ENV_SETTINGS
) -> DataFrame:
    """Find sealed values that were modified or moved, and tags and tokens that don't match them."""
    workspace = Workspace(spark, data_dir, settings)
    keys = workspace.text_seal_keys
    return sealed_audit.find_tampered_fields(
        workspace.spread("sealed_sessions"), keys, workspace.domain
    )


def record_id_gaps(
    spark: SparkSession, data_dir: str, settings: Settings = ENV_SETTINGS
) -> DataFrame:
    """Find the ranges of record ids that are missing from the store."""
    return integrity.find_id_gaps(
        Workspace(spark, data_dir, settings).table("encrypted_sessions")
    )


def reconcile_topic_with_store(
    spark: SparkSession, data_dir: str, settings: Settings = ENV_SETTINGS
) -> DataFrame:
    """Reconcile valid messages against the store to identify records that need reloading."""
    workspace = Workspace(spark, data_dir, settings)
    return integrity.reconcile(
        workspace.valid_messages(),
        workspace.stored(),
        workspace.keys.store,
        workspace.domain,
    )


def record_id_conflicts(
    spark: SparkSession, data_dir: str, settings: Settings = ENV_SETTINGS
) -> DataFrame:
    """Find record ids shared by different sessions, which deduplicating by id would hide."""
    workspace = Workspace(spark, data_dir, settings)
    messages_df = workspace.valid_messages()
    return integrity.find_id_conflicts(
        messages_df, workspace.stored(), workspace.keys.store, workspace.domain
    )
