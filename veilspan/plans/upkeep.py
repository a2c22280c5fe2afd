"""Store maintenance plans: retention, erasure, repair and key rotation."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from veilspan.functions.times import minute_start
from veilspan.jobs import maintenance
from veilspan.jobs.upkeep import StoreMaintainer
from veilspan.operators.frames import aggregate, estimate_partition_count
from veilspan.plans.workspace import ENV_SETTINGS, Settings, Workspace

SAMPLE_CUTOFF = datetime(2015, 10, 20, tzinfo=UTC)


def dedup_records(
    spark: SparkSession, data_dir: str, settings: Settings = ENV_SETTINGS
) -> DataFrame:
    """Deduplicate the store by record ID, distinguishing replayed records from reused IDs."""
    workspace = Workspace(spark, data_dir, settings)
    store = workspace.new_store(n_rows="bigint", n_versions="bigint")
    maintenance.dedup_records(workspace.table("encrypted_sessions"), store)
    return store.read_with_notes()


def erase_devices(
    spark: SparkSession, data_dir: str, settings: Settings = ENV_SETTINGS
) -> DataFrame:
    """Delete the sessions of opted-out devices without decrypting the store."""
    workspace = Workspace(spark, data_dir, settings)
    store = workspace.copy_of_store()
    maintenance.erase_devices(
        store,
        workspace.table("device_optouts"),
        workspace.keys.store,
        workspace.reports,
    )
    return store.read()


def expire_old_records(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = ENV_SETTINGS,
    cutoff: datetime = SAMPLE_CUTOFF,
) -> DataFrame:
    """Delete records that ended before ``cutoff`` using only tokens, and flag undatable rows."""
    workspace = Workspace(spark, data_dir, settings)
    store = workspace.copy_of_store(undated="boolean")
    maintenance.expire_records(
        store, workspace.scheme.token_map, cutoff, workspace.reports
    )
    return store.read_with_notes()


def store_upkeep_cycle(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = ENV_SETTINGS,
    first_run_at: datetime = datetime(2015, 10, 21, tzinfo=UTC),
    first_cutoff: datetime = datetime(2015, 10, 17, tzinfo=UTC),
    second_cutoff: datetime = SAMPLE_CUTOFF,
) -> DataFrame:
    """Run maintenance twice on a live store and return store and index counts per record ID.

    The first run processes the messages and opt-outs from before ``first_run_at``, and the second
    processes the rest.
    """
    workspace = Workspace(spark, data_dir, settings)
    store = workspace.copy_of_store()
    index = workspace.token_index()
    maintainer = StoreMaintainer(
        workspace.encryptor(store).prepared(), index, workspace.output("opt_outs")
    )
    messages = workspace.spread("session_messages")
    opt_outs = workspace.table("device_optouts")
    split_time = minute_start(
        str(workspace.domain.minute_at(first_run_at)), workspace.domain
    )
    for run_id, op, cutoff in (
        ("first", "<", first_cutoff),
        ("second", ">=", second_cutoff),
    ):
        batch_df = messages.filter(f"sent_at {op} {split_time}")
        maintainer.run(
            batch_df, opt_outs.filter(f"requested_at {op} {split_time}"), cutoff, run_id
        )
    record_ids = store.read().select("record_id")
    postings = index.read().drop("c1", "c2", "bucket")
    combined_df = record_ids.unionByName(postings, allowMissingColumns=True)
    return aggregate(
        combined_df.repartition(estimate_partition_count(record_ids), "record_id"),
        ["record_id"],
        n_rows="count_if(token IS NULL)",
        n_tokens="count(DISTINCT token)",
        n_entries="coalesce(sum(n_entries), 0)",
    )


def repair_time_index(
    spark: SparkSession, data_dir: str, settings: Settings = ENV_SETTINGS
) -> DataFrame:
    """Rebuild corrupt token lists from the encrypted intervals so the rows are searchable again."""
    workspace = Workspace(spark, data_dir, settings)
    store = workspace.copy_of_store(repaired="boolean")
    maintenance.repair_time_index(store, workspace.scheme, workspace.reports)
    return store.read_with_notes()


def sort_token_lists(
    spark: SparkSession, data_dir: str, settings: Settings = ENV_SETTINGS
) -> DataFrame:
    """Sort token lists that older loads wrote chronologically, which leaks the tokens' order."""
    store = Workspace(spark, data_dir, settings).copy_of_store(reordered="boolean")
    maintenance.sort_token_lists(store)
    return store.read_with_notes()


def rotate_encryption_key(
    spark: SparkSession, data_dir: str, settings: Settings = ENV_SETTINGS
) -> DataFrame:
    """Re-encrypt the entire store with the keyring's next key."""
    workspace = Workspace(spark, data_dir, settings)
    store = workspace.new_store()
    old_key = workspace.keys.store
    new_key = workspace.keys.next_store
    maintenance.rotate_key(
        workspace.stored(), store, old_key, new_key, workspace.domain, workspace.reports
    )
    return store.read()


def rotate_token_map(
    spark: SparkSession, data_dir: str, settings: Settings = ENV_SETTINGS
) -> DataFrame:
    """Write a new key-derived token map and remap every stored token to it."""
    workspace = Workspace(spark, data_dir, settings)
    store = workspace.new_store(n_dropped="bigint")
    map_path = workspace.output("token_map")
    old_map = workspace.scheme.token_map
    token_key = workspace.keys.seal.tokens
    maintenance.rotate_token_map(
        workspace.stored(), store, old_map, token_key, map_path
    )
    return store.read_with_notes().selectExpr("record_id", "c3", "n_dropped")
