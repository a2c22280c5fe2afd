"""Maintenance jobs that rewrite a store.

Each job replaces the store's contents atomically, so an interrupted job leaves the store unchanged
and is safe to retry. Readers of a file-based store never see replaced rows, but files from earlier
runs remain until their owner deletes them. They are listed in the ``retired_folders`` report, and
erasure and expiry are not complete until they have been deleted.
"""

import logging
from datetime import datetime
from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession

from veilspan.domain import TimeDomain
from veilspan.functions.literals import literal
from veilspan.keys import SealKeys
from veilspan.operators import integrity, sealed, store_side
from veilspan.operators.encryption import EncryptionScheme, encrypt_columns, rekey
from veilspan.operators.frames import (
    aggregate,
    compute_content_digest,
    spread,
    with_columns,
)
from veilspan.operators.skew import Lookup
from veilspan.operators.token_map import TokenMap
from veilspan.sources import scratch
from veilspan.sources.reports import ReportTables
from veilspan.sources.schemas import STORE_SCHEMA
from veilspan.sources.stores import SealedStore, Store, bind_domain, check_domain
from veilspan.sources.tables import ParquetTable, write_table


def rewrite(store: Store, df: DataFrame, reports: ReportTables) -> None:
    """Overwrite the store and report the retired folders that its owner must delete."""
    store.replace(df)
    report_retired(df.sparkSession, reports, store)


def report_retired(
    spark: SparkSession, reports: ReportTables, *tables: Store | ParquetTable
) -> None:
    """Add each ``folder`` that still contains replaced rows to the ``retired_folders`` report."""
    if folders := [folder for table in tables for folder in table.retired_folders()]:
        folders_df = spark.sql(
            f"SELECT explode(array({', '.join(map(literal, folders))})) AS folder"
        )
        reports.for_load(compute_content_digest(folders_df)).add(
            "retired_folders", folders_df
        )


def compact(store: Store) -> None:
    """Compact small streaming loads into one. No-op for databases, which don't separate loads."""
    if isinstance(store, ParquetTable):
        store.compact()


def dedup_records(stored: DataFrame, target: Store) -> None:
    """Deduplicate by record id into ``target``, adding ``n_rows`` and ``n_versions`` counts."""
    target.replace(store_side.dedup_records(stored))


def erase_devices(
    store: Store, requests: DataFrame, key: bytes, reports: ReportTables
) -> None:
    """Delete all rows for devices that requested erasure. The store sees only their ciphertexts.

    ``erasure_findings`` is written before the delete so that the matched row counts survive a
    retry. ``erasure_receipts`` is written afterwards. A receipt is ``complete`` only when
    ``left_to_delete`` is empty; delete the listed folders and rerun the job to get complete
    receipts. Neither report contains device identifiers.
    """
    _erase(store, "c1", encrypt_columns(requests, key, c1="mac_address"), reports)


def erase_sealed_devices(
    store: SealedStore,
    requests: DataFrame,
    keys: SealKeys,
    domain: TimeDomain,
    reports: ReportTables,
) -> None:
    """Erase devices from a sealed store, writing the same reports as ``erase_devices``.

    The store sees only device tags.
    """
    check_domain(store, domain, keys.tokens)
    _erase(
        store,
        "mac_tag",
        with_columns(requests, c1=sealed.equality_tag_sql("mac_address", keys)),
        reports,
    )


@scratch.scope()
def _erase(
    store: Store, device_column: str, requests: DataFrame, reports: ReportTables
) -> None:
    """Delete rows whose ``device_column`` matches ``requests.c1`` and write the erasure reports."""
    spark = requests.sparkSession
    request_columns = ["request_id", "requested_at"]
    request_lookup = Lookup.save(requests.select(*request_columns, "c1"))
    device_lookup = Lookup(
        request_lookup.table.selectExpr("c1").distinct(), request_lookup.n_bytes
    )
    store.create()
    stored_df = store.read().withColumnRenamed(device_column, "c1")
    counts_df = aggregate(
        store_side.filter_by_devices(stored_df, device_lookup), ["c1"], n="count(*)"
    )
    count_lookup = Lookup.save(counts_df)
    store_id_sql = literal(sha256(store.address.encode()).hexdigest()[:16])
    findings_df = count_lookup.join(request_lookup.table, ["c1"], "left").selectExpr(
        f"{store_id_sql} AS store_id", *request_columns, "coalesce(n, 0) AS n_rows"
    )
    reports.for_load(compute_content_digest(findings_df)).add(
        "erasure_findings", findings_df, logging.DEBUG
    )

    if not count_lookup.is_empty:
        retained_df = store_side.exclude_devices(stored_df, device_lookup)
        store.replace(retained_df.withColumnRenamed("c1", device_column))
    report_retired(spark, reports, store)

    all_findings_df = reports.read(spark, "erasure_findings").filter(
        f"store_id = {store_id_sql}"
    )
    max_counts_df = aggregate(
        all_findings_df, ["store_id", *request_columns], n_rows="max(n_rows)"
    )
    pending_folders = store.retired_folders()
    receipts_df = (
        request_lookup.view(*request_columns)
        .join(max_counts_df, request_columns, "semi")
        .selectExpr(
            "*",
            f"{not pending_folders} AS complete",
            f"CAST(array({', '.join(map(literal, pending_folders))}) AS array<string>) AS left_to_delete",
        )
    )
    reports.for_load(compute_content_digest(receipts_df)).add(
        "erasure_receipts", receipts_df, logging.INFO
    )


def expire_records(
    store: Store, token_map: TokenMap, cutoff: datetime, reports: ReportTables
) -> None:
    """Delete rows whose indexed minutes are all earlier than the minute of ``cutoff``.

    Rows with no known token can't be dated, so they are retained and flagged as ``undated``.
    """
    retained_df = store_side.without_expired(
        spread(store.read()), flag_recent_tokens(token_map, cutoff)
    )
    rewrite(store, retained_df, reports)


@scratch.scope()
def expire_sealed_records(
    store: SealedStore,
    cutoff: datetime,
    keys: SealKeys,
    domain: TimeDomain,
    reports: ReportTables,
) -> None:
    """Delete expired rows from a sealed store using only day tags and tokens.

    Files for days after the cutoff are not rewritten.
    """
    check_domain(store, domain, keys.tokens)
    store.create()
    cutoff_minute = domain.minute_at(cutoff)
    retained_df = sealed.drop_expired(store.read(), keys, domain, cutoff_minute)
    store.replace_other_days(
        retained_df, sealed.unexpired_day_tags(keys, domain, cutoff_minute)
    )
    report_retired(store.spark, reports, store)


def flag_recent_tokens(token_map: TokenMap, cutoff: datetime) -> Lookup:
    """Return a lookup of each token's ``recent`` flag, which is all the store sees of the cutoff."""
    recent_sql = f"last_minute >= {token_map.domain.minute_at(cutoff)} AS recent"
    return token_map.lookup("token", recent_sql)


@scratch.scope()
def repair_time_index(
    store: Store, scheme: EncryptionScheme, reports: ReportTables
) -> None:
    """Rebuild token lists that don't match their row's encrypted session interval.

    Unreadable rows are reported in ``unreadable_rows`` and left unchanged. All other rows get a
    ``repaired`` flag.
    """
    check_domain(store, scheme.domain, scheme.key)
    stored_df = store.read()
    corrupt_lookup = Lookup.save(
        integrity.find_corrupt_rows(spread(stored_df), scheme).drop(
            "n_missing", "n_extra"
        )
    )
    unreadable_df = corrupt_lookup.table.filter("finding = 'unreadable'").selectExpr(
        *STORE_SCHEMA
    )
    with reports.adding("unreadable_rows", unreadable_df):
        rewrite(store, integrity.apply_repairs(stored_df, corrupt_lookup), reports)


def sort_token_lists(store: Store) -> None:
    """Sort every token list, since a chronological list leaks the token order to the store.

    Requires no keys. Each row gets a ``reordered`` flag.
    """
    store.replace(store_side.with_sorted_lists(spread(store.read())))


@scratch.scope()
def rotate_key(
    stored: DataFrame,
    target: Store,
    old_key: bytes,
    new_key: bytes,
    domain: TimeDomain,
    reports: ReportTables,
) -> None:
    """Re-encrypt rows with a new key, quarantining decryption failures in ``unrotated_rows``.

    The job writes to a new store and leaves the source unchanged, so it is safe to rerun. Rerunning
    an in-place rotation would lose data, because no row would decrypt with the old key.
    """
    load_id = _derive_load_id("key-rotation", stored, target)
    bind_domain(target, domain, new_key)
    rekeyed_df = scratch.save(rekey(stored, old_key, new_key))
    unrotated_df = rekeyed_df.filter("NOT rotated").selectExpr(*STORE_SCHEMA)
    with reports.for_load(load_id).adding("unrotated_rows", unrotated_df):
        target.append(rekeyed_df.filter("rotated"), load_id)


def rotate_token_map(
    stored: DataFrame, target: Store, old_map: TokenMap, token_key: bytes, map_path: str
) -> None:
    """Write a keyed token map, then write the rows to a new store with their tokens remapped.

    Each row gets ``n_dropped``, the number of its tokens that were missing from the old map.
    """
    load_id = _derive_load_id(
        "token-rotation", stored, target, old_map.domain.stamp(token_key)
    )
    keyed_map = TokenMap.keyed(stored.sparkSession, token_key, old_map.domain)
    saved_map_df = write_table(keyed_map.nodes.selectExpr("node_no", "token"), map_path)
    new_map = TokenMap(saved_map_df, old_map.domain)
    new_map.check_distinct()
    target.append(integrity.relabel_tokens(stored, old_map, new_map), load_id)


def _derive_load_id(
    job_name: str, stored: DataFrame, target: Store, *context: str
) -> str:
    """Derive a content-based load id for populating a new store. Only an exact retry reuses it."""
    load_id = f"{job_name}-{compute_content_digest(stored, target.address, *context)}"
    target.create()
    if not target.has_load(load_id) and not target.read().isEmpty():
        raise ValueError(
            "the target holds rows of another source or state of it; use a new store"
        )
    return load_id
