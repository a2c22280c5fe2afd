"""Batch jobs that encrypt messages, sessions and logs and load them into a store.

Every input row is either written to the store or reported, with a reason, on the trusted side.
A write error fails the job. Loads are idempotent: rerunning the same load ID adds no duplicates.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame

from veilspan.domain import TimeDomain
from veilspan.jobs.intake import accepting_messages, accepting_sessions
from veilspan.jobs.maintenance import rewrite
from veilspan.jobs.producer import assign_record_ids
from veilspan.operators import store_side
from veilspan.operators.encryption import EncryptionScheme, encrypt_fields, stored_form
from veilspan.operators.frames import spread
from veilspan.operators.sessions import STAY_COLUMNS, partition_records, with_minutes
from veilspan.operators.skew import Lookup
from veilspan.operators.time_index import split_into_periods
from veilspan.operators.token_map import TokenMap
from veilspan.sources import scratch
from veilspan.sources.reports import ReportTables
from veilspan.sources.stores import PeriodStore, Store, bind_domain
from veilspan.sources.tables import write_table

# Deduplication key: stored rows that match on these columns are the same record.
RECORD_COLUMNS = ("record_id", "c1", "c2", "c4")


def report_missing_nodes(token_map: TokenMap, reports: ReportTables) -> None:
    """Report any unmapped nodes as ``missing_nodes``, as they would be stored without a token."""
    if not token_map.is_complete:
        reports.add("missing_nodes", token_map.missing_nodes())


@dataclass(frozen=True)
class Encryptor:
    """Encrypts records with a single scheme and writes them to a store."""

    store: Store
    scheme: EncryptionScheme
    reports: ReportTables

    @classmethod
    def open(
        cls, store: Store, scheme: EncryptionScheme, reports: ReportTables
    ) -> Encryptor:
        """Create the store if needed, and check the token map and domain before any writes."""
        report_missing_nodes(scheme.token_map, reports)
        bind_domain(store, scheme.domain, scheme.key)
        return cls(store, scheme, reports)

    @property
    def domain(self) -> TimeDomain:
        """The time domain covered by the store."""
        return self.scheme.domain

    def prepared(self) -> Encryptor:
        """Return a copy with precomputed index tables, for reuse across many small batches."""
        return replace(self, scheme=self.scheme.prepared())

    def load_messages(self, messages_df: DataFrame, load_id: str) -> None:
        """Append one row per valid message, without deduplicating redeliveries."""
        with accepting_messages(
            messages_df, self.domain, self.reports.for_load(load_id)
        ) as valid_df:
            self.store.append(stored_form(valid_df, self.scheme), load_id)

    @scratch.scope()
    def load_new_messages(self, messages_df: DataFrame, load_id: str) -> None:
        """Deduplicate the valid messages and append the records not already in the store."""
        with accepting_messages(
            messages_df, self.domain, self.reports.for_load(load_id)
        ) as valid_df:
            records_df = valid_df.selectExpr(
                "record_id", *STAY_COLUMNS, "first_minute", "last_minute"
            )
            incoming_lookup = Lookup.save(
                encrypt_fields(records_df.distinct(), self.scheme.key).drop(
                    *STAY_COLUMNS
                )
            )
        if not incoming_lookup.is_empty:
            new_df = store_side.find_new_rows(
                incoming_lookup, self.store.read(), RECORD_COLUMNS
            )
            self.store.append(self.scheme.indexer.with_token_list(new_df), load_id)

    def load_sessions(
        self, sessions_df: DataFrame, load_id: str, overwrite: bool = False
    ) -> None:
        """Write one row per valid session, appending unless ``overwrite`` is set."""
        with accepting_sessions(
            sessions_df, self.domain, self.reports.for_load(load_id)
        ) as valid_df:
            encrypted_df = stored_form(valid_df, self.scheme)
            if overwrite:
                rewrite(self.store, encrypted_df, self.reports)
            else:
                self.store.append(encrypted_df, load_id)

    @scratch.scope()
    def load_log(
        self,
        lines_df: DataFrame,
        load_id: str,
        first_id: int = 1,
        overwrite: bool = False,
    ) -> int:
        """Load a log without a topic, assigning IDs like the producer. Return the next free ID."""
        sessions_df, next_id = assign_record_ids(
            lines_df, self.reports.for_load(load_id), first_id
        )
        self.load_sessions(spread(scratch.save(sessions_df)), load_id, overwrite)
        return next_id

    @scratch.scope()
    def merge_sessions(self, sessions_df: DataFrame, load_id: str) -> None:
        """Merge sessions into the store, deduplicating by record ID and preferring stored rows.

        Each retained row is tagged with its ``origin``. Sessions whose ID is already stored are not
        encrypted, and only rows with duplicate IDs are compared.
        """
        with accepting_sessions(
            sessions_df, self.domain, self.reports.for_load(load_id)
        ) as valid_df:
            stored_df = self.store.read()
            records_df = valid_df.select("record_id", *STAY_COLUMNS)
            new_df = scratch.save(
                records_df.join(stored_df.select("record_id"), "record_id", "anti")
            )
            incoming_dfs = (
                stored_form(with_minutes(df, self.domain), self.scheme)
                for df in store_side.split_by_id_reuse(spread(new_df))
            )
            retained_df = _select_surviving_rows(
                *store_side.split_by_id_reuse(stored_df), "stored"
            )
            rewrite(
                self.store,
                retained_df.unionByName(
                    _select_surviving_rows(*incoming_dfs, "incoming")
                ),
                self.reports,
            )


def _select_surviving_rows(
    unique_df: DataFrame, duplicates_df: DataFrame, origin: str
) -> DataFrame:
    deduplicated_df = unique_df.unionByName(store_side.first_per_id(duplicates_df))
    return deduplicated_df.selectExpr("*", f"'{origin}' AS origin")


def index_periods(
    sessions_df: DataFrame,
    output_path: str,
    scheme: EncryptionScheme,
    reports: ReportTables,
    periods: int = 10,
) -> DataFrame:
    """Index sessions across consecutive time domains, partitioning the output by ``period_no``.

    The table contains each row's minutes in plaintext, so it must stay on the trusted side.
    """
    with accepting_sessions(
        sessions_df, scheme.domain.repeated(periods), reports
    ) as valid_df:
        report_missing_nodes(scheme.token_map, reports)
        segments_df = split_into_periods(valid_df, scheme.domain)
        ranges_df = segments_df.selectExpr(
            "record_id", "period_no", "first_minute", "last_minute"
        )
        return write_table(
            scheme.indexer.with_token_list(ranges_df), output_path, ["period_no"]
        )


def load_periods(
    sessions_df: DataFrame,
    store: PeriodStore,
    scheme: EncryptionScheme,
    reports: ReportTables,
    load_id: str,
    periods: int = 10,
) -> None:
    """Encrypt and append sessions across consecutive time domains, one row per overlapped period.

    Each row keeps the full stay in ``c4`` and indexes only the minutes in its own period.
    """
    report_missing_nodes(scheme.token_map, reports)
    bind_domain(store, scheme.domain, scheme.key)
    full_domain = scheme.domain.repeated(periods)
    with accepting_sessions(
        sessions_df, full_domain, reports.for_load(load_id)
    ) as valid_df:
        records_df = partition_records(valid_df, full_domain)
        indexed_df = scheme.indexer.with_token_list(
            split_into_periods(records_df, scheme.domain)
        )
        store.append(encrypt_fields(indexed_df, scheme.key), load_id)
