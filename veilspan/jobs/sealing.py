"""Jobs that load data into a store with the sealed layout."""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame

from veilspan.domain import TimeDomain
from veilspan.jobs.encryptor import RECORD_COLUMNS
from veilspan.jobs.intake import accepting_messages, accepting_sessions
from veilspan.keys import SealKeys
from veilspan.operators.encryption import decrypt_sessions, encrypt_fields
from veilspan.operators.frames import compute_content_digest
from veilspan.operators.sealed import (
    partition_for_sealing,
    seal,
    build_sealed_indexer,
    unseal,
)
from veilspan.operators.time_index import Indexer
from veilspan.sources.reports import ReportTables
from veilspan.sources.schemas import STORE_SCHEMA
from veilspan.sources.stores import SealedStore, bind_domain


@dataclass(frozen=True)
class Sealer:
    """Writer for a single sealed store. Loads are idempotent per load id."""

    store: SealedStore
    keys: SealKeys
    domain: TimeDomain
    reports: ReportTables
    indexer: Indexer

    @classmethod
    def open(
        cls,
        store: SealedStore,
        keys: SealKeys,
        domain: TimeDomain,
        reports: ReportTables,
    ) -> Sealer:
        """Return a sealer, creating the store if needed and validating its time domain."""
        bind_domain(store, domain, keys.tokens)
        return cls(
            store,
            keys,
            domain,
            reports,
            build_sealed_indexer(store.spark, keys, domain),
        )

    def prepared(self) -> Sealer:
        """Return a copy with its index tables materialized for reuse across micro-batches."""
        return replace(self, indexer=self.indexer.saved())

    def load_messages(self, messages: DataFrame, load_id: str) -> None:
        """Append one row per valid message, without deduplicating redeliveries."""
        with accepting_messages(
            messages, self.domain, self.reports.for_load(load_id)
        ) as valid_df:
            self._append(valid_df, load_id)

    def load_sessions(self, sessions: DataFrame, load_id: str) -> None:
        """Append one row per valid session."""
        with accepting_sessions(
            sessions, self.domain, self.reports.for_load(load_id)
        ) as valid_df:
            self._append(
                partition_for_sealing(valid_df, self.keys, self.domain), load_id
            )

    def migrate(self, stored: DataFrame, old_key: bytes) -> None:
        """Reindex and append a five-column store's readable records that aren't yet in this store.

        The migration is incremental and can be rerun as the old store grows. Unreadable rows are
        quarantined unchanged in ``unreadable_rows``. Records are compared as ciphertext under the
        old key, so plaintext exists only inside a task and is never shuffled or written to disk.
        """
        load_id = f"migration-{compute_content_digest(stored, self.store.address)}"
        missing_df = stored.select(*RECORD_COLUMNS).distinct()
        if not (sealed_df := self.store.read()).isEmpty():
            existing_df = encrypt_fields(unseal(sealed_df, self.keys), old_key).select(
                *RECORD_COLUMNS
            )
            missing_df = missing_df.join(
                existing_df.distinct(), list(RECORD_COLUMNS), "anti"
            )
        unreadable_df = decrypt_sessions(stored, old_key, self.domain).filter(
            "NOT readable"
        )
        with self.reports.for_load(load_id).adding(
            "unreadable_rows", unreadable_df.select(*STORE_SCHEMA)
        ):
            self._append(
                decrypt_sessions(missing_df, old_key, self.domain).filter("readable"),
                load_id,
            )

    def _append(self, sessions: DataFrame, load_id: str) -> None:
        self.store.append(seal(sessions, self.keys, self.indexer), load_id)
