"""Recurring maintenance for a live store: load, erase, expire and reindex in one run."""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame

from veilspan.jobs.encryptor import Encryptor
from veilspan.jobs.maintenance import flag_recent_tokens, report_retired
from veilspan.operators import store_side
from veilspan.operators.encryption import encrypt_columns
from veilspan.operators.frames import spread
from veilspan.operators.skew import Lookup
from veilspan.sources import scratch
from veilspan.sources.tables import ParquetTable
from veilspan.sources.token_index import TokenIndex


@dataclass(frozen=True)
class StoreMaintainer:
    """Maintains a store and its token index. ``opt_outs`` is the path of the opt-out table."""

    encryptor: Encryptor
    index: TokenIndex
    opt_outs: str

    @scratch.scope()
    def run(
        self, messages: DataFrame, requests: DataFrame, cutoff: datetime, run_id: str
    ) -> None:
        """Load the messages, delete expired and opted-out rows, and rebuild the index.

        Opt-outs from all earlier runs still apply. Every step is idempotent, either keyed on
        ``run_id`` or producing the same rows each time, so a run interrupted at any point can be
        completed by rerunning it.
        """
        spark = messages.sparkSession
        store = self.encryptor.store
        scheme = self.encryptor.scheme
        opt_out_table = ParquetTable(spark, self.opt_outs, {"c1": "string"})
        opt_out_table.append(
            encrypt_columns(requests, scheme.key, c1="mac_address"), run_id
        )
        self.encryptor.load_messages(messages, run_id)

        opt_out_lookup = Lookup.measure(opt_out_table.read())
        retained_df = store_side.exclude_devices(spread(store.read()), opt_out_lookup)
        store.replace(
            store_side.without_expired(
                retained_df, flag_recent_tokens(scheme.token_map, cutoff)
            )
        )
        self.index.rebuild_from(store)
        report_retired(spark, self.encryptor.reports, store, self.index)
