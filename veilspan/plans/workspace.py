"""Inputs, keys and output directory for a single plan run."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from veilspan.domain import TimeDomain
from veilspan.jobs.encryptor import Encryptor
from veilspan.jobs.sealing import Sealer
from veilspan.keys import SAMPLE_KEYS, TEXT_SEAL_KEY_NAMES, Keyring, TextSealKeys
from veilspan.operators.encryption import EncryptionScheme
from veilspan.operators.frames import spread
from veilspan.operators.messages import decode_messages, valid_messages
from veilspan.operators.questions import unusable_questions
from veilspan.operators.sessions import valid_sessions
from veilspan.operators.token_map import TokenMap
from veilspan.sources import schemas, scratch
from veilspan.sources.reports import ReportTables
from veilspan.sources.stores import ParquetStore, SealedStore, check_domain
from veilspan.sources.tables import ParquetTable
from veilspan.sources.token_index import TokenIndex
from veilspan.sources.topics import stream_parquet
from veilspan.streaming.runner import StreamConfig

TABLE_SCHEMAS = {
    "wifi_log": schemas.LOG_LINE_SCHEMA,
    "session_messages": schemas.MESSAGE_SCHEMA,
    "wifi_sessions": schemas.SESSION_SCHEMA,
    "encrypted_sessions": schemas.STORE_SCHEMA,
    "sealed_sessions": schemas.TEXT_SEALED_STORE_SCHEMA,
    "token_map": schemas.TOKEN_MAP_SCHEMA,
    "access_points": schemas.ACCESS_POINT_SCHEMA,
    "range_queries": schemas.RANGE_QUERY_SCHEMA,
    "presence_queries": schemas.PRESENCE_QUERY_SCHEMA,
    "device_optouts": schemas.OPT_OUT_SCHEMA,
}


@dataclass(frozen=True)
class Settings:
    """Caller-supplied configuration for a plan.

    If ``keys`` is None, they are loaded on demand with ``Keyring.from_environment``.

    If ``output_dir`` is None, each run writes to a new directory under ``spark.checkpoint.dir``.
    Otherwise, rerunning the same plan resumes it, skipping completed loads and batches.
    """

    keys: Keyring | None
    domain: TimeDomain = TimeDomain()
    output_dir: str | None = None


# For the sample tables only: these keys are public.
SAMPLE_SETTINGS = Settings(SAMPLE_KEYS)

# Default plan settings. Keys must come from the environment; there is no fallback key.
ENV_SETTINGS = Settings(keys=None)


class Workspace:
    """Reads the tables in ``data_dir`` with their declared schemas and resolves output paths."""

    def __init__(self, spark: SparkSession, data_dir: str, settings: Settings) -> None:
        self.spark = spark
        self.data_dir = str(data_dir).rstrip("/")
        self.settings = settings
        self.domain = settings.domain

    @cached_property
    def keys(self) -> Keyring:
        """The keyring from the settings, falling back to the environment."""
        return self.settings.keys or Keyring.from_environment()

    @property
    def text_seal_keys(self) -> TextSealKeys:
        """The keys for ``sealed_sessions``, which not every deployment configures."""
        if not self.keys.text_seal:
            raise ValueError(
                f"the key file needs {', '.join(TEXT_SEAL_KEY_NAMES)} for this plan"
            )
        return self.keys.text_seal

    def table(self, name: str) -> DataFrame:
        """Read an input table."""
        return ParquetTable(self.spark, self._input(name), TABLE_SCHEMAS[name]).read()

    def spread(self, name: str) -> DataFrame:
        """Read an input table, partitioned for expensive per-row processing."""
        return spread(self.table(name))

    def stream(self, name: str, limit_batches: bool = True) -> DataFrame:
        """Read an input table as a file stream."""
        return stream_parquet(
            self.spark, self._input(name), TABLE_SCHEMAS[name], limit_batches
        )

    @contextmanager
    def questions(self, name: str) -> Iterator[DataFrame]:
        """Yield a query table while writing its invalid queries to ``unusable_questions``."""
        queries = self.table(name)
        with self.reports.adding("unusable_questions", unusable_questions(queries)):
            yield queries

    def valid_sessions(self) -> DataFrame:
        """Return the valid ``wifi_sessions`` rows with their minute offsets."""
        return valid_sessions(self.table("wifi_sessions"), self.domain)

    def valid_messages(self) -> DataFrame:
        """Decode ``session_messages`` and return the valid rows with their minute offsets."""
        return valid_messages(
            decode_messages(self.spread("session_messages")), self.domain
        )

    def stored(self) -> DataFrame:
        """Read ``encrypted_sessions``, partitioned for unpacking or decryption."""
        return self.spread("encrypted_sessions")

    def token_index(self) -> TokenIndex:
        """Build this run's ``token_index`` from ``encrypted_sessions``."""
        index = TokenIndex(self.spark, self.output("token_index"))
        index.rebuild(self.stored())
        return index

    @cached_property
    def scheme(self) -> EncryptionScheme:
        """The encryption scheme (store key and ``token_map``). Raises on a domain mismatch."""
        store = ParquetStore(self.spark, self._input("encrypted_sessions"))
        check_domain(store, self.domain, self.keys.store)
        return EncryptionScheme(
            self.keys.store, TokenMap(self.table("token_map"), self.domain)
        )

    def output(self, name: str) -> str:
        """Return the path of the named output."""
        return f"{self._output_dir}/{name}"

    @cached_property
    def reports(self) -> ReportTables:
        """The report tables for quarantined rows, audit records and warnings."""
        return ReportTables(self.output("reports"))

    def new_store(self, **notes: str) -> ParquetStore:
        """Return this run's five-column store. ``notes`` maps audit column names to types."""
        return ParquetStore(self.spark, self.output("store"), notes)

    def copy_of_store(self, **notes: str) -> ParquetStore:
        """Return this run's store, seeded with the rows of ``encrypted_sessions``."""
        store = self.new_store(**notes)
        store.append(self.table("encrypted_sessions"), "encrypted_sessions")
        return store

    def encryptor(self, store: ParquetStore) -> Encryptor:
        """Open an encryptor for ``store`` that uses this run's report tables."""
        return Encryptor.open(store, self.scheme, self.reports)

    def sealer(self) -> Sealer:
        """Open a sealer for this run's ``sealed_store``."""
        store = SealedStore(self.spark, self.output("sealed_store"))
        return Sealer.open(store, self.keys.seal, self.domain, self.reports)

    def until_caught_up(self) -> StreamConfig:
        """Return the config for a stream that processes all available data and then stops."""
        return StreamConfig(self.output("checkpoint"), interval=None)

    def _input(self, name: str) -> str:
        return f"{self.data_dir}/{name}.parquet"

    @cached_property
    def _output_dir(self) -> str:
        return str(
            self.settings.output_dir or scratch.new_scratch_path(self.spark, "output")
        )
