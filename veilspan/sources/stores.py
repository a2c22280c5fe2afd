"""Parquet and JDBC backends for the untrusted five-column store."""

from __future__ import annotations

from collections.abc import Collection, Iterator, Mapping
from contextlib import contextmanager
from typing import Any, Protocol
from uuid import uuid4

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession

from veilspan.domain import DomainMismatch, TimeDomain
from veilspan.sources import schemas, scratch
from veilspan.sources.tables import ParquetTable, validate_load_id

# Name of the record ID column in database tables.
JDBC_ID_COLUMN = "recordID"

# Searches push down filters on these columns, and not all databases can compare LOB types.
_SEARCHABLE_COLUMNS = "c1 VARCHAR(8000), c2 VARCHAR(8000)"

# Ciphertexts don't compress, but their lengths do, and dictionary encoding stores each tag once.
_SEALED_FILE_OPTIONS = {
    "compression": "zstd",
    "parquet.writer.version": "v2",
    "parquet.dictionary.page.size": 8 * 2**20,
}
_OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"
_OPEN_FILES = 64


class Store(Protocol):
    """The store interface used by jobs. All writes are atomic."""

    address: str

    def create(self) -> None:
        """Create an empty store if it does not exist."""

    def stamp(self) -> str | None:
        """Return the fingerprint of the time domain the store was written with, if any."""

    def set_stamp(self, fingerprint: str) -> None:
        """Record the domain fingerprint. The store must not already have one."""

    def has_load(self, load_id: str) -> bool:
        """Return whether this load was ever appended."""

    def read(self) -> DataFrame:
        """Read the stored rows."""

    def append(self, rows: DataFrame, load_id: str) -> bool:
        """Append ``rows`` unless the load is already committed; return whether they were added."""

    def replace(self, rows: DataFrame) -> None:
        """Overwrite the store with ``rows``, which may derive from ``read()``."""

    def retired_folders(self) -> list[str]:
        """List the directories that retain overwritten rows until their owner deletes them."""


def check_domain(store: Store, domain: TimeDomain, key: bytes) -> None:
    """Raise on a key or domain mismatch, so tokens are not silently mapped to the wrong minutes."""
    if store.stamp() not in (None, domain.stamp(key)):
        raise DomainMismatch(f"the store was not written with this key and {domain}")


def bind_domain(store: Store, domain: TimeDomain, key: bytes) -> None:
    """Prepare a store for writing: create it if needed, then record or validate its domain."""
    bind_domain_fingerprint(store, domain.stamp(key))


def bind_domain_fingerprint(store: Store, fingerprint: str) -> None:
    """Like ``bind_domain``, but with a precomputed fingerprint, for writers without the key."""
    store.create()
    if (stored_fingerprint := store.stamp()) is None:
        store.set_stamp(fingerprint)
    elif stored_fingerprint != fingerprint:
        raise DomainMismatch("the store was written with another key or time domain")


class FingerprintedTable(ParquetTable):
    """A Parquet table of encrypted rows, with its time domain fingerprint in a hidden file."""

    _STAMP = "_domain"

    @property
    def address(self) -> str:
        """The URI that uniquely identifies this store."""
        return self.folder.uri

    def stamp(self) -> str | None:
        """Return the fingerprint of the time domain the store was written with, if any."""
        file = self.folder / self._STAMP
        return (
            None
            if self.folder.is_file() or not file.exists()
            else file.read_bytes().decode()
        )

    def set_stamp(self, fingerprint: str) -> None:
        """Record the domain fingerprint. The store must not already have one."""
        (self.folder / self._STAMP).write_bytes(fingerprint.encode())


class ParquetStore(FingerprintedTable):
    """A Parquet-backed store, recommended for large deployments.

    Jobs that rewrite a store add per-row audit columns. Those listed in ``notes`` are persisted
    alongside the five store columns until the next rewrite, but are excluded from normal reads.
    """

    def __init__(
        self, spark: SparkSession, path: str, notes: schemas.Schema | None = None
    ) -> None:
        super().__init__(spark, path, schemas.STORE_SCHEMA)
        self.notes = notes or {}

    def read_with_notes(self) -> DataFrame:
        """Read the current rows, including the audit columns from the last rewrite."""
        return ParquetTable(
            self.spark, self.folder.path, {**self.schema, **self.notes}
        ).read()

    def _columns_to_write(self, rows: DataFrame) -> list[str]:
        return [*self.schema, *(name for name in self.notes if name in rows.columns)]


class SealedStore(FingerprintedTable):
    """A store in the sealed layout, partitioned by ``day_tag``."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(
            spark, path, schemas.SEALED_STORE_SCHEMA, partition_by=["day_tag"]
        )

    def replace_other_days(
        self, rows: DataFrame, unchanged_tags: Collection[int]
    ) -> None:
        """Like ``replace``, but preserve the day partitions listed in ``unchanged_tags``."""
        self.create()
        current_dir = self.current_folder()
        partitions = {f"day_tag={tag}" for tag in unchanged_tags}
        retained_paths = {
            f"{load}/{partition}"
            for load in current_dir.names("load=*")
            for partition in partitions.intersection(
                (current_dir / load).names("day_tag=*")
            )
        }
        day_tag = rows["day_tag"]
        self._replace(
            rows.filter(day_tag.isNull() | ~day_tag.isin(sorted(unchanged_tags))),
            retained_paths,
        )

    def _write(self, rows: DataFrame, path: str, **options: int | str) -> None:
        with _concurrent_file_writers(rows.sparkSession):
            super()._write(rows, path, **_SEALED_FILE_OPTIONS, **options)


@contextmanager
def _concurrent_file_writers(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable concurrent output file writers, unless the session sets its own limit.

    Otherwise Spark sorts rewritten rows by partition, which unpacks their tokens and spills them.
    """
    if spark.conf.get(_OPEN_FILES_SETTING, None) is not None:
        yield
        return
    spark.conf.set(_OPEN_FILES_SETTING, _OPEN_FILES)
    try:
        yield
    finally:
        spark.conf.unset(_OPEN_FILES_SETTING)


class PeriodStore(FingerprintedTable):
    """A five-column store spanning consecutive time domains, partitioned by ``period_no``."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(
            spark, path, schemas.PERIOD_STORE_SCHEMA, partition_by=["period_no"]
        )


class JdbcStore:
    """A store in a database table with the columns ``recordID, c1, c2, c3, c4``, in that order.

    Executors write to a staging table in parallel. A single transaction then inserts its rows into
    the store and records the load ID in ``<table>_loads``, which also holds the domain fingerprint.
    """

    # Load IDs cannot contain a colon, so this prefix never collides with one.
    _STAMP = "domain:"

    def __init__(
        self,
        spark: SparkSession,
        url: str,
        table: str,
        properties: Mapping[str, str] | None = None,
        connections: int = 8,
    ) -> None:
        if not all(part.isidentifier() for part in table.split(".")):
            raise ValueError(f"not a table name: {table!r}")
        self.spark = spark
        self.url = url
        self.table = table
        self.address = f"{url}#{table}"
        self.ledger = f"{table}_loads"
        self.properties = dict(properties or {})
        self.connections = connections

    def create(self) -> None:
        """Create the store table and its load ledger if they do not exist."""
        empty_df = self.spark.range(0)
        columns = [
            f"CAST(NULL AS {dtype}) AS {name}"
            for name, dtype in schemas.STORE_SCHEMA.items()
        ]
        store_df = empty_df.selectExpr(*columns)
        self._write(
            store_df, self.table, "ignore", createTableColumnTypes=_SEARCHABLE_COLUMNS
        )
        ledger_df = empty_df.selectExpr("string(id) AS load_id")
        self._write(
            ledger_df,
            self.ledger,
            "ignore",
            createTableColumnTypes="load_id VARCHAR(200)",
        )

    def stamp(self) -> str | None:
        """Return the fingerprint of the time domain the store was written with, if any."""
        entry = self._ledger_entry(f"load_id LIKE '{self._STAMP}%'")
        return entry and entry.removeprefix(self._STAMP)

    def set_stamp(self, fingerprint: str) -> None:
        """Record the domain fingerprint. The store must not already have one."""
        entry = self._STAMP + validate_load_id(fingerprint)
        with self._transaction() as statement:
            statement.execute(f"INSERT INTO {self.ledger} VALUES ('{entry}')")

    def has_load(self, load_id: str) -> bool:
        """Return whether this load was ever appended."""
        return (
            self._ledger_entry(f"load_id = '{validate_load_id(load_id)}'") is not None
        )

    def retired_folders(self) -> list[str]:
        """Return an empty list, since the database deletes overwritten rows itself."""
        return []

    def read(self) -> DataFrame:
        """Read the stored rows over parallel connections, partitioned by record ID range."""
        bounds_df = self._read(self.table).selectExpr(
            f"min({JDBC_ID_COLUMN})", f"max({JDBC_ID_COLUMN})"
        )
        min_id, max_id = bounds_df.first()
        rows = self._read(
            self.table,
            partitionColumn=JDBC_ID_COLUMN,
            lowerBound=min_id or 0,
            upperBound=max_id or 0,
            numPartitions=self.connections,
        )
        return rows.selectExpr(
            f"bigint({JDBC_ID_COLUMN}) AS record_id", "c1", "c2", "c3", "c4"
        )

    def append(self, rows: DataFrame, load_id: str) -> bool:
        """Append ``rows`` unless the load is already committed; return whether they were added."""
        self.create()
        if self.has_load(load_id):
            return False
        self._move_in(rows, f"INSERT INTO {self.ledger} VALUES ('{load_id}')")
        return True

    def replace(self, rows: DataFrame) -> None:
        """Overwrite the store with ``rows``, preserving the table definition."""
        self.create()
        self._move_in(rows, f"DELETE FROM {self.table}")

    def _ledger_entry(self, condition: str) -> str | None:
        with self._transaction() as statement:
            try:
                statement.executeQuery(
                    f"SELECT 1 FROM {self.ledger} WHERE 1 = 0"
                ).close()
            except Py4JJavaError as error:
                # SQLSTATE class 42 covers missing tables; stores from other tools have no ledger.
                if error.java_exception.getSQLState().startswith("42"):
                    return None
                raise
        row = self._read(self.ledger).filter(condition).first()
        return row and row.load_id

    def _move_in(self, rows: DataFrame, pre_insert_sql: str) -> None:
        staging_table = f"{self.table}_{uuid4().hex[:12]}"
        materialized_df = scratch.save(rows.selectExpr(*schemas.STORE_SCHEMA))
        self._write(materialized_df.limit(0), staging_table, "errorifexists")
        try:
            self._write(
                materialized_df.repartition(self.connections), staging_table, "append"
            )
            if self._read(staging_table).count() != materialized_df.count():
                raise RuntimeError(
                    "a task that ran twice has staged its rows twice; run again"
                )
            with self._transaction() as statement:
                statement.execute(pre_insert_sql)
                statement.execute(
                    f"INSERT INTO {self.table} SELECT * FROM {staging_table}"
                )
        finally:
            with self._transaction() as statement:
                statement.execute(f"DROP TABLE {staging_table}")

    def _read(self, table: str, **options: Any) -> DataFrame:
        reader = self.spark.read.format("jdbc").options(**self.properties, **options)
        return reader.load(url=self.url, dbtable=table)

    def _write(self, rows: DataFrame, table: str, mode: str, **options: Any) -> None:
        writer = rows.withColumnRenamed("record_id", JDBC_ID_COLUMN).write.format(
            "jdbc"
        )
        writer.options(**self.properties, **options).save(
            mode=mode, url=self.url, dbtable=table
        )

    @contextmanager
    def _transaction(self) -> Iterator[Any]:
        """Yield a ``java.sql.Statement`` in a transaction, using Spark's connection factory."""
        jvm = self.spark._jvm
        sql = jvm.org.apache.spark.sql
        scala_props = jvm.PythonUtils.toScalaMap(self.properties)
        options = sql.execution.datasources.jdbc.JDBCOptions(
            self.url, self.table, scala_props
        )
        connection = (
            sql.jdbc.JdbcDialects.get(self.url)
            .createConnectionFactory(options)
            .apply(-1)
        )
        try:
            connection.setAutoCommit(False)
            yield connection.createStatement()
            connection.commit()
        finally:
            connection.rollback()
            connection.close()
