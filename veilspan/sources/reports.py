"""Report tables for quarantined rows, audit records and warnings."""

from __future__ import annotations

import logging
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from uuid import uuid4

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from veilspan.sources.tables import ParquetTable

log = logging.getLogger(__name__)


class ReportTables:
    """A directory on trusted storage with one table per report type."""

    def __init__(self, path: str, load_id: str | None = None) -> None:
        self.path = str(path).rstrip("/")
        self.load_id = load_id or f"run-{uuid4().hex}"

    def for_load(self, load_id: str) -> ReportTables:
        """Return a copy that writes under ``load_id``, making retries idempotent."""
        return ReportTables(self.path, load_id)

    def add(self, name: str, rows: DataFrame, level: int = logging.WARNING) -> None:
        """Append ``rows`` to the report ``name`` and log the row count if it is nonzero.

        An empty load is committed only if it is the report's first, so clean batches add no files.
        """
        table = ParquetTable(
            rows.sparkSession, f"{self.path}/{name}", dict(rows.dtypes)
        )
        observation = Observation()

        def should_commit() -> bool:
            if count := observation.get.get("n"):
                log.log(level, "%s: %d rows, see %s", name, count, table.folder.path)
            return bool(count) or not table.n_loads()

        table.append(
            rows.observe(observation, F.expr("count(*) AS n")),
            self.load_id,
            should_commit,
        )

    @contextmanager
    def adding(self, name: str, rows: DataFrame) -> Iterator[None]:
        """Write a report in the background while the block runs. Raises if either fails.

        Reports are small jobs that would leave most of the cluster idle if they ran alone.
        """
        with ThreadPoolExecutor(max_workers=1) as pool:
            future = pool.submit(
                inheritable_thread_target(rows.sparkSession)(self.add), name, rows
            )
            yield
        future.result()

    def read(self, spark: SparkSession, name: str) -> DataFrame:
        """Read all rows of the report ``name``, including the ``load`` partition column."""
        return spark.read.parquet(f"{self.path}/{name}").drop("generation")
