"""Merge-on-read tables with one row per key, maintained by a stream.

Each batch appends only its changes, so its cost does not grow with the table. Changes are merged
by key on read, and the stream compacts the table once too many loads have accumulated.
"""

from abc import ABC, abstractmethod
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from veilspan.operators.frames import aggregate
from veilspan.sources.schemas import Schema
from veilspan.sources.tables import ParquetTable

MAX_LOADS = 256


class ChangeLogTable(ABC):
    """Base class for tables stored as a change log. Subclasses define how changes are merged."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Schema,
        values: Schema,
        **bookkeeping: str,
    ) -> None:
        self.keys = list(keys)
        self.values = list(values)
        self.changes = ParquetTable(spark, path, {**keys, **values, **bookkeeping})

    def update(self, rows: DataFrame, batch_no: int, load_id: str) -> None:
        """Append a batch's changes idempotently, compacting the table if needed."""
        self.changes.append(self._sorted(self.as_changes(rows, batch_no)), load_id)
        if self.changes.n_loads() > MAX_LOADS:
            self.compact()

    @abstractmethod
    def as_changes(self, rows: DataFrame, batch_no: int) -> DataFrame:
        """Convert a batch's rows to change log records."""

    @abstractmethod
    def fold(self, changes: DataFrame) -> DataFrame:
        """Merge each key's changes into at most one equivalent change."""

    def read(self) -> DataFrame:
        """Return the current snapshot of the table."""
        return self.fold(self.changes.read()).selectExpr(*self.keys, *self.values)

    def compact(self) -> None:
        """Compact to one row per key for plain Parquet readers. Only the writer may call this."""
        if self.changes.n_loads() > 1:
            self.changes.replace(self._sorted(self.fold(self.changes.read())))

    def _sorted(self, changes: DataFrame) -> DataFrame:
        """Sort each partition by key so lookups can skip pages using Parquet statistics."""
        return changes.sortWithinPartitions(*self.keys)


class UpsertTable(ChangeLogTable):
    """Keeps the latest row per key. A row with ``removed`` set is a tombstone for its key."""

    def __init__(
        self, spark: SparkSession, path: str, keys: Schema, values: Schema
    ) -> None:
        super().__init__(
            spark, path, keys, values, batch_no="bigint", removed="boolean"
        )

    def as_changes(self, rows: DataFrame, batch_no: int) -> DataFrame:
        """Convert ``rows`` to upserts and deletes, tagged with the batch number."""
        default_exprs = [] if "removed" in rows.columns else ["false AS removed"]
        return rows.selectExpr("*", f"{batch_no}L AS batch_no", *default_exprs)

    def fold(self, changes: DataFrame) -> DataFrame:
        """Return the latest change for each key, excluding deleted keys."""
        state_expr = f"max(struct(batch_no, removed, {', '.join(self.values)}))"
        latest_df = aggregate(changes, self.keys, state=state_expr)
        return latest_df.selectExpr(*self.keys, "state.*").filter("NOT removed")


class CounterTable(ChangeLogTable):
    """Per-key counters, merged with ``sum`` for increments or ``max`` for running totals."""

    def __init__(
        self, spark: SparkSession, path: str, keys: Schema, counts: Mapping[str, str]
    ) -> None:
        super().__init__(spark, path, keys, dict.fromkeys(counts, "bigint"))
        self._totals = {
            name: f"{agg_func}({name})" for name, agg_func in counts.items()
        }

    def as_changes(self, rows: DataFrame, batch_no: int) -> DataFrame:
        """Pre-aggregate ``rows``, which may contain duplicate keys."""
        return self.fold(rows)

    def fold(self, changes: DataFrame) -> DataFrame:
        """Aggregate the counters by key."""
        return aggregate(changes, self.keys, **self._totals)
