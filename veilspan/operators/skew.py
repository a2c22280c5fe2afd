"""Broadcast and salted joins that keep tasks balanced when join keys are skewed."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from veilspan.functions.literals import literal
from veilspan.operators.frames import aggregate
from veilspan.sources import scratch

BROADCAST_SETTING = "spark.veilspan.maxBroadcastBytes"
DEFAULT_BROADCAST_BYTES = 128 * 2**20
STREAM_SALTS_SETTING = "spark.veilspan.streamSalts"
DEFAULT_STREAM_SALTS = 8

# Value lists up to this size are inlined as literals to allow predicate pushdown.
MAX_LITERAL_BYTES = 64 * 2**10

# Up to this size, running an iteration in a single task is faster than scheduling another stage.
MAX_UNSHUFFLED_BYTES = 8 * 2**20

# Kept low because every broadcast goes through the driver, and iterative jobs create dozens.
MAX_REPEATED_BROADCAST_BYTES = 2**20

ROW_OVERHEAD_BYTES = 32
_BROADCASTS_PER_HEAP = 32
_BUCKETS_PER_TASK = 16
_MAX_BUCKETS = 2**17
_BLOOM_WORD_BYTES = ROW_OVERHEAD_BYTES + 16
_TABLE_BYTES_PER_BLOOM_WORD = 256


class KeySkew:
    """Detects a table's hot keys and computes the number of salts each one needs.

    Keys are counted in a fixed number of hash buckets, so detection takes one pass and bounded
    memory regardless of key cardinality. It runs lazily on first use. A rare key that shares a
    bucket with a hot key is also salted, which does not affect results.
    """

    def __init__(self, rows: DataFrame, keys: Sequence[str]) -> None:
        self._rows = rows
        self._tasks = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        keys_sql = ", ".join(f"string({key})" for key in keys)
        n_buckets = min(_BUCKETS_PER_TASK * self._tasks, _MAX_BUCKETS)
        self._slot = f"int(pmod(xxhash64({keys_sql}), {n_buckets}))"

    @cached_property
    def splits(self) -> dict[int, int]:
        """The salt count for each bucket larger than half of an average shuffle partition."""
        counts = dict(
            aggregate(self._rows, [f"{self._slot} AS slot"], n="count(*)").collect()
        )
        threshold = sum(counts.values()) / (2 * self._tasks)
        return {
            bucket: math.ceil(n / threshold)
            for bucket, n in sorted(counts.items())
            if n > threshold
        }

    @property
    def is_crowded(self) -> str:
        """SQL predicate that selects rows with hot keys."""
        return (
            f"{self._slot} IN ({', '.join(map(str, self.splits))})"
            if self.splits
            else "false"
        )

    @property
    def salts(self) -> str:
        """SQL expression for the salt count of a row's key."""
        pairs = ", ".join(f"{bucket}, {n}" for bucket, n in self.splits.items())
        return f"coalesce(map({pairs})[{self._slot}], 1)" if pairs else "1"

    def join(
        self, rows: DataFrame, table: DataFrame, on: Sequence[str], how: str = "inner"
    ) -> DataFrame:
        """Run a shuffle join that salts the hot keys in ``rows`` and replicates them in ``table``.

        ``on`` must include the keys that skew was measured on.
        """
        if not self.splits:
            return rows.join(table, list(on), how)
        return _salted_join(rows, table, on, how, self.salts)


@dataclass(frozen=True)
class Lookup:
    """The smaller side of a join, together with its size or an upper bound on it.

    All broadcasts go through this class. Above ``spark.veilspan.maxBroadcastBytes`` it falls back
    to a salted shuffle join.
    """

    table: DataFrame
    n_bytes: int

    @classmethod
    def measure(cls, table: DataFrame) -> Lookup:
        """Estimate the size of a table that is cheap to recompute, without materializing it."""
        return cls(table, table.selectExpr(total_bytes_sql(table)).first()[0])

    @classmethod
    def save(cls, table: DataFrame) -> Lookup:
        """Materialize a table to scratch storage, estimating its size in the same pass."""
        saved, metrics = scratch.save_with_metrics(
            table, n_bytes=total_bytes_sql(table)
        )
        return cls(saved, metrics["n_bytes"])

    @property
    def is_empty(self) -> bool:
        """Whether the table has no rows."""
        return self.n_bytes == 0

    @property
    def is_small(self) -> bool:
        """Whether the table is small enough to broadcast."""
        return self.n_bytes <= broadcast_limit(self.table.sparkSession)

    def view(self, *columns: str) -> Lookup:
        """Select or rename columns, keeping the same size estimate."""
        return Lookup(self.table.selectExpr(*columns), self.n_bytes)

    def as_condition(self, column: str) -> str | None:
        """Build a SQL ``IN`` predicate from the values of ``column``, or None if it is too large.

        Unlike a join, the predicate lets Parquet skip pages and a database use its indexes.
        """
        if self.n_bytes > MAX_LITERAL_BYTES:
            return None
        values = {row[0] for row in self.table.select(column).collect()} - {None}
        return (
            f"{column} IN ({', '.join(map(literal, sorted(values)))})"
            if values
            else "false"
        )

    def restrict(self, rows: DataFrame, column: str) -> DataFrame:
        """Filter ``rows`` to those whose ``column`` value appears in this table."""
        if condition := self.as_condition(column):
            return rows.filter(condition)
        return self.view(column).join(rows, [column], "semi").select(*rows.columns)

    def sieve(self, rows: DataFrame, on: Sequence[str]) -> DataFrame:
        """Drop most non-matching rows before a shuffle join, using a blocked Bloom filter.

        Each key sets three bits in one word, and the filter is sized to fit in a broadcast.
        There are no false negatives, and the join removes any false positives.
        """
        if self.is_small or not (probe := self._probe(rows, on, "inner")):
            return rows
        probed, might_match = probe
        return probed.filter(might_match).select(*rows.columns)

    def sift(self, rows: DataFrame, on: Sequence[str]) -> tuple[DataFrame, DataFrame]:
        """Split ``rows`` into possible matches and definite non-matches using the Bloom filter."""
        if not (probe := self._probe(rows, on, "left")):
            return rows, rows.filter("false")
        probed, might_match = probe
        candidates = probed.filter(might_match)
        unmatched = probed.filter(f"({might_match}) IS NOT TRUE")
        return candidates.select(*rows.columns), unmatched.select(*rows.columns)

    def _probe(
        self, rows: DataFrame, on: Sequence[str], how: str
    ) -> tuple[DataFrame, str] | None:
        """Return ``rows`` joined to the Bloom filter, along with the SQL membership predicate.

        Return None if no filter fits within the broadcast limit.
        """
        max_words = broadcast_limit(self.table.sparkSession) // _BLOOM_WORD_BYTES
        if max_words < 1:
            return None
        n_words = min(max_words, self.n_bytes // _TABLE_BYTES_PER_BLOOM_WORD + 1)
        hash_sql = f"xxhash64({', '.join(f'string({key})' for key in on)}) AS key_hash"
        word_sql = f"shiftrightunsigned(key_hash, 18) % {n_words} AS key_word"
        mask_sql = " | ".join(
            f"shiftleft(1L, int(shiftright(key_hash, {n}) & 63))" for n in (0, 6, 12)
        )
        bloom_filter = aggregate(
            self.table.selectExpr(hash_sql), [word_sql], key_bits=f"bit_or({mask_sql})"
        )
        keyed = rows.selectExpr("*", hash_sql).selectExpr("*", word_sql)
        probed = keyed.join(F.broadcast(scratch.save(bloom_filter)), "key_word", how)
        return probed, f"(({mask_sql}) & ~key_bits) = 0"

    def join(
        self,
        rows: DataFrame,
        on: Sequence[str],
        how: str = "inner",
        crowding: KeySkew | None = None,
    ) -> DataFrame:
        """Join ``rows`` (the left side) to this table; ``how`` is inner, left, semi or anti.

        Pass ``crowding`` when the key skew of ``rows`` can be measured on a cheaper DataFrame.
        """
        if self.is_small:
            return rows.join(F.broadcast(self.table), list(on), how)
        table = (
            self.table.selectExpr(*on).distinct()
            if how in ("semi", "anti")
            else self.table
        )
        if rows.isStreaming:
            # Skew can't be measured up front on a stream, so salt every key.
            n_salts_sql = rows.sparkSession.conf.get(
                STREAM_SALTS_SETTING, str(DEFAULT_STREAM_SALTS)
            )
            return _salted_join(rows, table, on, how, n_salts_sql)
        return (crowding or KeySkew(rows, on)).join(rows, table, on, how)


def broadcast_limit(spark: SparkSession) -> int:
    """Return the configured broadcast limit in bytes, or a default based on the driver's heap."""
    if setting := spark.conf.get(BROADCAST_SETTING, None):
        return int(setting)
    heap_bytes = getattr(spark._jvm, "java.lang.Runtime").getRuntime().maxMemory()
    return min(DEFAULT_BROADCAST_BYTES, heap_bytes // _BROADCASTS_PER_HEAP)


@contextmanager
def repeated_join(
    saved: Lookup, key: str, table_bytes: int
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function that joins the ``saved`` rows to a new table on each iteration.

    If both sides are tiny they stay in one partition, so a chain of joins and aggregates runs as
    one stage. Otherwise, unless the tables are small enough to broadcast repeatedly, the rows are
    salted, shuffled and cached once.
    """
    rows = saved.table
    if saved.is_small and saved.n_bytes + table_bytes <= MAX_UNSHUFFLED_BYTES:
        yield lambda table: saved.join(table.coalesce(1), [key])
        return
    if table_bytes <= min(
        MAX_REPEATED_BROADCAST_BYTES, broadcast_limit(rows.sparkSession)
    ):
        yield lambda table: Lookup(table, table_bytes).join(rows, [key])
        return
    n_salts_sql = KeySkew(rows, [key]).salts
    join_keys = [key, "salt"]
    n_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    partitioned = (
        _with_salt(rows, n_salts_sql)
        .repartition(n_partitions, *join_keys)
        .sortWithinPartitions(*join_keys)
        .persist()
    )
    try:
        yield lambda table: partitioned.join(
            _replicate_per_salt(table, n_salts_sql).hint("merge"), join_keys
        ).drop("salt")
    finally:
        partitioned.unpersist()


def _salted_join(
    rows: DataFrame, table: DataFrame, on: Sequence[str], how: str, n_salts_sql: str
) -> DataFrame:
    """Join on the keys plus a salt, salting ``rows`` and replicating ``table`` once per salt."""
    return (
        _with_salt(rows, n_salts_sql)
        .join(_replicate_per_salt(table, n_salts_sql), [*on, "salt"], how)
        .drop("salt")
    )


def _with_salt(rows: DataFrame, n_salts_sql: str) -> DataFrame:
    """Add a deterministic ``salt``, hashed from each row's content and input partition.

    The salt does not depend on randomness or row order, so task retries route every row the same
    way. Exact duplicates within an input partition share a salt, which limits each such group to
    the size of one input partition.
    """
    salt_sql = f"IF({n_salts_sql} > 1, int(pmod(xxhash64(spark_partition_id(), *), {n_salts_sql})), 0)"
    return rows.selectExpr("*", f"{salt_sql} AS salt")


def _replicate_per_salt(table: DataFrame, n_salts_sql: str) -> DataFrame:
    return table.selectExpr("*", f"explode(sequence(0, {n_salts_sql} - 1)) AS salt")


def total_bytes_sql(table: DataFrame) -> str:
    """Build a SQL aggregate that estimates a flat-schema table's size as a hash table."""
    fixed_size = str(ROW_OVERHEAD_BYTES + 8 * len(table.columns))
    variable_sizes = [
        f"coalesce(octet_length(`{name}`), 0)"
        for name, dtype in table.dtypes
        if dtype in ("string", "binary")
    ]
    return f"coalesce(sum({' + '.join([fixed_size, *variable_sizes])}), 0)"
