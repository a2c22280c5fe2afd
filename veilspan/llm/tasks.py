"""Run vectorized code on the executors over size-bounded slices of Arrow batches."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping
from pathlib import Path
from threading import Lock
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from veilspan.sources import scratch
from veilspan.sources.files import ManagedFolder

type Columns = Mapping[str, Any]

SANITIZED_TEXT_SQL = "make_valid_utf8(coalesce(text, ''))"

# Small enough for the arrays derived from a slice to fit in the CPU cache.
SLICE_BYTES = 2**19
_ROW_OVERHEAD_BYTES = 512

_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 4 * SLICE_BYTES

_shipped_app_ids: set[str] = set()
_ship_lock = Lock()


class OutputSchema:
    """The schema of the data that a Python function returns to Spark.

    Creating an instance also ships this package to the executors, so they do not need it installed,
    and limits the size of the Arrow batches that the session sends to Python.
    """

    def __init__(self, spark: SparkSession, ddl: str) -> None:
        _ship_package(spark)
        _limit_arrow_batch_size(spark)
        self.schema = StructType.fromDDL(ddl)
        self._arrow = to_arrow_schema(self.schema)

    def batch(self, columns: Columns) -> pa.RecordBatch:
        """Build an Arrow record batch from arrays or lists keyed by column name."""
        arrays = [pa.array(columns[field.name], field.type) for field in self._arrow]
        return pa.record_batch(arrays, schema=self._arrow)

    def table(self, columns: Columns) -> pa.Table:
        """Build an Arrow table from arrays or lists keyed by column name."""
        return pa.Table.from_batches([self.batch(columns)])


def with_computed_columns(
    rows: DataFrame,
    ddl: str,
    func: Callable[[pa.Array], Columns],
    input_sql: str = SANITIZED_TEXT_SQL,
) -> DataFrame:
    """Add the columns that ``func`` computes for each row from a string or binary expression."""
    output = OutputSchema(rows.sparkSession, ddl)

    @F.arrow_udf(output.schema)
    def compute_columns(values: pa.Array) -> pa.Array:
        batches = [
            output.batch(func(values[row_slice])) for row_slice in iter_slices(values)
        ]
        return pa.concat_arrays([batch.to_struct_array() for batch in batches])

    # A single-row generator prevents Catalyst from re-evaluating the UDF for a filter.
    generator = F.inline(F.array(compute_columns(F.expr(input_sql))))
    return rows.drop(*output.schema.names).select("*", generator)


def map_partitions(
    rows: DataFrame,
    ddl: str,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
) -> DataFrame:
    """Apply ``func`` to each partition's Arrow batches and return the resulting rows."""
    output = OutputSchema(rows.sparkSession, ddl)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield from map(output.batch, func(batches))
        _release_memory()

    return rows.mapInArrow(process_partition, output.schema)


def map_slices(
    rows: DataFrame,
    ddl: str,
    func: Callable[[pa.RecordBatch], Columns],
    by: str = "text",
) -> DataFrame:
    """Apply ``func`` to batch slices sized by the byte length of column ``by``."""

    def process_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        return (
            func(batch[row_slice])
            for batch in batches
            for row_slice in iter_slices(batch[by])
        )

    return map_partitions(rows, ddl, process_slices)


def iter_slices(values: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield slices of whole values up to ``max_bytes``. An oversized value gets its own slice."""
    sizes = pc.binary_length(values).fill_null(0).to_numpy().astype(np.int64)
    offsets = np.concatenate([[0], np.cumsum(sizes + _ROW_OVERHEAD_BYTES)])
    start = 0
    while start < len(values):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_bytes, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def batch_by_size[T](
    items: Iterable[T], size_of: Callable[[T], int], max_bytes: int
) -> Iterator[list[T]]:
    """Group consecutive items into batches, yielding each once it reaches ``max_bytes``."""
    batch, n_bytes = [], 0
    for item in items:
        batch.append(item)
        n_bytes += size_of(item) + _ROW_OVERHEAD_BYTES
        if n_bytes >= max_bytes:
            yield batch
            batch, n_bytes = [], 0
    if batch:
        yield batch


def iter_rows(batches: Iterable[pa.RecordBatch], by: str) -> Iterator[dict]:
    """Yield a partition's rows as Python dicts, converting one slice at a time."""
    for batch in batches:
        for row_slice in iter_slices(batch[by]):
            yield from batch[row_slice].to_pylist()


def as_columns(rows: list[Mapping[str, Any]]) -> Columns:
    """Transpose a non-empty list of rows with the same keys into columns."""
    return {name: [row[name] for row in rows] for name in rows[0]}


def _limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to a few slices each, unless the session already sets a limit.

    By default a batch holds up to 64 MiB, and both the JVM and Python keep off-heap copies of it.
    The setting must remain in place because Spark reads it only at execution time.
    """
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, _BATCH_BYTES)


def _release_memory() -> None:
    """Release unused pool memory so a reused Python worker does not retain it in later jobs."""
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


def _ship_package(spark: SparkSession) -> None:
    package_dir = Path(__file__).parents[1]
    sc = spark.sparkContext
    with _ship_lock:
        # A package imported from an archive was already distributed with ``--py-files``.
        if sc.applicationId in _shipped_app_ids or not package_dir.is_dir():
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for module in sorted(package_dir.rglob("*.py")):
                archive.write(module, module.relative_to(package_dir.parent))
        zip_path = (
            ManagedFolder(spark, scratch.new_scratch_path(spark, "code"))
            / "veilspan-modules.zip"
        )
        zip_path.write_bytes(buffer.getvalue())
        sc.addPyFile(zip_path.uri)
        _shipped_app_ids.add(sc.applicationId)
