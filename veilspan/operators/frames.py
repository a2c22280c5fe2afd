"""DataFrame helpers shared by the operators."""

from collections.abc import Sequence
from hashlib import sha256

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Adjacent rows are similar, so keeping them together improves aggregation and compression.
_NEIGHBOURING_ROWS = 64
_MAX_SPREAD_TASKS = 64

# Number of sessions that fit in one task's memory, including all their tokens.
ROWS_PER_TASK = 200_000


def with_columns(rows: DataFrame, **columns: str) -> DataFrame:
    """Add or replace columns, given as SQL expressions."""
    return rows.withColumns({name: F.expr(sql) for name, sql in columns.items()})


def with_columns_evaluated_once(rows: DataFrame, **columns: str) -> DataFrame:
    """Add columns that must be evaluated only once per row.

    Catalyst pushes a filter below a projection by inlining the projected expression at every
    reference in the filter, which would parse or decrypt a value repeatedly. A single-row
    generator blocks this predicate pushdown and stays within whole-stage codegen.
    """
    fields = ", ".join(f"{sql} AS {name}" for name, sql in columns.items())
    return rows.selectExpr("*", f"inline(array(struct({fields})))")


def aggregate(rows: DataFrame, keys: Sequence[str], **aggregates: str) -> DataFrame:
    """Group by SQL expressions and compute named SQL aggregates."""
    grouped = rows.groupBy(*(F.expr(key) for key in keys))
    return grouped.agg(
        *(F.expr(f"{sql} AS {name}") for name, sql in aggregates.items())
    )


def spread(scan_df: DataFrame) -> DataFrame:
    """Repartition a scan of a few small Parquet files across cores before expensive per-row work.

    Other inputs are returned unchanged, so a large table is never shuffled. Use only on scans:
    getting the partition count of a plan with shuffles would execute it.
    """
    n_partitions = min(
        scan_df.sparkSession.sparkContext.defaultParallelism, _MAX_SPREAD_TASKS
    )
    n_files = len(scan_df.inputFiles())
    # Spark creates one split per core even for a small file, but a row group goes to a single split.
    if (
        0 < 2 * n_files <= n_partitions
        and scan_df.rdd.getNumPartitions() <= n_partitions + n_files
    ):
        return scan_df.repartition(
            n_partitions, F.expr(f"_metadata.row_index div {_NEIGHBOURING_ROWS}")
        )
    return scan_df


def estimate_partition_count(rows: DataFrame) -> int:
    """Estimate the partitions needed to sort or group the rows without spilling. Runs a count."""
    min_partitions = rows.count() // ROWS_PER_TASK + 1
    return (
        max(min_partitions, rows.sparkSession.sparkContext.defaultParallelism)
        if min_partitions > 1
        else 1
    )


def repartition_if_large(
    rows: DataFrame, *keys: str, by_range: bool = False
) -> DataFrame:
    """Repartition by ``keys`` if there are more rows than one task can sort in memory.

    Use before a step that expands the data: shuffling now is far cheaper than spilling later.
    """
    if (n_partitions := estimate_partition_count(rows)) == 1:
        return rows
    return (
        rows.repartitionByRange(n_partitions, *keys)
        if by_range
        else rows.repartition(n_partitions, *keys)
    )


def spans_files(scan_df: DataFrame, column: str) -> bool:
    """Return whether any value of ``column`` occurs in more than one scanned file."""
    value_files_df = scan_df.select(column, "_metadata.file_path").distinct()
    return (
        not aggregate(value_files_df, [column], n="count(*)").filter("n > 1").isEmpty()
    )


def with_row_id(rows: DataFrame) -> DataFrame:
    """Add a unique ``row_id`` to distinguish duplicate rows, without a shuffle.

    Rows are first sorted within each partition, so a task retried after executor loss assigns
    the same ids to the same rows regardless of input order.
    """
    sorted_df = rows.sortWithinPartitions(*rows.columns)
    return sorted_df.selectExpr("*", "monotonically_increasing_id() AS row_id")


def with_scan_id(scan_df: DataFrame) -> DataFrame:
    """Like ``with_row_id``, but skip the sort if Parquet row index metadata is available.

    The rows may have been filtered or repartitioned since the scan, but not duplicated by a join.
    """
    row_id_expr = "struct(xxhash64(_metadata.file_path, spark_partition_id()), _metadata.row_index)"
    try:
        metadata_fields = (
            scan_df.select(scan_df.metadataColumn("_metadata")).schema[0].dataType.names
        )
    except AnalysisException:
        metadata_fields = []
    return (
        scan_df.selectExpr("*", f"{row_id_expr} AS row_id")
        if "row_index" in metadata_fields
        else with_row_id(scan_df)
    )


def compute_content_digest(rows: DataFrame, *context: str) -> str:
    """Compute a short digest of the rows and ``context`` in one pass, ignoring row order."""
    hash_args = ", ".join(f"{name} IS NULL, {name}" for name in rows.columns)
    totals = rows.selectExpr(
        "count(*)", f"sum(CAST(xxhash64({hash_args}) AS decimal(28)))"
    ).first()
    return sha256(repr((*totals, *context)).encode()).hexdigest()[:24]
