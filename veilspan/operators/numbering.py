"""Consecutive global row numbers, without moving the table into a single partition."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame

from veilspan.operators.frames import aggregate, with_row_id
from veilspan.operators.skew import Lookup
from veilspan.sources import scratch

# Sort order for assigning new ids to sessions.
SESSION_ORDER = (
    "record_id",
    "association_time",
    "mac_address",
    "access_point",
    "duration_s",
)


def add_row_numbers(
    df: DataFrame, order_by: Sequence[Column | str], output_column: str, first: int = 1
) -> tuple[DataFrame, int]:
    """Add row numbers starting at ``first`` as ``output_column``; also return the row count.

    The rows are range-partitioned, sorted and saved, which keeps the partitions stable even if
    executors are lost later. Partition sizes then give each partition its offset. Rows that tie on
    ``order_by`` share a partition, so end it with a unique column if there can be many ties.
    """
    partitioned = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    saved = scratch.save(
        partitioned.selectExpr(
            "*",
            "spark_partition_id() AS range_no",
            "monotonically_increasing_id() AS range_serial",
        )
    )
    partition_sizes = aggregate(
        saved, ["range_no"], first_serial="min(range_serial)", n="count(*)"
    )
    offsets, total_rows = {}, 0
    for partition_id, first_serial, n_rows in sorted(partition_sizes.collect()):
        offsets[partition_id] = total_rows - first_serial
        total_rows += n_rows
    offsets_sql = ", ".join(
        f"{offsets.get(i, 0)}L" for i in range(max(offsets, default=0) + 1)
    )
    row_number_expr = (
        f"range_serial + array({offsets_sql})[range_no] + {first}L AS {output_column}"
    )
    return saved.selectExpr(*df.columns, row_number_expr), total_rows


def add_row_numbers_by_block(
    df: DataFrame,
    block_expr: str,
    order_by: Sequence[str],
    output_column: str,
    first: int = 1,
) -> DataFrame:
    """Like ``add_row_numbers``, but avoids materializing input that is cheap to scan twice.

    ``block_expr`` must be non-decreasing in the sort order, with a bounded number of rows per value.
    Row numbers then depend only on the block sizes, not on the single shuffle's range boundaries.
    Consecutive partitions of the result hold consecutive row numbers.
    """
    keyed = df.selectExpr("*", f"{block_expr} AS block")
    block_sizes = aggregate(keyed, ["block"], n="count(*)")
    n_bytes = Lookup.measure(
        block_sizes.selectExpr("string(block) AS block", "n")
    ).n_bytes
    offsets = Lookup(block_sizes, n_bytes).view(
        "block", "sum(n) OVER (ORDER BY block) - n AS earlier"
    )
    if not offsets.is_small:
        return add_row_numbers(df, order_by, output_column, first)[
            0
        ].repartitionByRange(output_column)
    rank_expr = (
        f"row_number() OVER (PARTITION BY block ORDER BY {', '.join(order_by)}) AS nth"
    )
    ranked = offsets.join(
        keyed.repartitionByRange("block").selectExpr("*", rank_expr), ["block"]
    )
    return ranked.selectExpr(
        *df.columns, f"{first - 1}L + earlier + nth AS {output_column}"
    )


def next_record_id(store: DataFrame) -> int:
    """Return the store's maximum record id plus one, or 1 if the store is empty."""
    return store.selectExpr("coalesce(max(record_id), 0) + 1").first()[0]


def assign_record_ids(sessions: DataFrame, first_id: int) -> DataFrame:
    """Assign each session a ``new_id`` that is independent of input partitioning and order."""
    df = with_row_id(sessions.selectExpr(*SESSION_ORDER))
    order_by = [*(df[name].asc_nulls_last() for name in SESSION_ORDER), "row_id"]
    numbered, _ = add_row_numbers(df, order_by, "new_id", first_id)
    return numbered.selectExpr("new_id", *SESSION_ORDER)
