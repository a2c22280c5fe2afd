"""Read text files (the CSV export and the token map) with line numbers."""

from pyspark.sql import DataFrame, SparkSession

from veilspan.operators.frames import aggregate
from veilspan.operators.numbering import add_row_numbers
from veilspan.operators.skew import Lookup
from veilspan.sources import scratch

# Low bits of ``line_id`` reserved for the line's position within its file split.
_SPLIT_LINE_BITS = 33

_SPLIT_COLUMNS = (
    "_metadata.file_path AS file_name",
    "_metadata.file_block_start AS split_start",
    "value AS line_text",
)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the files at ``path`` as ``line_id, file_name, line_no, line_text``."""
    return number_lines(spark.read.text(str(path)).selectExpr(*_SPLIT_COLUMNS))


def stream_splits(
    spark: SparkSession, path: str, files_per_batch: int = 1000
) -> DataFrame:
    """Stream lines from files arriving in a directory; use ``number_lines`` on each batch."""
    reader = spark.readStream.option("maxFilesPerTrigger", files_per_batch)
    return reader.text(str(path)).selectExpr(*_SPLIT_COLUMNS)


def number_lines(lines: DataFrame) -> DataFrame:
    """Add line numbers to the direct output of a file scan without shuffling the lines.

    A task reads each file split sequentially, so positions within a split are known locally and
    only the per-split line counts need to be shuffled. ``line_no`` starts at 1 in each file.
    ``line_id`` increases with file name and line number, but is not consecutive.
    """
    split_keys = ["file_name", "split_start"]
    # Materialize the scan, since a rescan may split files differently if the executors change.
    lines_with_ids = scratch.save(
        lines.selectExpr("*", "monotonically_increasing_id() AS serial")
    )
    split_offsets = aggregate(
        lines_with_ids, split_keys, first_serial="min(serial)", n_lines="count(*)"
    ).selectExpr(
        *split_keys,
        "first_serial",
        "sum(n_lines) OVER (PARTITION BY file_name ORDER BY split_start) - n_lines AS lines_before",
    )
    numbered_splits, _ = add_row_numbers(split_offsets, split_keys, "split_no", first=0)
    lines_with_offsets = Lookup.measure(numbered_splits).join(
        lines_with_ids, split_keys
    )
    return lines_with_offsets.selectExpr(
        f"shiftleft(split_no, {_SPLIT_LINE_BITS}) + serial - first_serial + 1 AS line_id",
        "file_name",
        "lines_before + serial - first_serial + 1 AS line_no",
        "line_text",
    )


def read_token_file(spark: SparkSession, path: str) -> DataFrame:
    """Read a token map from a text file where line ``n`` contains the token for node ``n``."""
    lines = read_lines(spark, path).filter("line_text != ''")
    return scratch.save(lines.selectExpr("line_no AS node_no", "line_text AS token"))
