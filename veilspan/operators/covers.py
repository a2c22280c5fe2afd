"""Split minute intervals into pieces and compute the range cover of each piece.

An interval runs from ``first_minute`` to ``last_minute``, inclusive. There are two split modes.
Aligned pieces are the interval's intersections with the chunks. The five-column store splits one
minute later and starts the last piece on the chunk boundary, so [60, 130] gives [60, 64] [65, 128]
[128, 130]; existing stored rows depend on this behaviour.

The covers are the best range cover and the uniform range cover of Kiayias, Papadopoulos,
Triandopoulos and Zacharias, "Delegatable Pseudorandom Functions and Applications" (CCS 2013).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from veilspan.domain import TimeDomain
from veilspan.functions.masks import highest_bit
from veilspan.operators.frames import with_columns
from veilspan.operators.skew import ROW_OVERHEAD_BYTES, Lookup

_NODE_BYTES = 32


@dataclass(frozen=True)
class IntervalSplitter:
    """Builds SQL that splits intervals into pieces, each identified by the chunk it starts in."""

    domain: TimeDomain
    aligned: bool = False

    @property
    def overhang(self) -> int:
        """Number of minutes a piece may extend into the next chunk."""
        return 0 if self.aligned else 1

    @property
    def covers_whole_piece(self) -> str:
        """SQL predicate: the node at ``first_minute`` and ``depth`` is in a middle piece's cover.

        Such a cover has one node per depth plus one extra minute. Node sizes halve towards the end
        of the chunk if pieces are aligned, and otherwise double from its second minute onwards.
        """
        chunk_minutes = self.domain.chunk_minutes
        offset = f"first_minute % {chunk_minutes}"
        if self.aligned:
            return f"{offset} IN ({chunk_minutes} - shiftleft(2, depth), {chunk_minutes - 1})"
        return f"{offset} = shiftleft(1, depth) OR {offset} + depth = 0 AND first_minute > 0"

    def with_chunks(self, intervals_df: DataFrame) -> DataFrame:
        """Add ``first_chunk`` and ``last_chunk``, the chunk indexes of the first and last piece."""
        chunk_minutes = self.domain.chunk_minutes
        return intervals_df.selectExpr(
            "*",
            f"first_minute div {chunk_minutes} AS first_chunk",
            f"greatest(first_minute, last_minute - {self.overhang}) div {chunk_minutes} AS last_chunk",
        )

    def offsets(self, chunk: str) -> tuple[str, str]:
        """Return SQL for a piece's first and last minute, relative to the start of its chunk."""
        chunk_minutes = self.domain.chunk_minutes
        first_offset = (
            f"CASE {chunk} WHEN first_chunk THEN first_minute % {chunk_minutes}"
            f" WHEN last_chunk THEN 0 ELSE {self.overhang} END"
        )
        return (
            first_offset,
            f"least(last_minute - {chunk_minutes} * {chunk}, {chunk_minutes - 1 + self.overhang})",
        )

    def shape(self, chunk: str) -> str:
        """Return SQL for a piece's join key into the ``build_cover_lookup`` table."""
        first_offset, last_offset = self.offsets(chunk)
        return f"({first_offset} * {self.domain.chunk_minutes + 1} + {last_offset})"


def _with_piece_rows(intervals_df: DataFrame, splitter: IntervalSplitter) -> DataFrame:
    chunks_df = splitter.with_chunks(intervals_df)
    return chunks_df.selectExpr(
        "*", "posexplode(sequence(first_chunk, last_chunk)) AS (nth, chunk)"
    )


def _other_columns(intervals_df: DataFrame) -> list[str]:
    return [
        name
        for name in intervals_df.columns
        if name not in ("first_minute", "last_minute")
    ]


def split_intervals(intervals_df: DataFrame, splitter: IntervalSplitter) -> DataFrame:
    """Return one row per piece, with a 1-based ``piece_no`` and the piece's own bounds."""
    first_offset, last_offset = splitter.offsets("chunk")
    chunk_start = f"{splitter.domain.chunk_minutes} * chunk"
    return _with_piece_rows(intervals_df, splitter).selectExpr(
        *_other_columns(intervals_df),
        "nth + 1 AS piece_no",
        f"{chunk_start} + {first_offset} AS first_minute",
        f"{chunk_start} + {last_offset} AS last_minute",
    )


def cover_intervals(
    intervals_df: DataFrame, splitter: IntervalSplitter, uniform: bool = True
) -> DataFrame:
    """Return one row per piece and cover node, with ``piece_no``, ``lo`` and ``depth``."""
    pieces_df = _with_piece_rows(intervals_df, splitter).selectExpr(
        "*", f"{splitter.shape('chunk')} AS shape"
    )
    cover_lookup = build_cover_lookup(
        intervals_df.sparkSession, splitter.domain, uniform
    )
    nodes_df = cover_lookup.join(pieces_df, ["shape"], "left").selectExpr(
        "*", "inline_outer(nodes)"
    )
    return nodes_df.selectExpr(
        *_other_columns(intervals_df),
        "nth + 1 AS piece_no",
        f"{splitter.domain.chunk_minutes} * chunk + lo AS lo",
        "bit_count(size - 1) AS depth",
    )


def build_cover_lookup(
    spark: SparkSession, domain: TimeDomain, uniform: bool = True
) -> Lookup:
    """Build a lookup from every possible piece ``shape`` to its chunk-relative cover ``nodes``.

    A cover depends only on the piece's position within its chunk. A 64-minute chunk has 2,145
    possible shapes, so each cover is computed once and joined to the sessions.
    """
    n_offsets = domain.chunk_minutes + 1
    pieces_df = spark.range(n_offsets**2).selectExpr(
        "id AS shape",
        f"int(id div {n_offsets}) AS low",
        f"int(id % {n_offsets}) AS high",
    )
    covers_df = with_cover(pieces_df.filter("low <= high"), domain, uniform).selectExpr(
        "shape", "nodes"
    )
    max_nodes = 2 * (len(domain.depths) + 1)
    n_shapes = n_offsets * (n_offsets + 1) // 2
    return Lookup(covers_df, n_shapes * (ROW_OVERHEAD_BYTES + max_nodes * _NODE_BYTES))


def with_cover(
    pieces_df: DataFrame, domain: TimeDomain, uniform: bool = True
) -> DataFrame:
    """Add ``nodes``, an array of disjoint ``(lo, size)`` ranges covering ``low`` to ``high``.

    The piece is split at its highest tree boundary, with ``below`` minutes before the boundary and
    ``above`` minutes from it onwards. The dyadic cover has one node per set bit of these counts.

    Its node sizes leak the piece's position. The uniform cover halves nodes until the sizes
    depend only on the length: the last node of a given size is halved whenever the smaller
    nodes sum to less than that size minus one.
    """
    sizes = (
        f"array({', '.join(str(2**depth) for depth in range(len(domain.depths) + 1))})"
    )
    boundary = f"high - high % shiftleft(1, {highest_bit('low ^ high')})"
    split_df = with_columns(
        pieces_df, below=f"{boundary} - low", above=f"high + 1 - ({boundary})"
    )

    def build_nodes_sql(condition: str, lo: str) -> str:
        selected_sizes = f"filter({sizes}, n -> {condition})"
        return f"transform({selected_sizes}, n -> named_struct('lo', {lo}, 'size', n))"

    left_nodes = build_nodes_sql("(below & n) != 0", "low + below % n")
    right_nodes = build_nodes_sql("(above & n) != 0", "high + 1 - above % (2 * n)")
    if not uniform:
        return split_df.selectExpr(
            *pieces_df.columns, f"concat({left_nodes}, {right_nodes}) AS nodes"
        )

    # A halved node lies at the end of the smallest dyadic node that is at least as large.
    candidate_sizes = "((below | above) & -n)"
    source_size = f"({candidate_sizes} & -{candidate_sizes})"
    source_end = f"IF((above & {source_size}) != 0, high + 1 - above % n, low + below % n + {source_size})"
    halved_nodes = build_nodes_sql(
        f"{candidate_sizes} != 0 AND below % n + above % n < n - 1", f"{source_end} - n"
    )
    child_nodes = """
        flatten(transform(halved, node -> transform(array(0, 1), side -> named_struct(
            'lo', node.lo + side * shiftright(node.size, 1), 'size', shiftright(node.size, 1)))))"""
    return with_columns(split_df, halved=halved_nodes).selectExpr(
        *pieces_df.columns,
        f"array_except(concat({left_nodes}, {right_nodes}, {child_nodes}), halved) AS nodes",
    )


def uniform_cover_size_sql(minutes: str) -> str:
    """Return SQL for the number of nodes in the uniform cover of a piece of the given length."""
    return f"({highest_bit(f'{minutes} + 1')} + bit_count({minutes} + 1) - 1)"
