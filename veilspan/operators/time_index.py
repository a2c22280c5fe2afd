"""Label each session with the index nodes that cover its minute interval."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame

from veilspan.domain import CHUNK_LENGTHS, TimeDomain
from veilspan.functions.token_lists import format_entry, pack
from veilspan.operators.covers import (
    IntervalSplitter,
    build_cover_lookup,
    uniform_cover_size_sql,
)
from veilspan.operators.frames import aggregate, with_columns
from veilspan.operators.skew import Lookup
from veilspan.operators.token_map import TokenMap
from veilspan.sources import scratch

# Ratio between consecutive segment lengths.
_SEGMENT_GROWTH_FACTOR = 16


@dataclass(frozen=True)
class Indexer:
    """Labels whole intervals without a shuffle.

    Exploding sessions into nodes, joining the token map and collecting the tokens again would
    shuffle the whole table. Instead, the map is regrouped into lookups so a session stays one row:

    * ``shapes`` holds the offsets of a piece's nodes within their chunk's label array;
    * ``chunks`` holds each chunk's label array, used for an interval's first and last pieces;
    * ``stretches`` holds the labels of segments (runs of full pieces), used for the middle pieces.

    All three are bounded by the time domain, and the work per session is bounded by its length.
    """

    cuts: IntervalSplitter
    shapes: Lookup
    chunks: Lookup
    stretches: Lookup

    @classmethod
    def of_entries(cls, token_map: TokenMap) -> Indexer:
        """Build an indexer for the five-column store, whose labels are ``token,depth`` entries."""
        return cls._build(
            token_map,
            IntervalSplitter(token_map.domain),
            format_entry("token", "depth"),
        )

    @classmethod
    def of_tokens(cls, token_map: TokenMap) -> Indexer:
        """Build an indexer for the sealed layout, which labels aligned pieces with bare tokens."""
        return cls._build(
            token_map, IntervalSplitter(token_map.domain, aligned=True), "token"
        )

    @classmethod
    def _build(
        cls, token_map: TokenMap, splitter: IntervalSplitter, label_sql: str
    ) -> Indexer:
        domain = splitter.domain
        shapes = build_cover_lookup(token_map.nodes.sparkSession, domain)
        nodes = token_map.nodes
        if not token_map.is_complete:
            nodes = nodes.unionByName(
                token_map.missing_nodes(), allowMissingColumns=True
            )
        sort_key = f"first_minute * {len(domain.depths)} + depth AS nth"
        labelled = nodes.selectExpr(
            "first_minute", "depth", sort_key, f"{label_sql} AS label"
        )
        n_chunk_labels = domain.n_nodes + domain.n_chunks
        n_segment_labels = (
            2
            * len(_segment_lengths(domain))
            * domain.n_chunks
            * _full_chunk_cover_size(domain)
        )
        return cls(
            splitter,
            shapes.view("shape", f"{_node_slots_sql(domain)} AS slots"),
            Lookup(
                _build_chunk_labels(labelled, domain),
                n_chunk_labels * token_map.node_bytes,
            ),
            Lookup(
                _build_segment_labels(labelled, splitter),
                n_segment_labels * token_map.node_bytes,
            ),
        )

    def saved(self) -> Indexer:
        """Return a copy with its lookup tables materialized, for reuse across batches."""
        lookups = self.shapes, self.chunks, self.stretches
        tables = scratch.save_concurrently([lookup.table for lookup in lookups])
        return Indexer(
            self.cuts,
            *(replace(lookup, table=table) for lookup, table in zip(lookups, tables)),
        )

    def with_labels(self, intervals: DataFrame) -> DataFrame:
        """Add ``labels``, an unordered array covering ``first_minute`` to ``last_minute``."""
        rows = self.cuts.with_chunks(intervals)
        rows = self._with_piece(rows, "first_chunk", "head")
        rows = self._with_piece(
            rows, "IF(last_chunk > first_chunk, last_chunk, NULL)", "tail"
        )
        rows = self._with_whole_pieces(rows, "middle")
        labels_sql = (
            "concat(head, coalesce(middle, array()), coalesce(tail, array())) AS labels"
        )
        return rows.selectExpr(*intervals.columns, labels_sql)

    def with_token_list(
        self, intervals: DataFrame, output_column: str = "c3"
    ) -> DataFrame:
        """Add the labels, serialized in the five-column store's token list format."""
        packed_sql = f"{pack('labels')} AS {output_column}"
        return self.with_labels(intervals).selectExpr(*intervals.columns, packed_sql)

    def _with_piece(
        self, rows: DataFrame, chunk_sql: str, output_column: str
    ) -> DataFrame:
        keyed = rows.selectExpr(
            "*", f"{chunk_sql} AS chunk", f"{self.cuts.shape(chunk_sql)} AS shape"
        )
        joined = self.chunks.join(
            self.shapes.join(keyed, ["shape"], "left"), ["chunk"], "left"
        )
        labels_sql = "IF(chunk IS NULL, NULL, transform(slots, slot -> by_slot[slot]))"
        return joined.selectExpr(*rows.columns, f"{labels_sql} AS {output_column}")

    def _with_whole_pieces(self, rows: DataFrame, output_column: str) -> DataFrame:
        domain = self.cuts.domain
        n_pieces = "(last_chunk - first_chunk - 1)"
        when_clauses = " ".join(
            f"WHEN {n_pieces} <= {length} THEN {length}"
            for length in _segment_lengths(domain)
        )
        segment_length = f"CASE WHEN {n_pieces} < 1 THEN NULL {when_clauses} END"
        keyed = rows.selectExpr(
            "*",
            f"{segment_length} AS stretch_length",
            f"(first_chunk + 1) div {segment_length} AS stretch",
        )
        joined = self.stretches.join(keyed, ["stretch_length", "stretch"], "left")
        cover_size = _full_chunk_cover_size(domain)
        start = f"int((first_chunk + 1) % stretch_length * {cover_size} + 1)"
        labels_sql = f"slice(in_order, {start}, int({n_pieces} * {cover_size}))"
        return joined.selectExpr(*rows.columns, f"{labels_sql} AS {output_column}")


def _node_slots_sql(domain: TimeDomain) -> str:
    """Build SQL for the offsets of ``nodes`` within their chunk, ordered by start and depth."""
    n_preceding = " + ".join(
        f"shiftright(node.lo + {2**d - 1}, {d})" for d in domain.depths
    )
    return f"transform(nodes, node -> {n_preceding} + bit_count(node.size - 1))"


def _full_chunk_cover_size(domain: TimeDomain) -> int:
    """Return the number of nodes that cover a chunk-length piece."""
    return len(domain.depths) + 1


def _segment_lengths(domain: TimeDomain) -> list[int]:
    lengths = [_SEGMENT_GROWTH_FACTOR]
    while lengths[-1] < domain.n_chunks:
        lengths.append(lengths[-1] * _SEGMENT_GROWTH_FACTOR)
    return lengths


def _collect_labels_in_time_order(
    labelled: DataFrame, keys: Sequence[str], output_column: str
) -> DataFrame:
    """Collect each group's labels into a time-ordered array, whose size the domain bounds."""
    partitioned = labelled.repartition(*keys)
    grouped = aggregate(partitioned, keys, nodes="collect_list(struct(nth, label))")
    return grouped.selectExpr(*keys, f"sort_array(nodes).label AS {output_column}")


def _build_chunk_labels(labelled: DataFrame, domain: TimeDomain) -> DataFrame:
    """Build each chunk's ``by_slot`` label array, including the first minute of the next chunk."""
    length = domain.chunk_minutes
    chunk_sql = f"first_minute div {length}"
    chunks_sql = f"IF(depth = 0 AND first_minute % {length} = 0, array({chunk_sql}, {chunk_sql} - 1), array({chunk_sql}))"
    exploded = labelled.selectExpr("*", f"explode({chunks_sql}) AS chunk")
    return _collect_labels_in_time_order(exploded, ["chunk"], "by_slot")


def _build_segment_labels(labelled: DataFrame, splitter: IntervalSplitter) -> DataFrame:
    """Build the ``in_order`` array of full-piece labels for overlapping segments of chunks.

    Segment ``i`` of length ``n`` holds the ``2n`` chunks starting at ``i * n``, so any run of up
    to ``n`` pieces is a slice of the single segment whose first half contains the run's start.
    """
    chunk_sql = (
        f"(first_minute - {splitter.overhang}) div {splitter.domain.chunk_minutes}"
    )
    segments_sql = ", ".join(
        f"struct({length} AS stretch_length, {chunk_sql} div {length} - {offset} AS stretch)"
        for length in _segment_lengths(splitter.domain)
        for offset in (0, 1)
    )
    exploded = labelled.filter(splitter.covers_whole_piece).selectExpr(
        "*", f"inline(array({segments_sql}))"
    )
    return _collect_labels_in_time_order(
        exploded.filter("stretch >= 0"), ["stretch_length", "stretch"], "in_order"
    )


def split_into_periods(intervals: DataFrame, domain: TimeDomain) -> DataFrame:
    """Split intervals that extend past the domain into consecutive periods of the domain's length.

    Each output row has a ``period_no`` and minute offsets relative to that period's start, so
    every period can be indexed like the first.
    """
    length = domain.minutes
    periods_sql = f"explode(sequence(int(first_minute div {length}), int(last_minute div {length})))"
    return with_columns(
        intervals.selectExpr("*", f"{periods_sql} AS period_no"),
        first_minute=f"greatest(first_minute - {length}L * period_no, 0)",
        last_minute=f"least(last_minute - {length}L * period_no, {length - 1})",
    )


def compute_index_cost(
    intervals: DataFrame, query_ranges: DataFrame, chunk_lengths: Sequence[int]
) -> DataFrame:
    """Compute index and query sizes analytically for each chunk length, assuming aligned splits.

    ``intervals`` holds the sessions' minute ranges and ``query_ranges`` those of the queries.
    """
    if not chunk_lengths or not set(chunk_lengths) <= set(CHUNK_LENGTHS):
        raise ValueError(f"chunk lengths must be among {CHUNK_LENGTHS}")
    chunk_lengths_sql = (
        f"explode(array({', '.join(map(str, set(chunk_lengths)))})) AS chunk_minutes"
    )

    split_intervals = intervals.selectExpr(
        "first_minute", "last_minute", chunk_lengths_sql
    ).selectExpr(
        "chunk_minutes",
        "last_minute div chunk_minutes - first_minute div chunk_minutes + 1 AS n_pieces",
        "least(last_minute, first_minute | (chunk_minutes - 1)) - first_minute + 1 AS head",
        "last_minute % chunk_minutes + 1 AS tail",
    )
    remaining_nodes_sql = f"{uniform_cover_size_sql('tail')} + (n_pieces - 2) * {uniform_cover_size_sql('chunk_minutes')}"
    index_costs = split_intervals.selectExpr(
        "chunk_minutes",
        "n_pieces",
        f"{uniform_cover_size_sql('head')} + IF(n_pieces > 1, {remaining_nodes_sql}, 0) AS n_nodes",
    )
    query_costs = (
        query_ranges.selectExpr("first_minute", "last_minute", chunk_lengths_sql)
        .selectExpr(
            "*", "explode(sequence(0, bit_count(chunk_minutes - 1) - 1)) AS depth"
        )
        .selectExpr(
            "chunk_minutes",
            "shiftright(last_minute, depth) - shiftright(first_minute, depth) + 1 AS n_query_nodes",
        )
    )
    costs = index_costs.unionByName(query_costs, allowMissingColumns=True).unionByName(
        intervals.sparkSession.sql(f"SELECT {chunk_lengths_sql}"),
        allowMissingColumns=True,
    )
    return aggregate(
        costs,
        ["chunk_minutes"],
        n_pieces="coalesce(sum(n_pieces), 0)",
        n_nodes="coalesce(sum(n_nodes), 0)",
        max_nodes="coalesce(max(n_nodes), 0)",
        n_query_nodes="coalesce(sum(n_query_nodes), 0)",
    )
