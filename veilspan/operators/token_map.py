"""Mapping from time tree nodes to their secret tokens."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from veilspan.domain import DomainMismatch, TimeDomain
from veilspan.functions.cipher import hmac_hex
from veilspan.operators.frames import aggregate
from veilspan.operators.skew import ROW_OVERHEAD_BYTES, Lookup

_HMAC_BYTES = 32


def node_number_sql(lo: str, depth: str, domain: TimeDomain) -> str:
    """Return SQL for the number of the node at ``depth`` that starts at minute ``lo``."""
    return f"(shiftright({domain.leaves}L + {lo}, {depth}) - 2)"


def keyed_token_sql(node_no: str, key: bytes) -> str:
    """Return SQL for a node's hex-encoded HMAC token."""
    return hmac_hex(f"string({node_no})", key)


def _depth_conditions(domain: TimeDomain) -> dict[int, str]:
    """Map each stored depth to a SQL predicate matching its ``node_no`` range in the domain."""
    node_ranges = {depth: domain.node_numbers(depth) for depth in domain.depths}
    return {
        depth: f"node_no BETWEEN {numbers[0]} AND {numbers[-1]}"
        for depth, numbers in node_ranges.items()
    }


def _resolve_node_intervals(nodes_df: DataFrame, domain: TimeDomain) -> DataFrame:
    """Filter to the domain's stored nodes and add each node's depth and minute interval."""
    conditions = _depth_conditions(domain)
    when_clauses = " ".join(
        f"WHEN {condition} THEN {depth}" for depth, condition in conditions.items()
    )
    with_depth_df = nodes_df.filter(" OR ".join(conditions.values())).selectExpr(
        "*", f"CASE {when_clauses} END AS depth"
    )
    return with_depth_df.selectExpr(
        "*",
        f"shiftleft(node_no + 2, depth) - {domain.leaves} AS first_minute",
        f"shiftleft(node_no + 3, depth) - {domain.leaves + 1} AS last_minute",
    )


def _all_node_numbers(spark: SparkSession, domain: TimeDomain) -> DataFrame:
    return spark.range(domain.node_numbers(0).stop).toDF("node_no")


class TokenMap:
    """A one-to-one lookup table from ``node_no`` to ``token`` for a time domain.

    ``nodes`` holds the domain's nodes that have a token, with ``depth``, ``first_minute`` and
    ``last_minute``. Its size depends on the domain, not on the number of sessions.
    """

    def __init__(
        self,
        labels: DataFrame,
        domain: TimeDomain,
        size_stats: tuple[int, int] | None = None,
    ) -> None:
        self.domain = domain
        self.nodes = _resolve_node_intervals(
            labels.selectExpr("node_no", "token"), domain
        )
        self._labels = labels
        self._known_extent = size_stats

    @classmethod
    def keyed(
        cls, spark: SparkSession, key: bytes, domain: TimeDomain, binary: bool = False
    ) -> TokenMap:
        """Build a complete map whose tokens are hex or binary HMACs of the node numbers."""
        token_sql = keyed_token_sql("node_no", key)
        labels_df = _all_node_numbers(spark, domain).selectExpr(
            "node_no",
            f"unhex({token_sql}) AS token" if binary else f"{token_sql} AS token",
        )
        return cls(
            labels_df,
            domain,
            (domain.n_nodes, _HMAC_BYTES if binary else 2 * _HMAC_BYTES),
        )

    @cached_property
    def _extent(self) -> tuple[int, int]:
        """The number of mapped nodes and the maximum token length in bytes.

        Node numbers depend on the tree height, so a map built for a domain of a different
        length has its leaves below or above this tree's. This raises ``DomainMismatch``.
        """
        if self._known_extent:
            return self._known_extent
        domain = self.domain
        is_stored_node = " OR ".join(_depth_conditions(domain).values())
        n_nodes, max_token_bytes, n_leaves, n_below_leaves, n_above_top_level = (
            self._labels.selectExpr(
                f"count_if({is_stored_node})",
                f"coalesce(max(IF({is_stored_node}, octet_length(token), 0)), 0)",
                f"count_if({_depth_conditions(domain)[0]})",
                f"count_if(node_no >= {2 * domain.leaves - 2})",
                f"count_if(node_no < {domain.node_numbers(domain.depths[-1])[0]})",
            ).first()
        )
        if n_below_leaves > max(n_leaves, domain.minutes) or (
            n_above_top_level and not n_leaves
        ):
            raise DomainMismatch(f"the token map was not made for {domain}")
        return n_nodes, max_token_bytes

    @property
    def is_complete(self) -> bool:
        """Whether every node of the domain has a token."""
        return self._extent[0] == self.domain.n_nodes

    @property
    def token_bytes(self) -> int:
        """The maximum token length in bytes."""
        return self._extent[1]

    @property
    def node_bytes(self) -> int:
        """An upper bound on the size of one node row in a hash table, in bytes."""
        return ROW_OVERHEAD_BYTES + 8 * len(self.nodes.columns) + self.token_bytes

    def lookup(self, *columns: str) -> Lookup:
        """Return the given columns of ``nodes`` as a lookup table for joins."""
        return Lookup(
            self.nodes.selectExpr(*columns), self._extent[0] * self.node_bytes
        )

    def label(self, nodes_df: DataFrame) -> DataFrame:
        """Add ``node_no`` and ``token`` to rows of ``lo, depth``; a missing token is null."""
        numbered_df = nodes_df.selectExpr(
            "*", f"{node_number_sql('lo', 'depth', self.domain)} AS node_no"
        )
        joined_df = self.lookup("node_no", "token").join(
            numbered_df, ["node_no"], "left"
        )
        return joined_df.selectExpr(*numbered_df.columns, "token")

    def missing_nodes(self) -> DataFrame:
        """Return the domain's nodes that have no token. Searches miss the minutes they cover."""
        expected_df = _resolve_node_intervals(
            _all_node_numbers(self.nodes.sparkSession, self.domain), self.domain
        )
        if self.is_complete:
            return expected_df.filter("false")
        return self.lookup("node_no").join(expected_df, ["node_no"], "anti")

    def check_distinct(self) -> None:
        """Raise ``ValueError`` on duplicate tokens, which would cause false positives in searches."""
        if not aggregate(self.nodes, ["token"], n="count(*)").filter("n > 1").isEmpty():
            raise ValueError("the token map gives one token to several nodes")
