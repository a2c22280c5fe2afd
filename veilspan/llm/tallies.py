"""Aggregate n-gram counts across blocks and return to each block the totals for its n-grams.

A *request* is one row with a sender's n-grams in one hash range. The shard that owns the range
sums its requests and sends each a *response* containing only the counts, in request order.

With an all-to-all exchange, the row count would grow quadratically with corpus size, and a frequent
word's shard would receive requests from every block. Shards are therefore arranged in levels, as
in a tree aggregation (Zhao and Canny, "Kylix: a sparse allreduce for commodity clusters", ICPP
2014). A lower-level shard merges requests from a few senders and forwards them to the next level,
which has narrower ranges; responses follow the reverse path. The row count per level is then linear
in corpus size, and three levels support more than 100 million shards.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from veilspan.llm.arrays import changes, mix_bits
from veilspan.llm.packing import pack, pack_sorted, unpack, unpack_sorted
from veilspan.llm.tasks import Columns, OutputSchema
from veilspan.sources import scratch

MAX_FAN_OUT = 512

REQUEST_SCHEMA = (
    "shard bigint, sender bigint, ngrams binary, retained binary, deleted binary"
)
_RESPONSE_SCHEMA = (
    "shard bigint, sender bigint, counts binary, retained_counts binary, n_seen bigint"
)


@dataclass(frozen=True)
class Tally:
    """Sorted, distinct n-grams with their counts in the retained and deleted training splits.

    A split's counts are None if it does not contribute to the tally.
    """

    ngrams: np.ndarray
    retained: np.ndarray | None
    deleted: np.ndarray | None

    @classmethod
    def merged(cls, requests: pa.Table) -> tuple[Tally, list[np.ndarray]]:
        """Sum the requests into one tally and return it with each request's indices into it."""
        request_ngrams = [
            unpack_sorted(packed) for packed in requests["ngrams"].to_pylist()
        ]
        ngrams, inverse = np.unique(np.concatenate(request_ngrams), return_inverse=True)
        indices = np.split(
            inverse, np.cumsum([len(part) for part in request_ngrams])[:-1]
        )

        def sum_counts(column: pa.ChunkedArray) -> np.ndarray | None:
            if column.null_count == len(column):
                return None
            sums = np.zeros(len(ngrams), np.int64)
            for idx, packed in zip(indices, column.to_pylist(), strict=True):
                if packed is not None:
                    sums[idx] += unpack(packed)
            return sums

        return (
            cls(
                ngrams,
                sum_counts(requests["retained"]),
                sum_counts(requests["deleted"]),
            ),
            indices,
        )

    def questions(self, sender: int, home_shard: int, n_ranges: int) -> Columns:
        """Split into requests to the ``n_ranges`` consecutive shards containing ``home_shard``."""
        range_ids = ((self.ngrams >> 32) * n_ranges >> 32).view(np.int64)
        starts = np.flatnonzero(changes(range_ids))

        def pack_by_range(counts: np.ndarray | None) -> list[bytes | None]:
            if counts is None:
                return [None] * len(starts)
            return [pack(part) for part in np.split(counts, starts[1:])]

        return {
            "shard": home_shard - home_shard % n_ranges + range_ids[starts],
            "sender": np.full(len(starts), sender),
            "ngrams": [pack_sorted(part) for part in np.split(self.ngrams, starts[1:])],
            "retained": pack_by_range(self.retained),
            "deleted": pack_by_range(self.deleted),
        }


@dataclass(frozen=True)
class ShardTopology:
    """Levels of ``fan_out ** n_levels`` shards each, with at most ``fan_out`` requests per sender."""

    fan_out: int
    n_levels: int

    @classmethod
    def at_least(cls, n_shards: int, max_fan_out: int = MAX_FAN_OUT) -> ShardTopology:
        """Choose the fewest levels, then the smallest fan-out, that give at least ``n_shards``."""
        if max_fan_out < 2:
            raise ValueError("max_fan_out must be at least 2")
        n_levels = next(n for n in count(1) if max_fan_out**n >= n_shards)
        lower_bound = math.floor(n_shards ** (1 / n_levels))
        return cls(
            next(n for n in count(lower_bound) if n**n_levels >= n_shards), n_levels
        )

    def ask(self, block_id: int, tally: Tally) -> Columns:
        """Build a block's requests to the lowest level."""
        home_shard = (
            int(mix_bits(np.array([block_id]))[0]) % self.fan_out**self.n_levels
        )
        return tally.questions(block_id, home_shard, self.fan_out)

    def answers(self, requests: DataFrame) -> list[DataFrame]:
        """Return materialized DataFrames that together contain one response per block request.

        A response has ``counts`` over all training texts, plus ``retained_counts`` if the request
        includes the deleted split. ``n_seen`` sums to the number of distinct training n-grams.

        Each level stores a copy of the n-grams until its responses arrive, so the hashes are
        processed in as many passes as there are levels to keep about one copy on disk at a time.
        """
        n_passes = min(self.n_levels, self.fan_out)
        pass_sql = f"shard % {self.fan_out} % {n_passes}"
        return [
            self._answered(requests.filter(f"{pass_sql} = {n}"), 1)
            for n in range(n_passes)
        ]

    def merge(self, requests: DataFrame, level: int) -> DataFrame:
        """Merge each lower-level shard's requests into two row types: requests to the next level,
        and routing rows whose ``places`` index each sender's n-grams within those requests.
        """
        output = OutputSchema(
            requests.sparkSession,
            f"{REQUEST_SCHEMA}, places binary, has_deleted boolean",
        )
        n_ranges = self.fan_out ** (level + 1)

        def to_batch(columns: Columns) -> pa.RecordBatch:
            null_columns = dict.fromkeys(
                output.schema.names, [None] * len(columns["shard"])
            )
            return output.batch({**null_columns, **columns})

        def merge_shard(group: pa.Table) -> pa.Table:
            (tally, indices), shard = Tally.merged(group), group["shard"][0].as_py()
            routes = {
                **_get_sender_columns(group),
                "places": [pack_sorted(idx) for idx in indices],
            }
            next_requests = tally.questions(shard, shard, n_ranges)
            return pa.Table.from_batches([to_batch(next_requests), to_batch(routes)])

        return requests.groupBy("shard").applyInArrow(merge_shard, output.schema)

    @scratch.result_only
    def _answered(self, requests: DataFrame, level: int) -> DataFrame:
        if level == self.n_levels:
            return _sum_counts_by_shard(requests)
        merged = scratch.save(self.merge(requests, level))
        next_requests = merged.filter("has_deleted IS NULL").drop(
            "places", "has_deleted"
        )
        routes = merged.filter("has_deleted IS NOT NULL").drop(
            "ngrams", "retained", "deleted"
        )
        return _propagate_responses(routes, self._answered(next_requests, level + 1))


def concat_response_counts(responses: pa.Table, column: str) -> np.ndarray:
    """Concatenate one sender's response counts in the order of its n-grams."""
    return np.concatenate(
        [unpack(part) for part in responses.sort_by("shard")[column].to_pylist()]
    )


def _sum_counts_by_shard(requests: DataFrame) -> DataFrame:
    output = OutputSchema(requests.sparkSession, _RESPONSE_SCHEMA)

    def sum_shard(group: pa.Table) -> pa.Table:
        tally, indices = Tally.merged(group)
        retained, deleted = (
            (
                np.zeros(len(tally.ngrams), np.int64)
                if split_counts is None
                else split_counts
            )
            for split_counts in (tally.retained, tally.deleted)
        )
        counts = retained + deleted
        n_seen = np.count_nonzero(counts)
        return output.table(
            _build_responses(
                _get_sender_columns(group), indices, counts, retained, n_seen
            )
        )

    return requests.groupBy("shard").applyInArrow(sum_shard, output.schema)


def _propagate_responses(routes: DataFrame, responses: DataFrame) -> DataFrame:
    output = OutputSchema(responses.sparkSession, _RESPONSE_SCHEMA)

    def route_to_senders(shard_routes: pa.Table, shard_responses: pa.Table) -> pa.Table:
        senders = shard_routes.to_pydict()
        n_seen = shard_responses["n_seen"].to_numpy().sum()
        indices = [unpack_sorted(packed) for packed in senders["places"]]
        counts = concat_response_counts(shard_responses, "counts")
        retained = None
        if any(senders["has_deleted"]):
            retained = concat_response_counts(shard_responses, "retained_counts")
        return output.table(
            _build_responses(senders, indices, counts, retained, n_seen)
        )

    cogrouped = routes.groupBy("shard").cogroup(responses.groupBy("sender"))
    return cogrouped.applyInArrow(route_to_senders, output.schema)


def _get_sender_columns(requests: pa.Table) -> Columns:
    has_deleted = requests["deleted"].is_valid().to_pylist()
    return {
        **requests.select(["shard", "sender"]).to_pydict(),
        "has_deleted": has_deleted,
    }


def _build_responses(
    senders: Columns,
    indices: list[np.ndarray],
    counts: np.ndarray,
    retained: np.ndarray | None,
    n_seen: int,
) -> Columns:
    lookups = zip(indices, senders["has_deleted"], strict=True)
    return {
        **senders,
        "counts": [pack(counts[idx]) for idx in indices],
        "retained_counts": [
            pack(retained[idx]) if has_deleted else None for idx, has_deleted in lookups
        ],
        "n_seen": [n_seen] + [0] * (len(indices) - 1),
    }
