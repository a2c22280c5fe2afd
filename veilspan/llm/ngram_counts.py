"""Compute corpus-wide n-gram counts and join them back to each n-gram occurrence.

One row per n-gram would make the shuffle many times larger than the corpus, so texts are grouped
into blocks. Each block sends its distinct n-grams, pre-aggregated, sorted and packed, to the shards
in ``tallies`` and receives the global counts. A block emits each n-gram once, regardless of its
frequency. Nothing is pruned. N-grams are identified by 64-bit hashes.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from enum import IntEnum
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from veilspan.llm.arrays import changes, combine_hashes, run_offsets, run_ids
from veilspan.llm.packing import pack, pack_sorted, unpack, unpack_sorted
from veilspan.llm.tallies import (
    MAX_FAN_OUT,
    REQUEST_SCHEMA,
    ShardTopology,
    Tally,
    concat_response_counts,
)
from veilspan.llm.tasks import (
    SANITIZED_TEXT_SQL,
    Columns,
    OutputSchema,
    map_partitions,
    iter_slices,
)
from veilspan.llm.words import Words
from veilspan.sources import scratch

BLOCK_BYTES = 4 * 2**20
SHARD_TOKENS = 1_000_000

_END_OF_TEXT = np.uint64(1)
_START_OF_TEXT = np.uint64(2)
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


class Role(IntEnum):
    """How a text is used in training. Counts are looked up for texts of every role."""

    UNSEEN = 0
    RETAINED = 1
    DELETED = 2  # Counted, but held out while fitting the mixture weights.


@dataclass(frozen=True)
class CountedBlock:
    """A block of texts with the n-gram and context counts for each order and token.

    Text ``i`` spans tokens ``offsets[i]:offsets[i + 1]``: its words plus an end-of-text token.
    """

    doc_ids: pa.Array
    offsets: np.ndarray
    counts: list[np.ndarray]
    context_counts: list[np.ndarray]


@dataclass(frozen=True)
class NgramCounts:
    """Materialized text blocks, their shard responses, and the corpus totals by role."""

    order: int
    blocks: DataFrame
    answers: DataFrame
    n_texts: dict[Role, int]
    n_tokens: dict[Role, int]
    vocabulary: int

    @classmethod
    def of(
        cls,
        docs: DataFrame,
        role_sql: str,
        order: int,
        block_bytes: int = BLOCK_BYTES,
        max_fan_out: int = MAX_FAN_OUT,
    ) -> NgramCounts:
        """Count n-grams up to ``order``. ``role_sql`` evaluates to each row's ``Role``."""
        spark = docs.sparkSession
        texts = docs.selectExpr(
            "bigint(doc_id) AS doc_id",
            f"{SANITIZED_TEXT_SQL} AS text",
            f"int({role_sql}) AS role",
        )
        blocks, totals = scratch.save_with_metrics(
            _build_blocks(texts, block_bytes),
            n_texts=_sums_by_role("size(doc_ids)"),
            n_tokens=_sums_by_role("n_tokens"),
        )
        n_texts, n_tokens = (
            dict(zip(Role, totals[name])) for name in ("n_texts", "n_tokens")
        )
        n_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
        n_shards = max(n_partitions, math.ceil(sum(n_tokens.values()) / SHARD_TOKENS))
        shards = ShardTopology.at_least(n_shards, max_fan_out)
        with _shuffle_cleanup(spark):
            response_dfs = [
                df.selectExpr("*", f"{n} AS n")
                for n in range(1, order + 1)
                for df in shards.answers(_build_count_requests(blocks, n, shards))
            ]
        responses = reduce(DataFrame.unionByName, response_dfs).withColumnRenamed(
            "sender", "block"
        )
        vocab_size = (
            responses.filter("n = 1").selectExpr("coalesce(sum(n_seen), 0)").first()[0]
        )
        return cls(order, blocks, responses, n_texts, n_tokens, vocab_size)

    @property
    def training_tokens(self) -> int:
        """The total number of tokens in the training texts."""
        return self.n_tokens[Role.RETAINED] + self.n_tokens[Role.DELETED]

    def map_all(
        self,
        ddl: str,
        func: Callable[[CountedBlock], Columns],
        leave_one_out: bool = False,
    ) -> DataFrame:
        """Apply ``func`` to all texts, using counts from the full training set.

        With ``leave_one_out``, each text's own contribution is excluded from its counts.
        """
        n_texts = self.n_texts[Role.RETAINED] + self.n_texts[Role.DELETED]
        return self._map(
            "true", "counts", n_texts, self.training_tokens, ddl, func, leave_one_out
        )

    def map_deleted(
        self, ddl: str, func: Callable[[CountedBlock], Columns]
    ) -> DataFrame:
        """Apply ``func`` to the held-out (``DELETED``) texts, using counts from retained texts."""
        totals = self.n_texts[Role.RETAINED], self.n_tokens[Role.RETAINED]
        return self._map(
            f"role = {Role.DELETED}", "retained_counts", *totals, ddl, func
        )

    def _map(
        self,
        block_filter: str,
        count_column: str,
        n_texts: int,
        n_tokens: int,
        ddl: str,
        func: Callable[[CountedBlock], Columns],
        leave_one_out: bool = False,
    ) -> DataFrame:
        order = self.order
        output = OutputSchema(self.blocks.sparkSession, ddl)

        def process_block(block: pa.Table, responses: pa.Table) -> pa.Table:
            tokens = _Tokens.unpack(block)
            exclude_self = leave_one_out and block["role"][0].as_py() != Role.UNSEEN
            counts = []
            for n in range(1, order + 1):
                ranks = tokens.ranks(n)
                global_counts = concat_response_counts(
                    responses.filter(pc.equal(responses["n"], n)), count_column
                )[ranks]
                counts.append(
                    global_counts - tokens.own_counts(ranks)
                    if exclude_self
                    else global_counts
                )
            lengths = np.diff(tokens.offsets)
            # The end-of-text token ensures every occurrence of a context is followed by a token,
            # so context counts equal the counts of the next lower order.
            context_counts = [np.repeat(n_tokens - exclude_self * lengths, lengths)]
            context_counts += [
                tokens.before(lower_order, n_texts - exclude_self)
                for lower_order in counts[:-1]
            ]
            doc_ids = block["doc_ids"][0].values
            return output.table(
                func(CountedBlock(doc_ids, tokens.offsets, counts, context_counts))
            )

        responses = self.answers.filter(f"{count_column} IS NOT NULL").select(
            "block", "n", "shard", count_column
        )
        cogrouped = (
            self.blocks.filter(block_filter)
            .groupBy("block")
            .cogroup(responses.groupBy("block"))
        )
        return cogrouped.applyInArrow(process_block, output.schema)


@dataclass(frozen=True)
class _Tokens:
    """A block's tokens, dictionary-encoded as indices into its sorted vocabulary of word hashes."""

    vocabulary: np.ndarray
    codes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: list[pa.Array]) -> _Tokens:
        tokenized = [Words.of(chunk) for chunk in texts]
        terminated = [
            np.insert(words.hashes, words.offsets[1:], _END_OF_TEXT)
            for words in tokenized
        ]
        vocabulary, codes = np.unique(np.concatenate(terminated), return_inverse=True)
        return cls(
            vocabulary,
            codes,
            run_offsets(np.concatenate([w.counts for w in tokenized]) + 1),
        )

    @classmethod
    def unpack(cls, block: pa.Table | pa.RecordBatch) -> _Tokens:
        codes, lengths = (
            unpack(block[name][0].as_py()) for name in ("codes", "lengths")
        )
        return cls(
            unpack_sorted(block["vocabulary"][0].as_py()), codes, run_offsets(lengths)
        )

    def pack(self) -> Columns:
        return {
            "n_tokens": [len(self.codes)],
            "vocabulary": [pack_sorted(self.vocabulary)],
            "codes": [pack(self.codes)],
            "lengths": [pack(np.diff(self.offsets))],
        }

    def before(self, values: np.ndarray, fill_value: int) -> np.ndarray:
        """Lag ``values`` by one token, using ``fill_value`` at the start of each text."""
        shifted = np.roll(values, 1)
        shifted[self.offsets[:-1]] = fill_value
        return shifted

    def ngrams(self, n: int) -> np.ndarray:
        """Hash the n-gram ending at each token, padding at the start of each text."""
        hashes = word_hashes = self.vocabulary[self.codes]
        for _ in range(n - 1):
            hashes = combine_hashes(self.before(hashes, _START_OF_TEXT), word_hashes)
        return hashes

    def ranks(self, n: int) -> np.ndarray:
        """Return the index of each token's n-gram among the block's sorted, distinct n-grams."""
        return (
            self.codes if n == 1 else np.unique(self.ngrams(n), return_inverse=True)[1]
        )

    def own_counts(self, ranks: np.ndarray) -> np.ndarray:
        """Count the occurrences of each token's n-gram within the token's own text."""
        keys = run_ids(np.diff(self.offsets)) << 32 | ranks
        _, inverse, counts = np.unique(keys, return_inverse=True, return_counts=True)
        return counts[inverse]


def _sums_by_role(value_sql: str) -> str:
    sums = (f"coalesce(sum(IF(role = {role}, {value_sql}, 0)), 0)" for role in Role)
    return f"array({', '.join(sums)})"


def _build_blocks(texts: DataFrame, block_bytes: int) -> DataFrame:
    def buffer_by_role(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[int, list[pa.RecordBatch]]]:
        buffers = defaultdict(list)
        for batch in batches:
            for row_slice in iter_slices(batch["text"], block_bytes // 8):
                for role in batch["role"][row_slice].unique().to_pylist():
                    buffers[role].append(
                        batch[row_slice].filter(
                            pc.equal(batch["role"][row_slice], role)
                        )
                    )
                    if sum(chunk.nbytes for chunk in buffers[role]) >= block_bytes:
                        yield role, buffers.pop(role)
        yield from buffers.items()

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        first_block_id = TaskContext.get().partitionId() << 32
        for block_id, (role, chunks) in enumerate(
            buffer_by_role(batches), first_block_id
        ):
            doc_ids = [
                doc_id for chunk in chunks for doc_id in chunk["doc_id"].to_pylist()
            ]
            tokens = _Tokens.of([chunk["text"] for chunk in chunks])
            yield {
                "block": [block_id],
                "role": [role],
                "doc_ids": [doc_ids],
                **tokens.pack(),
            }

    ddl = """block bigint, role int, doc_ids array<bigint>, n_tokens bigint,
        vocabulary binary, codes binary, lengths binary"""
    return map_partitions(texts, ddl, encode_partition)


def _build_count_requests(
    blocks: DataFrame, n: int, shards: ShardTopology
) -> DataFrame:
    """Build each block's count requests for its n-grams of order ``n``."""

    def build_requests(block: pa.RecordBatch) -> Columns:
        hashes = np.sort(_Tokens.unpack(block).ngrams(n))
        run_starts = np.flatnonzero(changes(hashes))
        counts = {block["role"][0].as_py(): np.diff(run_starts, append=len(hashes))}
        tally = Tally(
            hashes[run_starts], counts.get(Role.RETAINED), counts.get(Role.DELETED)
        )
        return shards.ask(block["block"][0].as_py(), tally)

    def process_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        return (
            build_requests(batch.slice(row, 1))
            for batch in batches
            for row in range(len(batch))
        )

    return map_partitions(blocks.drop("doc_ids"), REQUEST_SCHEMA, process_partition)


@contextmanager
def _shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Delete shuffle files after each write, so disks hold only one n-gram order at a time."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_SETTING, previous_value)
