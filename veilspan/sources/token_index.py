"""An inverted index from token to record, so searches avoid scanning the stored token lists.

The index is derived entirely from the store, and needs no secret to build or query.
"""

from __future__ import annotations

import json
from bisect import bisect_right
from itertools import batched

from pyspark.sql import DataFrame, SparkSession

from veilspan.functions.literals import literal
from veilspan.operators.frames import spread, estimate_partition_count
from veilspan.operators.skew import MAX_LITERAL_BYTES, Lookup
from veilspan.operators.store_side import build_token_postings
from veilspan.sources.files import Folder
from veilspan.sources.stores import Store
from veilspan.sources.tables import ParquetTable

POSTING_SCHEMA = {
    "token": "string",
    "record_id": "bigint",
    "c1": "string",
    "c2": "string",
    "n_entries": "bigint",
    "bucket": "int",
}

ROWS_PER_BUCKET = 100_000

# Sort memory budget for one task's postings, and the per-posting overhead excluding strings.
PORTION_BYTES = 128 * 2**20
_POSTING_BYTES = 96

_BASIS = "_basis"
_NUM_SLOTS = 2**14
_SLOT_EXPR = f"int(pmod(xxhash64(token), {_NUM_SLOTS}))"

# Small pages let a search skip most of a file; dictionary encoding stores each ciphertext once.
_FILE_OPTIONS = {
    "parquet.page.row.count.limit": 500,
    "parquet.dictionary.page.size": 8 * 2**20,
}

# For longer IN lists, Parquet filters pages using only the list's minimum and maximum.
_VALUES_PER_LIST = 10


class TokenIndex(ParquetTable):
    """An inverted index partitioned by token hash.

    Tokens hash to slots, and each slot range is a ``bucket=`` directory named after its first
    slot. Large loads are range-partitioned by device, and each Spark partition writes one file
    per bucket. Files are sorted by token, so a one-hour query (about 125 tokens) reads roughly
    that many 500-posting pages of each partition's output. A load's bucket count depends on its
    partition size. A record that appears in several loads has postings in each of them.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(spark, path, POSTING_SCHEMA, partition_by=["bucket"])

    def rebuild(
        self, stored: DataFrame, rows_per_bucket: int = ROWS_PER_BUCKET
    ) -> None:
        """Rebuild the index from the records in ``stored``."""
        self.replace(_build_bucketed_postings(stored, rows_per_bucket))

    def rebuild_from(
        self, store: Store, rows_per_bucket: int = ROWS_PER_BUCKET
    ) -> None:
        """Rebuild the index from an entire store and record the indexed loads for ``catch_up``."""
        store_loads = _get_load_ids(store)
        self.rebuild(spread(store.read()), rows_per_bucket)
        metadata = {
            "store": store.address,
            "loads": sorted(store_loads),
            "own": sorted(self.loads()),
        }
        temp_file = self.current_folder() / f"{_BASIS}-draft"
        temp_file.write_bytes(json.dumps(metadata).encode())
        temp_file.rename(_BASIS)

    def catch_up(self, store: Store, rows_per_bucket: int = ROWS_PER_BUCKET) -> None:
        """Update the index incrementally, reading only the store's new loads.

        Falls back to a full rebuild if the store was rewritten (e.g. by an erasure), is not the
        one last indexed, or does not track loads (e.g. a database). An interrupted update is
        completed by the next call.
        """
        store_loads = _get_load_ids(store)
        indexed_loads = self._indexed_loads(store)
        if (
            not store_loads
            or indexed_loads is None
            or indexed_loads - store_loads
            or any(map(self.has_load, store_loads - indexed_loads))
        ):
            self.rebuild_from(store, rows_per_bucket)
            return
        for load_id in sorted(store_loads - indexed_loads):
            self.append(
                _build_bucketed_postings(store.read_load(load_id), rows_per_bucket),
                load_id,
            )

    def read_for(self, questions: Lookup) -> DataFrame:
        """Read the index, pruned to postings that could match a ``token`` in ``questions``."""
        current_dir = self.current_folder()
        postings = self.read()
        bucket_layouts = {
            _list_buckets(current_dir / load) for load in current_dir.names("load=*")
        } - {()}
        if any(len(buckets) > 1 for buckets in bucket_layouts):
            slots = questions.table.selectExpr(_SLOT_EXPR).distinct().collect()
            candidate_buckets = {
                buckets[max(bisect_right(buckets, slot) - 1, 0)]
                for buckets in bucket_layouts
                for (slot,) in slots
            }
            postings = postings.filter(
                f"bucket IN ({', '.join(map(str, candidate_buckets or [-1]))})"
            )
        else:
            postings = spread(postings)
        return postings.filter(_build_token_pushdown_filter(questions)).drop("bucket")

    def _write(self, rows: DataFrame, path: str, **options: int) -> None:
        super()._write(rows, path, **_FILE_OPTIONS, **options)

    def _indexed_loads(self, store: Store) -> set[str] | None:
        """Return the indexed load ids, or None if ``store`` is not the index's recorded source."""
        metadata_file = self.current_folder() / _BASIS
        metadata = (
            json.loads(metadata_file.read_bytes()) if metadata_file.exists() else {}
        )
        if metadata.get("store") != store.address:
            return None
        return self.loads().difference(metadata["own"]).union(metadata["loads"])


def _build_bucketed_postings(stored: DataFrame, rows_per_bucket: int) -> DataFrame:
    """Build sorted postings, repartitioning before the explode so postings are never shuffled."""
    n_entries_sql = "bigint(octet_length(c3) - octet_length(replace(c3, ';')) + 1)"
    exploded_bytes_sql = (
        f"{n_entries_sql} * ({_POSTING_BYTES} + octet_length(concat_ws('', c1, c2)))"
    )
    n_rows, n_bytes = stored.selectExpr(
        "count(*)", f"sum({exploded_bytes_sql} + octet_length(c3))"
    ).first()
    n_partitions = max(
        estimate_partition_count(stored), (n_bytes or 0) // PORTION_BYTES + 1
    )
    slots_per_bucket = max(
        1, _NUM_SLOTS // (n_rows // n_partitions // rows_per_bucket + 1)
    )
    records = stored.select("record_id", "c1", "c2", "c3")
    partitioned_records = records.repartitionByRange(
        n_partitions, "c1", "record_id", "c2"
    )
    postings = build_token_postings(
        partitioned_records, bucket=f"{_SLOT_EXPR} - {_SLOT_EXPR} % {slots_per_bucket}"
    )
    return postings.sortWithinPartitions("bucket", "token")


def _build_token_pushdown_filter(questions: Lookup) -> str:
    """Build a page-skipping SQL predicate on the query tokens, or ``true`` for a large lookup."""
    if questions.n_bytes > MAX_LITERAL_BYTES:
        return "true"
    tokens = sorted(
        {row.token for row in questions.table.select("token").collect()} - {None}
    )
    in_lists = (
        ", ".join(map(literal, chunk)) for chunk in batched(tokens, _VALUES_PER_LIST)
    )
    return " OR ".join(f"token IN ({in_list})" for in_list in in_lists) or "false"


def _list_buckets(load_dir: Folder) -> tuple[int, ...]:
    return tuple(
        sorted(int(name.removeprefix("bucket=")) for name in load_dir.names("bucket=*"))
    )


def _get_load_ids(store: Store) -> set[str]:
    return store.loads() if isinstance(store, ParquetTable) else set()
