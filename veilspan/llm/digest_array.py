"""A read-only lookup table with string keys, which tasks memory-map instead of loading.

Rows are sorted by the 64-bit xxHash of their key and written to shared storage as one Arrow file
per shard. Keys are looked up in batches by binary search on the digests, and each hit is verified
against the stored key. All tasks on a machine share the mapped pages, and only the pages that are
probed are ever read.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import SparkFiles
from pyspark.sql import DataFrame

from veilspan.llm import task_files
from veilspan.llm.tasks import OutputSchema
from veilspan.operators.skew import Lookup
from veilspan.sources.files import Folder

_SPARK_XXHASH_SEED = 42


@dataclass(frozen=True)
class DigestArray:
    """A handle to a built table: its folder and the file name of each non-empty shard."""

    folder: str
    n_shards: int
    files: dict[int, str]
    digest_bits: int

    @classmethod
    def build(
        cls,
        rows: DataFrame,
        folder: str,
        shard_bytes: int = 64 * 2**20,
        max_copied_bytes: int = 16 * 2**30,
        digest_bits: int = 64,
    ) -> DigestArray:
        """Write ``rows`` in shards of bounded size. ``key`` must be unique and non-null.

        Only files on a mounted filesystem can be memory-mapped. For other storage, Spark copies the
        shards to each executor's disk, and tables larger than ``max_copied_bytes`` are rejected.
        """
        spark = rows.sparkSession
        folder, lookup = Folder(spark, folder).uri, Lookup.save(rows)
        if not _is_local_path(folder) and lookup.n_bytes > max_copied_bytes:
            raise ValueError(
                f"{lookup.n_bytes} bytes are too many to copy; use a mounted folder"
            )
        n_shards = max(1, math.ceil(lookup.n_bytes / shard_bytes))
        output = OutputSchema(spark, "shard bigint, file string")

        def write_shard(shard: pa.Table) -> pa.Table:
            sorted_shard = (
                shard.drop_columns("shard").sort_by("digest").combine_chunks()
            )
            name, file = task_files.create(folder, ".arrow")
            with file, pa.ipc.new_file(file, sorted_shard.schema) as writer:
                writer.write_table(sorted_shard)
            return output.table({"shard": [shard["shard"][0]], "file": [name]})

        digest_sql = f"shiftright(xxhash64(key), {64 - digest_bits})"
        sharded_df = lookup.table.selectExpr(
            "*", f"{digest_sql} digest", f"pmod({digest_sql}, {n_shards}) shard"
        )
        files = dict(
            sharded_df.groupBy("shard")
            .applyInArrow(write_shard, output.schema)
            .collect()
        )
        for name in () if _is_local_path(folder) else files.values():
            spark.sparkContext.addFile(f"{folder}/{name}")
        return cls(folder, n_shards, files, digest_bits)

    def find(self, keys: Sequence[str], column: str) -> dict[str, object]:
        """Return the value of ``column`` for each key, omitting keys that are not in the table."""
        hashes = (
            xxhash.xxh64_intdigest(key.encode(), _SPARK_XXHASH_SEED) for key in keys
        )
        digests = np.fromiter(hashes, np.uint64).view(np.int64) >> 64 - self.digest_bits
        shard_ids = digests % self.n_shards
        lookup_keys = pa.array(keys, pa.string())
        result = {}
        for shard_id in self.files.keys() & np.unique(shard_ids).tolist():
            shard = _memory_map_shard(self.folder, self.files[shard_id])
            shard_digests = shard["digest"].to_numpy()
            pending = np.flatnonzero(shard_ids == shard_id)
            positions = np.searchsorted(shard_digests, digests[pending])
            # Keys with colliding digests are adjacent; scan forward until the stored key matches.
            while len(pending):
                digest_matches = (
                    shard_digests.take(positions, mode="clip") == digests[pending]
                )
                digest_matches &= positions < len(shard_digests)
                pending = pending[digest_matches]
                positions = positions[digest_matches]
                rows = shard.take(positions)
                key_matches = pc.equal(rows["key"], lookup_keys.take(pending)).to_numpy(
                    zero_copy_only=False
                )
                rows = rows.filter(key_matches)
                result.update(
                    zip(rows["key"].to_pylist(), rows[column].to_pylist(), strict=True)
                )
                pending = pending[~key_matches]
                positions = positions[~key_matches] + 1
        return result


def _is_local_path(folder: str) -> bool:
    return folder.startswith("file:")


@lru_cache(maxsize=1024)
def _memory_map_shard(folder: str, name: str) -> pa.RecordBatch:
    path = (
        f"{task_files.locate(folder)[1]}/{name}"
        if _is_local_path(folder)
        else SparkFiles.get(name)
    )
    with pa.memory_map(path) as file:
        return pa.ipc.open_file(file).get_batch(0)
