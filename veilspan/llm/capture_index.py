"""A two-level index for fetching a URL's records from an archive with a few range reads.

Captures are sorted by a key that starts with the reversed host, which clusters each site's pages,
and are split into gzip blocks. Each index file ends with a sparse directory with one entry per
block. A lookup binary-searches the file list, a directory and then a block. The only other data it
reads is the records it returns.
"""

from __future__ import annotations

import json
from bisect import bisect_left, bisect_right
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain, groupby
from operator import attrgetter, itemgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame

from veilspan.llm import task_files, urls
from veilspan.llm.tasks import (
    SLICE_BYTES,
    Columns,
    as_columns,
    map_partitions,
    iter_rows,
    batch_by_size,
)
from veilspan.llm.warc import RECORD_SCHEMA, Archive, read_records
from veilspan.llm.warc_records import gunzip, gzip

# Directories store only key prefixes, so they stay small regardless of URL length.
_BOUND_LENGTH = 200
_RANGES_SCHEMA = "first string, last string, file string, offset bigint, length bigint"


class _Range(NamedTuple):
    """The byte range of the block or directory covering the keys from ``first`` to ``last``."""

    first: str
    last: str
    file: str
    offset: int
    length: int


@dataclass(frozen=True)
class CaptureIndex:
    """The URL index of an archive, stored in the archive's folder."""

    archive: Archive

    @classmethod
    def build(cls, archive: Archive, block_bytes: int = 2**18) -> CaptureIndex:
        """Write one index file per shuffle partition.

        The record location is part of the sort key to avoid skew: the captures of a very frequent
        URL are spread across multiple blocks and files.
        """
        index = cls(archive)
        folder = index._folder
        entries_df = archive.captures().selectExpr(
            f"{urls.sort_key('url')} AS key",
            "to_json(struct(place, original)) AS places",
        )
        sorted_df = entries_df.repartitionByRange("key", "places").sortWithinPartitions(
            "key", "places"
        )

        def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
            blocks = batch_by_size(
                iter_rows(batches, "key"), lambda entry: len(entry["key"]), block_bytes
            )
            if first_block := next(blocks, None):
                yield as_columns(
                    [_write_index_file(chain([first_block], blocks), folder)._asdict()]
                )

        map_partitions(sorted_df, _RANGES_SCHEMA, write_partition).write.parquet(
            archive.table("index_files")
        )
        return index

    def fetch(self, requests: DataFrame) -> DataFrame:
        """Return each record captured at a ``url`` in ``requests`` once, in ``Archive.read`` format.

        URLs are deduplicated by ``urls.sort_key``, and null and empty URLs are treated as equal.
        A URL that was not captured returns no rows.
        """
        folder = self._folder
        records_folder = self.archive.records_folder

        def find_captures(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
            with task_files.RangeReader(folder) as reader:
                rows_by_block = groupby(
                    iter_rows(batches, "key"), itemgetter("file", "offset", "length")
                )
                for location, rows in rows_by_block:
                    yield from _search_block(
                        reader.read(*location), [row["key"] for row in rows]
                    )

        partitioned_df = self.blocks_for(requests).repartition("file", "offset")
        sorted_df = partitioned_df.sortWithinPartitions("file", "offset")
        return map_partitions(
            sorted_df,
            RECORD_SCHEMA,
            lambda b: read_records(records_folder, find_captures(b)),
        )

    def blocks_for(self, requests: DataFrame) -> DataFrame:
        """Return each requested ``key`` with its blocks' ``file``, ``offset`` and ``length``."""
        spark, folder = self.archive.spark, self._folder
        index_files_df = spark.read.schema(_RANGES_SCHEMA).parquet(
            self.archive.table("index_files")
        )
        # Safe to collect: one small row per build partition, regardless of the number of captures.
        index_files = spark.sparkContext.broadcast(
            sorted(map(_Range._make, index_files_df.collect()))
        )

        def find_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
            with task_files.RangeReader(folder) as reader:

                @lru_cache(maxsize=4)
                def read_directory(location: _Range) -> list[_Range]:
                    entries = json.loads(
                        gunzip(
                            reader.read(location.file, location.offset, location.length)
                        )
                    )
                    return list(map(_Range._make, entries))

                for row in iter_rows(batches, "key"):
                    for file in _find_covering_ranges(index_files.value, row["key"]):
                        for block in _find_covering_ranges(
                            read_directory(file), row["key"]
                        ):
                            yield row | block._asdict()

        def map_keys_to_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
            return map(
                as_columns,
                batch_by_size(
                    find_blocks(batches), lambda b: len(b["key"]), SLICE_BYTES
                ),
            )

        keys_df = requests.selectExpr(f"{urls.sort_key('url')} AS key").distinct()
        sorted_df = keys_df.repartitionByRange("key").sortWithinPartitions("key")
        schema = "key string, file string, offset bigint, length bigint"
        return map_partitions(sorted_df, schema, map_keys_to_blocks)

    @property
    def _folder(self) -> str:
        return f"{self.archive.folder}/index"


def _write_index_file(blocks: Iterator[list[dict]], folder: str) -> _Range:
    """Write the blocks followed by their directory, and return the directory's byte range."""
    name, file = task_files.create(folder, ".index.gz")
    with file:

        def append_block(text: str, first_key: str, last_key: str) -> _Range:
            bounds = (first_key[:_BOUND_LENGTH], last_key[:_BOUND_LENGTH])
            offset = file.tell()
            return _Range(*bounds, name, offset, file.write(gzip(text.encode())))

        directory = []
        for block in blocks:
            text = "".join(f"{entry['key']} {entry['places']}\n" for entry in block)
            directory.append(append_block(text, block[0]["key"], block[-1]["key"]))
        return append_block(
            json.dumps(directory), directory[0].first, directory[-1].last
        )


def _find_covering_ranges(ranges: Sequence[_Range], key: str) -> Sequence[_Range]:
    prefix = key[:_BOUND_LENGTH]
    start = bisect_left(ranges, prefix, key=attrgetter("last"))
    return ranges[start : bisect_right(ranges, prefix, key=attrgetter("first"))]


def _search_block(block: bytes, keys: list[str]) -> list[dict]:
    """Return the block's captures for ``keys``, sorted by location in the archive."""
    entries = [line.split(" ", 1) for line in gunzip(block).decode().split("\n")[:-1]]
    block_keys = [key for key, _ in entries]
    matches = (
        entries[bisect_left(block_keys, key) : bisect_right(block_keys, key)]
        for key in keys
    )
    captures = [json.loads(locations) for _, locations in chain.from_iterable(matches)]
    return sorted(captures, key=lambda capture: tuple(capture["place"].values()))
