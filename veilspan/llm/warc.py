"""Read and write web pages as WARC files, deduplicating payloads with revisit records.

An archive is a folder with ``.warc.gz`` files under ``records`` and a Parquet index of record
locations under ``captures``. The index is committed last and defines the archive's contents.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import lru_cache
from itertools import chain
from urllib.parse import unquote
from uuid import uuid4

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from veilspan.llm import task_files
from veilspan.llm.tasks import (
    SLICE_BYTES,
    Columns,
    as_columns,
    map_partitions,
    iter_rows,
    batch_by_size,
)
from veilspan.llm.warc_records import (
    IDENTICAL_PAYLOAD,
    Record,
    http_header,
    payload_digest,
    target_uri,
)
from veilspan.operators.frames import aggregate
from veilspan.operators.skew import Lookup
from veilspan.sources.files import Folder

RECORD_SCHEMA = """page_id bigint, target_uri string, record_type string, refers_to bigint,
    payload_digest string, payload binary"""

_CAPTURE_SCHEMA = """page_id bigint, url string, record_type string, content binary,
    file string, offset bigint, length bigint"""


@dataclass(frozen=True)
class Archive:
    """A stored WARC archive, identified by its folder URI."""

    spark: SparkSession
    folder: str

    @classmethod
    def write(
        cls,
        pages: DataFrame,
        folder: str,
        min_revisit_bytes: int = 0,
        file_bytes: int = 2**30,
        captured_at: datetime | None = None,
    ) -> Archive:
        """Write a record for each page (``page_id``, ``url``, ``html``) to a new folder.

        Among pages with identical payloads of at least ``min_revisit_bytes``, those with the lowest
        id become response records and the rest become revisit records. Null ids sort last, null
        html becomes an empty payload, and a null or empty URL is written as ``about:blank``.
        Duplicate rows each get a record, other columns are ignored, and empty input gives an empty
        archive. Files roll over after the record that brings their size to ``file_bytes`` or more.
        """
        archive = cls(pages.sparkSession, Folder(pages.sparkSession, folder).uri)
        records_folder = archive.records_folder
        date = (
            f"{(captured_at or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
        )

        def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
            captures = _write_files(
                iter_rows(batches, "payload"), records_folder, date, file_bytes
            )
            return map(
                as_columns,
                batch_by_size(captures, lambda c: len(c["url"] or ""), SLICE_BYTES),
            )

        captures = map_partitions(
            _mark_revisits(pages, min_revisit_bytes), _CAPTURE_SCHEMA, write_partition
        )
        captures.write.parquet(archive.table("captures"))
        return archive

    @property
    def records_folder(self) -> str:
        """The URI of the folder containing the WARC files."""
        return f"{self.folder}/records"

    def table(self, name: str) -> str:
        """Return the Spark path of a table in the archive."""
        return f"{unquote(self.folder)}/{name}"

    def captures(self) -> DataFrame:
        """Return each record's ``page_id``, ``url``, ``place`` and, for revisits, ``original``.

        ``place`` locates the record and ``original`` the response it refers to. Both are structs
        of ``file``, ``offset`` and ``length``.
        """
        index = self.spark.read.schema(_CAPTURE_SCHEMA).parquet(self.table("captures"))
        with_location = index.selectExpr("*", "struct(file, `offset`, length) AS place")
        revisits = with_location.filter("record_type = 'revisit'")
        responses = with_location.filter("record_type = 'response'")
        revisit_digests = Lookup.save(revisits.select("content").distinct())
        originals = aggregate(
            revisit_digests.join(responses, ["content"], "semi"),
            ["content"],
            original="min(place)",
        )
        resolved = Lookup.save(originals).join(revisits, ["content"])
        all_captures = responses.unionByName(resolved, allowMissingColumns=True)
        return all_captures.select("page_id", "url", "place", "original")

    def read(self) -> DataFrame:
        """Read all records, resolving revisits to their full payloads."""
        records_folder = self.records_folder

        def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
            return read_records(records_folder, iter_rows(batches, "url"))

        return map_partitions(self.captures(), RECORD_SCHEMA, read_partition)


def read_records(folder: str, captures: Iterable[dict]) -> Iterator[Columns]:
    """Fetch records with range reads and verify each payload against its record's digest."""
    with task_files.RangeReader(folder) as reader:

        @lru_cache(maxsize=8)
        def read_original(file: str, offset: int, length: int) -> Record:
            return Record.parse(reader.read(file, offset, length))

        def fetch_record(capture: dict) -> dict:
            record = Record.parse(reader.read(**capture["place"]))
            original = (
                read_original(**capture["original"])
                if capture.get("original")
                else None
            )
            payload = (original or record).payload
            digest = payload_digest(payload)
            if f"sha1:{digest}" != record.fields["WARC-Payload-Digest"]:
                raise ValueError(
                    f"the payload at {capture['place']} doesn't match its digest"
                )
            return {
                "page_id": _get_page_id(record),
                "target_uri": record.fields["WARC-Target-URI"],
                "record_type": record.fields["WARC-Type"],
                "refers_to": original and _get_page_id(original),
                "payload_digest": digest,
                "payload": payload,
            }

        batches = batch_by_size(
            map(fetch_record, captures), lambda row: len(row["payload"]), SLICE_BYTES
        )
        yield from map(as_columns, batches)


def _mark_revisits(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Add a ``revisits`` flag and the original's id and URL. Groups digests, not full payloads."""
    payloads = pages.selectExpr(
        "bigint(page_id) AS page_id",
        "make_valid_utf8(url) AS url",
        "binary(coalesce(html, '')) AS payload",
    ).selectExpr("*", "unhex(sha2(payload, 256)) AS content")
    digest_groups = aggregate(
        payloads.filter(f"length(payload) >= {min_revisit_bytes}"),
        ["content"],
        first="min(IF(page_id IS NULL, NULL, struct(page_id, url)))",
        n="count(*)",
    )
    originals = digest_groups.filter("n > 1 AND first IS NOT NULL").selectExpr(
        "content", "first.page_id AS original_id", "first.url AS original_url"
    )
    with_original = Lookup.save(originals).join(payloads, ["content"], "left")
    return with_original.selectExpr(
        "*", "original_id IS NOT NULL AND !(original_id <=> page_id) revisits"
    )


def _write_files(
    pages: Iterator[dict], folder: str, date: str, file_bytes: int
) -> Iterator[dict]:
    for first_page in pages:
        filename, file = task_files.create(folder, ".warc.gz")
        with file:
            offset = file.write(_build_warcinfo_record(filename, date).serialize())
            for page in chain([first_page], pages):
                record = _build_page_record(page, date)
                length = file.write(record.serialize())
                yield {
                    **{
                        column: page[column] for column in ("page_id", "url", "content")
                    },
                    "record_type": record.fields["WARC-Type"],
                    "file": filename,
                    "offset": offset,
                    "length": length,
                }
                offset += length
                if offset >= file_bytes:
                    break


def _build_warcinfo_record(filename: str, date: str) -> Record:
    fields = {"WARC-Filename": filename, "Content-Type": "application/warc-fields"}
    block = b"software: veilspan\r\nformat: WARC File Format 1.1\r\n"
    return Record(_build_base_fields("warcinfo", date) | fields, block)


def _build_page_record(page: dict, date: str) -> Record:
    fields = _build_base_fields("revisit" if page["revisits"] else "response", date) | {
        "WARC-Target-URI": target_uri(page["url"]),
        "WARC-Payload-Digest": f"sha1:{payload_digest(page['payload'])}",
        "Page-ID": page["page_id"],
        "Content-Type": "application/http; msgtype=response",
    }
    header = http_header(len(page["payload"]))
    if not page["revisits"]:
        return Record(fields, header + page["payload"])
    revisit_fields = {
        "WARC-Profile": IDENTICAL_PAYLOAD,
        "WARC-Refers-To-Target-URI": target_uri(page["original_url"]),
        "WARC-Refers-To-Date": date,
    }
    return Record(fields | revisit_fields, header)


def _build_base_fields(record_type: str, date: str) -> dict[str, str]:
    return {
        "WARC-Type": record_type,
        "WARC-Record-ID": f"<{uuid4().urn}>",
        "WARC-Date": date,
    }


def _get_page_id(record: Record) -> int | None:
    return int(record.fields["Page-ID"]) if "Page-ID" in record.fields else None
