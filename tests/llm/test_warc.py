import base64
import gzip
import hashlib
from collections import Counter

import pytest

from tests.llm.corpus import collect_multiset, generate_text, read_rows
from veilspan.llm import queries
from veilspan.llm.capture_index import CaptureIndex
from veilspan.llm.warc import Archive

PAGES_SCHEMA = "page_id bigint, url string, html string"


def read_warc_records(path):
    """Read a WARC file sequentially, as a third-party reader would."""
    with gzip.open(path) as stream:
        while version := stream.readline():
            assert version == b"WARC/1.1\r\n"
            lines = iter(stream.readline, b"\r\n")
            headers = dict(line.decode().rstrip().split(": ", 1) for line in lines)
            yield headers, stream.read(int(headers["Content-Length"]))
            assert stream.read(4) == b"\r\n\r\n"


@pytest.fixture(scope="module")
def site(spark, frame, tmp_path_factory):
    """Build an archive where a third of the pages share a URL and another third share a payload."""
    pages = [
        (
            n,
            f"http://h{n % 7}.example.org/{n}" if n % 3 else "http://example.org/hot",
            generate_text(n, 30) if n % 3 != 1 else "the same page",
        )
        for n in range(600)
    ]
    archive_dir = tmp_path_factory.mktemp("site") / "an archive"
    archive = Archive.write(
        frame(pages, PAGES_SCHEMA), str(archive_dir), file_bytes=10_000
    )
    # Disable AQE partition coalescing, or a single task would write this small index.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    index = CaptureIndex.build(archive, block_bytes=5000)
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    return pages, archive_dir, index


def test_round_trip_matches_brute_force(spark, corpus_dir):
    pages = [
        (row["page_id"], (row["html"] or "").encode())
        for row in read_rows(corpus_dir, "pages")
    ]
    expected = Counter()
    for page_id, payload in pages:
        original_id = min(
            n
            for n, other_payload in pages
            if other_payload == payload and n is not None
        )
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        dedup_fields = (
            ("response", None) if page_id == original_id else ("revisit", original_id)
        )
        expected[page_id, len(payload), digest, *dedup_fields] += 1
    assert collect_multiset(queries.archive_round_trip(spark, corpus_dir)) == expected


def test_files_are_standard_warc_with_deduplicated_payloads(site):
    pages, archive_dir, _ = site
    files = [
        list(read_warc_records(path)) for path in (archive_dir / "records").iterdir()
    ]
    assert len(files) > 16 and all(
        file[0][0]["WARC-Type"] == "warcinfo" for file in files
    )
    records = [record for file in files for record in file[1:]]
    assert sorted(int(headers["Page-ID"]) for headers, _ in records) == list(range(600))
    payloads = [block.split(b"\r\n\r\n", 1)[1].decode() for _, block in records]
    assert sorted(filter(None, payloads)) == sorted({html for *_, html in pages})


def test_full_scan_restores_all_payloads(site, no_broadcasts):
    pages, _, index = site
    expected = Counter((page_id, url, html.encode()) for page_id, url, html in pages)
    assert (
        collect_multiset(index.archive.read(), "page_id", "target_uri", "payload")
        == expected
    )


def test_single_url_lookup_reads_one_index_block(site, frame):
    *_, index = site
    url_variants = [("https://H4.example.org/4#top",), ("http://h4.example.org/4",)]
    requests = frame(url_variants, "url string")
    assert index.blocks_for(requests).count() == 1
    fetched = collect_multiset(index.fetch(requests), "page_id", "refers_to", "payload")
    assert fetched == Counter([(4, 1, b"the same page")])


def test_hot_url_spans_files_and_returns_all_captures(site, frame):
    *_, index = site
    requests = frame(
        [("http://example.org/hot",), ("http://absent.net/",), (None,)], "url string"
    )
    assert index.blocks_for(requests).select("file").distinct().count() > 1
    assert collect_multiset(index.fetch(requests), "page_id") == Counter(
        (n,) for n in range(0, 600, 3)
    )


def test_payloads_below_min_revisit_bytes_are_not_deduplicated(
    frame, tmp_path, no_broadcasts
):
    pages = frame([(n, None, "é" * (n // 2)) for n in range(6)], PAGES_SCHEMA)
    records = Archive.write(pages, str(tmp_path), min_revisit_bytes=4).read()
    assert collect_multiset(
        records.filter("record_type = 'revisit'"), "page_id", "refers_to"
    ) == {(5, 4): 1}


def test_read_raises_on_corrupt_file(frame, tmp_path):
    archive = Archive.write(
        frame([(1, "http://a/", generate_text(1, 99))], PAGES_SCHEMA), str(tmp_path)
    )
    (path,) = (tmp_path / "records").iterdir()
    # Simulate corruption by zeroing the last 60 bytes.
    path.write_bytes(path.read_bytes()[:-60] + bytes(60))
    with pytest.raises(Exception, match="zlib.error"):
        archive.read().collect()
