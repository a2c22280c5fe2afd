"""Tests for tables, stores, topics, text files and scratch storage. All data is synthetic."""

from itertools import pairwise
from pathlib import Path
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException

from tests.brute_force.site import group_by_key
from tests.compare import assert_same_rows, collect_rows
from veilspan.domain import DomainMismatch
from veilspan.sources import live_tables, schemas, scratch, text_files, topics
from veilspan.sources.files import Folder
from veilspan.sources.live_tables import CounterTable, UpsertTable
from veilspan.sources.reports import ReportTables
from veilspan.sources.stores import ParquetStore, JdbcStore, bind_domain_fingerprint
from veilspan.sources.tables import ParquetTable

FIRST_BATCH = [
    (1, "a", "b", "t,0", "d"),
    (1, "a", "b", "t,0", "d"),
    (2, None, "é", "x" * 70_000, ""),
]
SECOND_BATCH = [(-7, "e", "f", None, "h")]


def inject_write_failure(df):
    return df.selectExpr(
        "* EXCEPT (c4)", "IF(record_id > 1, raise_error('disk full'), c4) AS c4"
    )


@pytest.fixture(params=["folder", "database"])
def store(request, spark, tmp_path):
    if request.param == "folder":
        return ParquetStore(spark, tmp_path / "store")
    # Spark ships with embedded Derby, which runs in-process and opens no port.
    spark.sparkContext.setSystemProperty(
        "derby.stream.error.file", str(tmp_path / "derby.log")
    )
    return JdbcStore(
        spark, f"jdbc:derby:memory:{tmp_path.name};create=true", "t", connections=2
    )


def test_store_writes_are_atomic_and_idempotent(store, frame):
    first_df, second_df = (
        scratch.save(frame(rows, schemas.STORE_SCHEMA))
        for rows in (FIRST_BATCH, SECOND_BATCH)
    )
    store.create()
    assert store.read().isEmpty()
    with pytest.raises(PySparkException, match="disk full"):
        store.append(inject_write_failure(first_df), "first")
    assert store.read().isEmpty()

    assert store.append(first_df, "first") and store.append(second_df, "second")
    assert not store.append(first_df, "first")
    with pytest.raises(PySparkException, match="disk full"):
        store.replace(inject_write_failure(store.read()))
    assert_same_rows(collect_rows(store.read()), FIRST_BATCH + SECOND_BATCH)

    store.replace(store.read().filter("record_id < 0"))
    assert not store.append(first_df, "first")
    assert_same_rows(collect_rows(store.read()), SECOND_BATCH)


def test_replace_retains_files_from_previous_runs(spark, frame, tmp_path):
    ParquetStore(spark, tmp_path).append(
        frame(FIRST_BATCH, schemas.STORE_SCHEMA), "earlier-run"
    )
    store = ParquetStore(spark, tmp_path)
    store.append(frame(SECOND_BATCH, schemas.STORE_SCHEMA), "this-run")
    store.replace(frame([], schemas.STORE_SCHEMA))
    (retired_dir,) = store.retired_folders()
    assert store.read().isEmpty()
    assert_same_rows(collect_rows(ParquetStore(spark, retired_dir).read()), FIRST_BATCH)


def test_replace_purges_all_rows_written_during_long_run(spark, frame, tmp_path):
    store = ParquetStore(spark, tmp_path)
    df = frame(SECOND_BATCH, schemas.STORE_SCHEMA)
    for batch_id in range(150):
        store.append(df, f"batch-{batch_id}")
    store.replace(df)
    store.replace(df.limit(0))
    assert (
        sum(pq.read_metadata(file).num_rows for file in tmp_path.rglob("*.parquet"))
        == 0
    )
    assert store.retired_folders() == []
    assert not ParquetStore(spark, tmp_path).append(df, "batch-0")


def create_mixed_load_table(spark, path):
    """Create a table of IDs 0 to 20,002 from two large loads and three single-row loads."""
    table = ParquetTable(
        spark, path, {"id": "bigint", "odd": "bigint"}, partition_by=["odd"]
    )
    for start, stop in pairwise([0, 10_000, 20_000, 20_001, 20_002, 20_003]):
        table.append(
            spark.range(start, stop, 1, 1).selectExpr("id", "id % 2 AS odd"),
            f"n{start}",
        )
    return table


def test_compaction_skips_large_loads(spark, tmp_path):
    table = create_mixed_load_table(spark, tmp_path)
    large_files = {
        file.name for file in tmp_path.rglob("*.parquet") if file.stat().st_size > 5000
    }
    table.compact(large_bytes=5000)
    assert (
        table.n_loads() == 3
        and table.has_load("n20001")
        and not table.retired_folders()
    )
    assert large_files and large_files < {
        file.name for file in tmp_path.rglob("*.parquet")
    }
    assert_same_rows(collect_rows(table.read()), ((n, n % 2) for n in range(20_003)))
    table.replace(table.read().limit(0))
    assert not list(tmp_path.rglob("*.parquet"))


@pytest.mark.parametrize("stop_at", ["load=n0", "load=n10000"])
def test_interrupted_compaction_loses_no_data(spark, tmp_path, monkeypatch, stop_at):
    def reopen_table():
        return ParquetTable(
            spark, tmp_path, original_table.schema, original_table.partition_by
        )

    def move_or_fail(source, target, original_move=Folder.move_to):
        if source.path.endswith(stop_at):
            raise OSError("power cut")
        original_move(source, target)

    original_table = create_mixed_load_table(spark, tmp_path)
    expected = [(n, n % 2) for n in range(20_003)]
    with monkeypatch.context() as patch, pytest.raises(OSError, match="power cut"):
        patch.setattr(Folder, "move_to", move_or_fail)
        reopen_table().compact(large_bytes=5000)
    table = reopen_table()
    assert table.retired_folders() == []
    assert_same_rows(collect_rows(table.read()), expected)

    table.create()
    assert_same_rows(
        collect_rows(spark.read.parquet(str(tmp_path)).select("id", "odd")), expected
    )
    assert spark.read.parquet(*table.retired_folders()).count() == 3


def test_store_preserves_domain_fingerprint(store, frame):
    assert store.stamp() is None
    bind_domain_fingerprint(store, "abc")
    store.replace(frame(SECOND_BATCH, schemas.STORE_SCHEMA))
    bind_domain_fingerprint(store, "abc")
    with pytest.raises(DomainMismatch):
        bind_domain_fingerprint(store, "def")


def test_backfill_is_split_into_consecutive_id_ranges(spark):
    batches = topics.split_by_id_range(
        spark.range(1000).selectExpr("id * id AS record_id"), 300
    )
    ids_by_batch = [
        sorted(row.record_id for row in batch.collect()) for batch in batches
    ]
    assert (
        sum(ids_by_batch, []) == [n * n for n in range(1000)]
        and max(map(len, ids_by_batch)) <= 300
    )


def test_live_table_compacts_automatically(spark, frame, tmp_path, monkeypatch):
    monkeypatch.setattr(live_tables, "MAX_LOADS", 2)
    table = CounterTable(spark, tmp_path, {"k": "string"}, {"n": "sum"})
    for batch_id in (0, 1, 2, 2):
        table.update(frame([("a", 1)], "k string, n bigint"), batch_id, f"b{batch_id}")
    assert collect_rows(spark.read.parquet(str(tmp_path)).select("k", "n")) == [
        ("a", 3)
    ]


def test_writes_reject_unmanaged_directories_and_invalid_load_ids(
    spark, frame, tmp_path
):
    df = frame(SECOND_BATCH, schemas.STORE_SCHEMA)
    df.write.parquet(str(tmp_path / "foreign"))
    unmanaged_store = ParquetStore(spark, tmp_path / "foreign")
    assert_same_rows(collect_rows(unmanaged_store.read()), SECOND_BATCH)
    with pytest.raises(ValueError, match="holds other data"):
        unmanaged_store.replace(df)
    with pytest.raises(ValueError, match="load id"):
        ParquetStore(spark, tmp_path / "new").append(df, "../elsewhere")


def test_report_write_failure_fails_job(frame, tmp_path):
    failing_df = inject_write_failure(
        scratch.save(frame(FIRST_BATCH, schemas.STORE_SCHEMA))
    )
    with pytest.raises(PySparkException, match="disk full"), ReportTables(
        tmp_path
    ).adding("bad", failing_df):
        pass


def test_compaction_preserves_live_table_contents(spark, frame, tmp_path):
    upsert_table = UpsertTable(
        spark, tmp_path / "upserts", {"k": "string"}, {"n": "bigint"}
    )
    counter_table = CounterTable(
        spark, tmp_path / "tallies", {"k": "string"}, {"n": "sum"}
    )
    batches = [[("a", 5, False), ("b", 1, False)], [("a", 2, False), ("b", 1, True)]]
    for table, expected in [
        (upsert_table, [("a", 2)]),
        (counter_table, [("a", 7), ("b", 2)]),
    ]:
        for batch_id, rows in enumerate(batches):
            table.update(
                frame(rows, "k string, n bigint, removed boolean"),
                batch_id,
                f"b{batch_id}",
            )
        table.compact()
        assert_same_rows(collect_rows(table.read()), expected)


def test_topic_writes_each_device_to_one_partition_in_order(spark, tmp_path):
    messages_df = spark.range(3000).selectExpr(
        "3000 - id AS record_id",
        "string(IF(id % 3 = 0, 0, id % 40)) AS msg_key",
        "'' AS msg_value",
    )
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        topics.ParquetTopic(spark, tmp_path, partitions=4).publish(messages_df, "load")
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    positions_by_key = group_by_key(
        (row["msg_key"], (file, row["message_id"]))
        for file in sorted(tmp_path.rglob("*.parquet"))
        for row in pq.ParquetFile(file).read().to_pylist()
    )
    for positions in positions_by_key.values():
        assert len({file.parent for file, _ in positions}) == 1
        assert [message_id for _, message_id in positions] == sorted(
            message_id for _, message_id in positions
        )
    assert len({file for file, _ in positions_by_key["0"]}) > 1


def test_converts_messages_to_and_from_kafka_records(frame):
    schema = "record_id bigint, msg_key string, msg_value string"
    messages_df = frame([(2, "k", "two"), (1, "k", "öne")], schema)
    assert collect_rows(topics.to_kafka_records(messages_df)) == [
        ("k", "öne"),
        ("k", "two"),
    ]
    kafka_df = frame(
        [(b"k", "öne".encode(), 3, 0, 100), (None, None, 0, 1, 101)],
        "key binary, value binary, partition int, offset bigint, timestamp timestamp",
    )
    first, second = collect_rows(topics.from_kafka_records(kafka_df))
    assert first.message_id < second.message_id
    assert (first[1:], second[1:]) == ((100, "k", "öne"), (101, None, None))


def test_lines_are_numbered_across_file_splits(spark, tmp_path):
    files = {
        "a.csv": [f"line {n}" if n % 7 else "" for n in range(400)],
        "b.csv": ["only"],
    }
    for name, lines in files.items():
        (tmp_path / name).write_text("\r\n".join(lines) + "\r\n")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "500")
    try:
        actual = sorted(collect_rows(text_files.read_lines(spark, tmp_path)))
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    expected = [
        (name, *line) for name, lines in files.items() for line in enumerate(lines, 1)
    ]
    assert [
        (Path(row.file_name).name, row.line_no, row.line_text) for row in actual
    ] == expected
    assert len({row.line_id for row in actual}) == len(actual)


def test_token_file_line_numbers_map_to_node_numbers(spark, tmp_path):
    (tmp_path / "map.txt").write_text("first\n\nthird\n")
    labels_df = text_files.read_token_file(spark, tmp_path / "map.txt")
    assert_same_rows(collect_rows(labels_df), [(1, "first"), (3, "third")])


def test_scratch_tables_use_checkpoint_dir_and_are_deleted_on_scope_exit(spark):
    outer_df = scratch.save(spark.range(3))
    with scratch.scope():
        scoped_file = Path(urlparse(scratch.save(spark.range(3)).inputFiles()[0]).path)
        assert scoped_file.is_relative_to(spark.conf.get(scratch.CHECKPOINT_SETTING))
    assert not scoped_file.exists()
    assert outer_df.count() == 3
