"""Tests for job failure recovery, idempotency and data confidentiality."""

import shutil
from dataclasses import replace
from datetime import date, datetime
from itertools import count
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests import small_site
from tests.brute_force.terms import KEY, NEW_KEY, minute_to_seconds
from tests.compare import assert_same_rows, collect_rows
from tests.odd_rows import log_line
from tests.small_site import INVALID_SESSION, SESSION_COLUMNS, SESSIONS
from veilspan.domain import DomainMismatch, TimeDomain
from veilspan.jobs import maintenance, producer
from veilspan.jobs.encryptor import Encryptor
from veilspan.jobs.sealing import Sealer
from veilspan.jobs.upkeep import StoreMaintainer
from veilspan.keys import SAMPLE_KEYS
from veilspan.operators import releases, sealed
from veilspan.operators.encryption import (
    EncryptionScheme,
    decrypt_sessions,
    stored_form,
)
from veilspan.operators.frames import with_columns
from veilspan.operators.questions import select_in_domain_queries
from veilspan.operators.skew import BROADCAST_SETTING
from veilspan.operators.token_map import TokenMap
from veilspan.plans.catalog import PLANS
from veilspan.plans.workspace import SAMPLE_SETTINGS, Settings
from veilspan.sources import schemas, scratch, topics
from veilspan.sources.files import Folder
from veilspan.sources.reports import ReportTables
from veilspan.sources.stores import ParquetStore, SealedStore
from veilspan.sources.token_index import TokenIndex
from veilspan.sources.topics import stream_parquet
from veilspan.streaming import ingest
from veilspan.streaming.runner import StreamConfig


@pytest.fixture(scope="module")
def scheme(spark):
    return small_site.scheme(spark).prepared()


@pytest.fixture(scope="module")
def stored(frame, scheme):
    return scratch.save(stored_form(small_site.make_valid_sessions(frame), scheme))


@pytest.fixture
def store(spark, stored, tmp_path):
    populated_store = ParquetStore(spark, tmp_path / "store")
    populated_store.append(stored, "earlier")
    return populated_store


@pytest.fixture
def reports(tmp_path):
    return ReportTables(tmp_path / "reports")


def read_record_ids(store):
    return sorted(row.record_id for row in collect_rows(store.read()))


class BrokenStore(ParquetStore):
    def append(self, df, load_id):
        raise OSError("disk full")


def test_stream_fails_on_write_error_and_recovers_on_restart(
    spark, frame, scheme, reports, tmp_path
):
    small_site.messages(frame, [*SESSIONS, INVALID_SESSION]).write.parquet(
        str(tmp_path / "topic")
    )
    messages_df = stream_parquet(spark, tmp_path / "topic", schemas.MESSAGE_SCHEMA)
    stream_config = StreamConfig(tmp_path / "checkpoint")

    def run_stream(store):
        query = ingest.encrypt_messages(
            messages_df, Encryptor.open(store, scheme, reports), stream_config
        )
        try:
            query.processAllAvailable()
        finally:
            query.stop()
        return read_record_ids(store)

    with pytest.raises(StreamingQueryException, match="disk full"):
        run_stream(BrokenStore(spark, tmp_path / "store"))
    assert run_stream(ParquetStore(spark, tmp_path / "store")) == [1, 2, 3, 4]
    assert reports.read(spark, "rejected_messages").count() == 1


def test_incremental_load_appends_only_missing_records(frame, store, scheme, reports):
    duplicate_id_row = (1, "device-z", *SESSIONS[0][2:])
    messages_df = small_site.messages(
        frame, [*SESSIONS, duplicate_id_row, duplicate_id_row]
    )
    Encryptor.open(store, scheme, reports).load_new_messages(messages_df, "replay")
    assert read_record_ids(store) == [1, 1, 2, 3, 4]


def test_merge_is_idempotent(frame, store, scheme, reports):
    sessions_df = frame(
        [(n, "device-z", *SESSIONS[0][2:]) for n in (4, 9, 9)], SESSION_COLUMNS
    )
    encryptor = Encryptor.open(store, scheme, reports)
    encryptor.merge_sessions(sessions_df, "merge")
    first_run_rows = collect_rows(store.read())
    encryptor.merge_sessions(sessions_df, "merge")
    assert_same_rows(collect_rows(store.read()), first_run_rows)
    assert read_record_ids(store) == [1, 2, 3, 4, 9]


def test_erasure_rerun_preserves_original_receipts(spark, frame, store, reports):
    requests_df = frame([(1, "device-a", 0)], schemas.OPT_OUT_SCHEMA)
    for _ in range(2):
        maintenance.erase_devices(store, requests_df, KEY, reports)
        assert read_record_ids(store) == [3, 4]
    receipts = collect_rows(reports.read(spark, "erasure_receipts"))
    assert [(row.n_rows, row.complete) for row in receipts] == [(2, True)]


@pytest.mark.parametrize("renames_before_the_stop", [0, 1])
def test_interrupted_erasure_resumes_and_reports_pending_deletions(
    spark, frame, store, reports, tmp_path, monkeypatch, renames_before_the_stop
):
    def run_erasure():
        requests_df = frame([(1, "device-a", 0)], schemas.OPT_OUT_SCHEMA)
        new_run_args = (
            ParquetStore(spark, store.folder.path),
            requests_df,
            KEY,
            ReportTables(reports.path),
        )
        maintenance.erase_devices(*new_run_args)
        return collect_rows(
            reports.read(spark, "erasure_receipts").orderBy("complete")
        )[-1]

    def rename_or_fail(folder, name):
        if not next(renames_left):
            raise OSError("stopped")
        original_rename(folder, name)

    original_rename = Folder.rename
    renames_left = count(renames_before_the_stop, -1)
    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(Folder, "rename", rename_or_fail)
        run_erasure()
    assert read_record_ids(store) == [3, 4]

    receipt = run_erasure()
    direct_read_df = spark.read.parquet(store.folder.path)
    assert sorted(row.record_id for row in direct_read_df.collect()) == [3, 4]
    (retired_dir,) = [
        row.folder for row in collect_rows(reports.read(spark, "retired_folders"))
    ]
    assert (receipt.n_rows, receipt.complete, receipt.left_to_delete) == (
        2,
        False,
        [retired_dir],
    )

    assert Path(retired_dir).is_relative_to(tmp_path)
    shutil.rmtree(retired_dir)
    assert run_erasure()[3:6] == (2, True, [])


def test_expiry_retains_session_ending_at_cutoff(store, scheme, reports):
    maintenance.expire_records(
        store, scheme.token_map, datetime(2015, 10, 15, 2, 7), reports
    )
    assert read_record_ids(store) == [2, 3, 4]
    maintenance.expire_records(
        store, scheme.token_map, datetime(2015, 10, 15, 2, 8), reports
    )
    assert read_record_ids(store) == [3, 4]


def test_maintenance_persists_opt_outs_and_is_idempotent(
    spark, frame, store, scheme, reports
):
    def run_job(run_id, sessions, requests):
        encryptor = Encryptor.open(
            ParquetStore(spark, store.folder.path), scheme, reports
        )
        index = TokenIndex(spark, f"{reports.path}-index")
        inputs = small_site.messages(frame, sessions), frame(
            requests, schemas.OPT_OUT_SCHEMA
        )
        job = StoreMaintainer(encryptor, index, f"{reports.path}-opt-outs")
        job.run(*inputs, datetime(2015, 10, 15), run_id)
        indexed_ids = {
            row.record_id for row in spark.read.parquet(index.folder.path).collect()
        }
        assert sorted(indexed_ids) == read_record_ids(store)
        return read_record_ids(store)

    assert run_job("monday", [INVALID_SESSION], [(1, "device-a", 0)]) == [3, 4]
    new_sessions = [(8, *SESSIONS[0][1:]), (9, *SESSIONS[3][1:]), INVALID_SESSION]
    assert (
        run_job("tuesday", new_sessions, [])
        == run_job("tuesday", new_sessions, [])
        == [3, 4, 9]
    )
    assert reports.read(spark, "rejected_messages").count() == 2


def test_repair_restores_truncated_token_lists(store, stored, scheme, reports):
    store.replace(with_columns(stored, c3="left(c3, 70)"))
    maintenance.repair_time_index(store, scheme, reports)
    assert_same_rows(collect_rows(store.read()), collect_rows(stored))


def test_key_rotation_rerun_preserves_all_rows(spark, store, reports, tmp_path):
    target = ParquetStore(spark, tmp_path / "rotated")
    for _ in range(2):
        maintenance.rotate_key(
            store.read(), target, KEY, NEW_KEY, small_site.DOMAIN, reports
        )
    decrypted_rows = collect_rows(
        decrypt_sessions(target.read(), NEW_KEY, small_site.DOMAIN)
    )
    actual = [
        (r.record_id, r.mac_address, r.access_point, r.start_s) for r in decrypted_rows
    ]
    assert_same_rows(actual, [session[:4] for session in SESSIONS])


def test_key_rotations_with_shared_reports_each_account_for_all_rows(
    spark, stored, reports, tmp_path
):
    def rotate(df, name):
        target = ParquetStore(spark, tmp_path / name)
        maintenance.rotate_key(df, target, KEY, NEW_KEY, small_site.DOMAIN, reports)
        return (
            len(read_record_ids(target)),
            reports.read(spark, "unrotated_rows").count(),
        )

    # Simulate a corrupted ciphertext in one record.
    corrupted_df = scratch.save(with_columns(stored, c4="IF(record_id = 1, 'cut', c4)"))
    assert rotate(corrupted_df, "first") == rotate(corrupted_df, "first") == (3, 1)
    assert rotate(corrupted_df, "second") == (3, 2)
    with pytest.raises(ValueError, match="use a new store"):
        rotate(corrupted_df.union(stored), "second")


def test_incremental_migration_appends_only_new_records(
    spark, stored, reports, tmp_path
):
    target = SealedStore(spark, tmp_path / "sealed")
    sealer = Sealer.open(
        target, SAMPLE_KEYS.seal, small_site.DOMAIN, reports
    ).prepared()
    for source_df in (stored.filter("record_id < 3"), stored, stored):
        sealer.migrate(source_df, KEY)
    assert read_record_ids(target) == [1, 2, 3, 4]


def test_corrupted_names_are_reported_without_nulling_results(spark, frame, reports):
    keys, domain = SAMPLE_KEYS.seal, small_site.DOMAIN
    sealed_df = sealed.seal(
        small_site.make_valid_sessions(frame),
        keys,
        sealed.build_sealed_indexer(spark, keys, domain),
    )
    # Simulate tampering: alter the first lobby row's ciphertext and retag the library row.
    lobby_tag_sql = sealed.equality_tag_sql("access_point", keys).replace(
        "access_point)", "'lobby')"
    )
    tampered_df = with_columns(
        sealed_df, ap_enc="IF(record_id = 1, stay_enc, ap_enc)", ap_tag=lobby_tag_sql
    )
    query_df = frame(
        [(1, minute_to_seconds(0), minute_to_seconds(100), None)],
        schemas.RANGE_QUERY_SCHEMA,
    )
    counts_df = sealed.count_people(
        scratch.save(tampered_df), query_df, keys, domain, reports
    )
    assert collect_rows(counts_df) == [(1, "lobby", 2, 3)]
    assert sorted(
        row.record_id for row in collect_rows(reports.read(spark, "damaged_names"))
    ) == [1, 2]


def test_store_rejects_mismatched_domain(spark, store, scheme, reports):
    Encryptor.open(store, scheme, reports)
    shifted_domain = replace(small_site.DOMAIN, first_day=date(2015, 10, 16))
    with pytest.raises(DomainMismatch):
        Encryptor.open(
            store,
            EncryptionScheme(KEY, TokenMap.keyed(spark, NEW_KEY, shifted_domain)),
            reports,
        )


@pytest.mark.parametrize("days", [50, 200])
def test_token_map_rejects_mismatched_domain_length(spark, sample_dir, days):
    with pytest.raises(DomainMismatch):
        PLANS["people_count"](
            spark, sample_dir, Settings(SAMPLE_KEYS, TimeDomain(days=days))
        )


def test_no_plaintext_is_left_in_scratch_space(spark, sample_dir):
    def run_and_list_scratch_tables(plan_name):
        checkpoint_dir = Path(spark.conf.get(scratch.CHECKPOINT_SETTING))
        existing_paths = set(checkpoint_dir.glob("*-scratch-*"))
        PLANS[plan_name](spark, sample_dir, SAMPLE_SETTINGS).count()
        return set(checkpoint_dir.glob("*-scratch-*")) - existing_paths

    assert not run_and_list_scratch_tables("publish_wifi_log")
    for table_path in run_and_list_scratch_tables("reconcile_topic_with_store"):
        assert spark.read.parquet(str(table_path)).columns == [
            "record_id",
            "c1",
            "c2",
            "c4",
            "readable",
        ]


def test_backlog_is_processed_in_bounded_micro_batches(
    spark, frame, scheme, reports, tmp_path, monkeypatch
):
    small_site.messages(frame, SESSIONS).repartition(3).write.parquet(
        str(tmp_path / "topic")
    )
    monkeypatch.setattr(topics, "BATCH_BYTES_PER_CORE", 1)
    messages_df = stream_parquet(spark, tmp_path / "topic", schemas.MESSAGE_SCHEMA)
    encryptor = Encryptor.open(ParquetStore(spark, tmp_path / "store"), scheme, reports)
    stream_config = StreamConfig(tmp_path / "checkpoint", interval=None)
    ingest.encrypt_messages(messages_df, encryptor, stream_config).awaitTermination()
    assert (
        read_record_ids(encryptor.store) == [1, 2, 3, 4]
        and encryptor.store.n_loads() > 1
    )
    assert len(list((tmp_path / "reports").glob("rejected_messages/*/load=*"))) == 1


def test_sealed_search_prunes_other_days_without_missing_matches(
    spark, frame, reports, tmp_path
):
    keys, domain = SAMPLE_KEYS.seal, small_site.DOMAIN
    overnight_session = (6, "device-e", "lobby", minute_to_seconds(2879), 3 * 3600)
    sealer = Sealer.open(SealedStore(spark, tmp_path / "sealed"), keys, domain, reports)
    sealer.load_sessions(frame([*SESSIONS, overnight_session], SESSION_COLUMNS), "load")
    third_day_query_df = frame(
        [(1, minute_to_seconds(2895), minute_to_seconds(3000), None)],
        schemas.RANGE_QUERY_SCHEMA,
    )
    candidates_df = sealed.filter_by_day_tags(
        sealer.store.read(), select_in_domain_queries(third_day_query_df, domain), keys
    )
    assert sorted(row.record_id for row in collect_rows(candidates_df)) == [3, 4, 6]
    counts_df = sealed.count_people(
        sealer.store.read(), third_day_query_df, keys, domain
    )
    assert collect_rows(counts_df) == [(1, "lobby", 3, 3)]


def test_noise_depends_only_on_secret(frame, stored, scheme):
    access_points_df = frame([("lobby", "c", "hall", 0)], schemas.ACCESS_POINT_SCHEMA)

    def collect_noisy_counts(df, secret):
        return set(
            collect_rows(releases.noisy_occupancy(df, access_points_df, scheme, secret))
        )

    baseline = collect_noisy_counts(stored, KEY)
    assert baseline == collect_noisy_counts(stored.union(stored).repartition(3), KEY)
    assert not baseline & collect_noisy_counts(stored, NEW_KEY)


def test_producer_requires_target_topic(frame, reports):
    with pytest.raises(ValueError, match="needs a topic"):
        producer.publish_log(frame([], schemas.LOG_LINE_SCHEMA), None, reports, "load")


@pytest.mark.parametrize("broadcast_bytes", ["1000000", "0"])
def test_multi_block_log_is_published_in_order(
    spark, frame, reports, tmp_path, no_broadcasts, broadcast_bytes
):
    lines = [
        (1000 * n - 9999, "log.csv", n + 2, log_line("ann"))
        for n in reversed(range(200))
    ]
    spark.conf.set(BROADCAST_SETTING, broadcast_bytes)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        topic = topics.ParquetTopic(
            spark, tmp_path / "topic", headers={"line_id": "bigint"}
        )
        assert (
            producer.publish_log(
                frame(lines, schemas.LOG_LINE_SCHEMA), topic, reports, "log"
            )
            == 201
        )
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    files = sorted((tmp_path / "topic").rglob("*.parquet"))
    written_rows = [
        row for file in files for row in pq.ParquetFile(file).read().to_pylist()
    ]
    assert len(files) > 1
    assert [(row["message_id"], row["line_id"]) for row in written_rows] == [
        (n + 1, 1000 * n - 9999) for n in range(200)
    ]
