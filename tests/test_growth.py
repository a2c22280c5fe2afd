"""Test what jobs shuffle, materialize and broadcast when tables exceed task or broadcast limits."""

import pytest

from tests import small_site
from tests.brute_force.terms import minute_to_seconds
from tests.compare import assert_same_rows, collect_rows
from tests.small_site import DOMAIN, SESSION_COLUMNS
from tests.workload import get_executed_plan, count_scanned_rows, count_shuffled_rows
from veilspan.jobs import answering, asking
from veilspan.jobs.encryptor import Encryptor, load_periods
from veilspan.jobs.sealing import Sealer
from veilspan.keys import SAMPLE_KEYS
from veilspan.operators import (
    companions,
    integrity,
    leakage,
    movement,
    sealed,
    search,
    skew,
    store_side,
)
from veilspan.operators.encryption import stored_form
from veilspan.operators.token_map import TokenMap
from veilspan.plans import indexing
from veilspan.sources import schemas, scratch, token_index
from veilspan.sources.reports import ReportTables
from veilspan.sources.stores import ParquetStore, PeriodStore, SealedStore
from veilspan.sources.token_index import TokenIndex

# One synthetic 30-minute session in each of the first 60 hours.
SESSIONS = [
    (n, f"device-{n % 20}", "lobby", minute_to_seconds(60 * n), 1800) for n in range(60)
]
FULL_RANGE = minute_to_seconds(0), minute_to_seconds(DOMAIN.minutes)
FIRST_HOUR = minute_to_seconds(0), minute_to_seconds(59)

# A broadcast threshold that fits the token map but not the tokens of the long range queries.
MAP_BYTES = 2 * 2**20
LONG_RANGES = [*((n, *FULL_RANGE, None) for n in range(4)), (4, *FIRST_HOUR, "lobby")]


@pytest.fixture(scope="module")
def scheme(spark):
    return small_site.scheme(spark).prepared()


@pytest.fixture(scope="module")
def stored(frame, scheme):
    return scratch.save(
        stored_form(small_site.make_valid_sessions(frame, SESSIONS), scheme)
    )


@pytest.fixture
def reports(tmp_path):
    return ReportTables(tmp_path / "reports")


def test_long_range_queries_shuffle_only_matches(
    spark, frame, scheme, reports, workload, tmp_path
):
    workload.limit_tasks_to(10)
    store = PeriodStore(spark, tmp_path / "periods")
    load_periods(frame(SESSIONS, SESSION_COLUMNS), store, scheme, reports, "load")
    workload.limit_broadcasts_to(MAP_BYTES)
    matches_df = search.search_periods(
        store, frame(LONG_RANGES, schemas.RANGE_QUERY_SCHEMA), scheme, 10
    )
    expected = [
        *((q, n, 1, 0, 0) for q in range(4) for n in range(60)),
        (4, 0, 1, 0, 0),
    ]
    assert count_shuffled_rows(matches_df, "c4") <= len(expected)
    assert sorted(matches_df.collect()) == expected


def test_store_side_queries_handle_devices_over_filter_literal_limit(
    spark, frame, stored, scheme, reports, monkeypatch, tmp_path
):
    monkeypatch.setattr(skew, "MAX_LITERAL_BYTES", 0)
    encrypted_queries = answering.EncryptedQueries(spark, tmp_path / "sent")
    queries_by_type = {
        "range": frame([(1, *FIRST_HOUR, None)], schemas.RANGE_QUERY_SCHEMA),
        "presence": frame(
            [(1, *FIRST_HOUR, None, "device-0")], schemas.PRESENCE_QUERY_SCHEMA
        ),
    }
    asking.send_questions(queries_by_type, scheme, encrypted_queries, reports)
    matches = answering.execute_queries(
        scratch.save(stored.union(stored)), encrypted_queries
    ).collect()
    assert (
        sorted(row[:3] for row in matches)
        == [("presence", 1, 0)] * 2 + [("range", 1, 0)] * 2
    )


def test_indexing_shuffles_rows_not_postings(spark, stored, workload, tmp_path):
    workload.limit_tasks_to(10)
    index = TokenIndex(spark, tmp_path / "index")
    duplicated_df = stored.union(stored)
    index.rebuild(duplicated_df)
    assert count_shuffled_rows(workload.written[-1], "c1") == 2 * len(SESSIONS)
    expected = store_side.build_token_postings(duplicated_df).collect()
    assert sorted(index.read().drop("bucket").collect()) == sorted(expected)


def test_indexing_long_token_lists_bounds_file_size_and_sorts_once(
    spark, workload, monkeypatch, tmp_path
):
    monkeypatch.setitem(vars(token_index), "PORTION_BYTES", 100_000)
    records_df = spark.range(40).selectExpr(
        "id AS record_id",
        "string(nullif(id, 0)) AS c1",
        "string(NULL) AS c2",
        "array_join(transform(sequence(0, 199), n -> concat(n % 100, ',0')), ';') AS c3",
    )
    index = TokenIndex(spark, tmp_path / "index")
    index.rebuild(scratch.save(records_df))
    rows_per_file = index.read().groupBy("_metadata.file_path").count().collect()
    assert max(n for _, n in rows_per_file) <= 500
    expected = [(str(token), n, 2) for token in range(100) for n in range(40)]
    assert sorted(index.read().drop("c1", "c2", "bucket").collect()) == sorted(expected)
    plan = get_executed_plan(workload.written[-1])
    assert plan.count("Sort [") == 1 and "HashAggregate" not in plan


@pytest.mark.parametrize(
    ("broadcast_bytes", "most_shuffled"), [(2000, 20), (50, 20), (0, 404)]
)
def test_build_token_index_shuffles_only_postings_of_duplicate_ids(
    spark, frame, workload, tmp_path, broadcast_bytes, most_shuffled
):
    workload.limit_broadcasts_to(broadcast_bytes)
    rows = [(n, "device", "place", "a,0;b,1;a,0;,2", "") for n in (*range(200), None)]
    duplicate_id_rows = [(n, "other", None, "a,0", "") for n in (7, None)]
    table_path = tmp_path / "encrypted_sessions.parquet"
    frame([*rows, *duplicate_id_rows], schemas.STORE_SCHEMA).write.parquet(
        str(table_path)
    )
    postings_df = indexing.build_token_index(spark, tmp_path)
    assert count_shuffled_rows(postings_df, "token") <= most_shuffled
    expected = [("a", n, 3 if n in (7, None) else 2) for n, *_ in rows]
    assert_same_rows(
        collect_rows(postings_df), [*expected, *(("b", n, 1) for n, *_ in rows)]
    )


def test_range_summary_shuffles_each_record_once_for_many_queries(
    spark, frame, stored, scheme, workload, tmp_path
):
    index = TokenIndex(spark, tmp_path / "index")
    null_identifiers_df = stored.filter("record_id = 0").selectExpr(
        "-1L", "NULL", "NULL", "c3", "c4"
    )
    index.rebuild(stored.union(stored).union(null_identifiers_df))
    broad_queries = [(-1000 * n, *FULL_RANGE, None) for n in range(70)]
    narrow_queries = [
        (1, *FIRST_HOUR, "lobby"),
        (2, *FIRST_HOUR, None),
        (3, *FULL_RANGE, "attic"),
    ]
    queries_df = frame(
        [*broad_queries, *narrow_queries, (4, None, None, None)],
        schemas.RANGE_QUERY_SCHEMA,
    )
    summary_df = search.summarize_ranges(index, queries_df, scheme)
    assert (
        count_shuffled_rows(summary_df, "record_id")
        < len(broad_queries) * len(SESSIONS) / 2
    )
    assert sorted(summary_df.collect()) == [
        *sorted((n, "answered", 61, 20, 1) for n, *_ in broad_queries),
        (1, "answered", 1, 1, 1),
        (2, "answered", 2, 1, 1),
        (3, "answered", 0, 0, 0),
        (4, "rejected", None, None, None),
    ]


def test_repeated_join_avoids_large_broadcast_per_iteration(spark):
    edge_lookup = skew.Lookup.save(
        spark.range(100).selectExpr("id AS vertex", "id + 1 AS target")
    )
    with skew.repeated_join(edge_lookup, "vertex", 16 * 2**20) as join_edges:
        joined_df = join_edges(spark.range(100).toDF("vertex"))
        assert len(joined_df.collect()) == 100
        assert "Broadcast" not in get_executed_plan(joined_df)


def test_sealed_search_with_many_tokens_shuffles_only_matches(spark, workload):
    workload.limit_broadcasts_to(20_000)
    sealed_df = spark.range(4).selectExpr(
        "id AS record_id",
        "X'01' AS mac_tag",
        "X'02' AS ap_tag",
        "transform(sequence(50 * id, 50 * id + 49), n -> unhex(hex(n))) AS tokens",
    )
    query_tokens_df = spark.range(1000).selectExpr(
        "id div 100 AS query_id", "X'02' AS asked_tag", "unhex(hex(id % 100)) AS token"
    )
    matches_df = store_side.match_sealed(
        sealed_df, skew.Lookup.measure(query_tokens_df)
    )
    assert count_shuffled_rows(matches_df, "record_id") <= 20
    assert sorted(row[:2] for row in matches_df.collect()) == [
        (n // 2, n % 2) for n in range(20)
    ]


def test_merge_compares_only_rows_with_duplicate_ids(
    spark, frame, stored, scheme, reports, monkeypatch, tmp_path
):
    compared_ids = set()
    original_first_per_id = store_side.first_per_id

    def spy_first_per_id(df, *precedence):
        compared_ids.update(row.record_id for row in df.select("record_id").collect())
        return original_first_per_id(df, *precedence)

    monkeypatch.setattr(store_side, "first_per_id", spy_first_per_id)
    store = ParquetStore(spark, tmp_path / "store", {"origin": "string"})
    store.append(
        stored.filter("record_id < 10").union(stored.filter("record_id = 3")), "old"
    )
    incoming_df = frame([*SESSIONS, SESSIONS[30]], SESSION_COLUMNS)
    Encryptor.open(store, scheme, reports).merge_sessions(incoming_df, "new")
    assert compared_ids == {3, 30}
    expected = [
        (*row, "stored" if row.record_id < 10 else "incoming")
        for row in stored.collect()
    ]
    assert sorted(store.read_with_notes().collect()) == sorted(expected)


def test_large_sealed_load_bounds_rows_per_file(
    spark, frame, reports, workload, tmp_path
):
    workload.limit_tasks_to(10)
    sealer = Sealer.open(
        SealedStore(spark, tmp_path / "sealed"), SAMPLE_KEYS.seal, DOMAIN, reports
    )
    sealer.load_sessions(frame(SESSIONS, SESSION_COLUMNS).coalesce(1), "load")
    rows_per_file = sealer.store.read().groupBy("_metadata.file_path").count().collect()
    assert max(n for _, n in rows_per_file) <= 10 and sum(
        n for _, n in rows_per_file
    ) == len(SESSIONS)


def test_index_lookup_skips_parquet_pages(spark, tmp_path):
    records_df = spark.range(90_000).selectExpr(
        "id AS record_id",
        "'device' AS c1",
        "'place' AS c2",
        "concat(md5(string(id)), ',0') AS c3",
    )
    index = TokenIndex(spark, tmp_path / "index")
    index.rebuild(records_df)
    token_lookup = skew.Lookup.measure(
        spark.range(15).selectExpr("md5(string(id)) AS token")
    )
    postings_df = index.read_for(token_lookup)
    assert sorted(row.record_id for row in postings_df.collect()) == list(range(15))
    assert count_scanned_rows(postings_df, "token") <= 20_000


def test_visit_partitions_scale_with_session_count(spark, frame, workload):
    workload.limit_tasks_to(100)
    sessions_df = spark.range(3000).selectExpr(
        "string(id) AS mac_address",
        "'lobby' AS access_point",
        "id AS start_s",
        "id AS end_s",
    )
    access_points_df = frame(
        [("lobby", "main")], "access_point string, building string"
    )
    visits_df = movement.building_visits(sessions_df, access_points_df)
    partition_ids = [
        row.task
        for row in visits_df.selectExpr("*", "spark_partition_id() AS task").collect()
    ]
    assert (
        len(partition_ids) == 3000
        and max(map(partition_ids.count, set(partition_ids))) < 200
    )


def test_device_grouping_omits_mac_addresses_from_observations(frame, workload):
    colocated_rows = [
        (mac, "lobby", n) for mac in ("device-b", "device-a") for n in range(5)
    ]
    schema = "mac_address string, access_point string, first_minute bigint"
    groups_df = companions.group_devices(
        frame([*colocated_rows, ("device-c", "lobby", 0)], schema)
    )
    expected = [("device-a", "device-a", 2), ("device-b", "device-a", 2)]
    assert sorted(groups_df.collect()) == [*expected, ("device-c", "device-c", 1)]
    observations = [df.collect() for df in workload.saved if "minute" in df.columns]
    assert observations and "device-" not in str(observations)


def test_relabelling_shuffles_each_row_once(spark, stored, scheme, workload):
    workload.limit_tasks_to(10)
    workload.limit_broadcasts_to(MAP_BYTES)
    new_map = TokenMap.keyed(spark, SAMPLE_KEYS.seal.tags, DOMAIN)
    relabelled_df = integrity.relabel_tokens(stored, scheme.token_map, new_map)
    assert count_shuffled_rows(relabelled_df, "row_id") == len(SESSIONS)
    restored_df = integrity.relabel_tokens(
        scratch.save(relabelled_df), new_map, scheme.token_map
    )
    assert sorted(restored_df.drop("n_dropped").collect()) == sorted(stored.collect())


def test_access_patterns_of_long_ranges_shuffle_each_row_once(
    frame, stored, scheme, workload
):
    workload.limit_tasks_to(10)
    workload.limit_broadcasts_to(MAP_BYTES)
    groups_df = leakage.group_by_access_pattern(
        stored, frame(LONG_RANGES, schemas.RANGE_QUERY_SCHEMA), scheme
    )
    assert count_shuffled_rows(groups_df, "row_id") == len(SESSIONS)
    assert sorted(groups_df.collect()) == [
        ("0,1,2,3", 59, 20, 60, 3570),
        ("0,1,2,3,4", 1, 1, 0, 30),
    ]
