"""Test that selective queries scan only part of a multi-file store and still return all matches."""

import pytest

from tests import small_site
from tests.brute_force.terms import KEY, minute_to_seconds
from veilspan.jobs import answering, asking
from veilspan.jobs.encryptor import load_periods
from veilspan.jobs.sealing import Sealer
from veilspan.keys import SAMPLE_KEYS
from veilspan.operators import sealed, search
from veilspan.operators.encryption import stored_form
from veilspan.sources import schemas, scratch
from veilspan.sources.reports import ReportTables
from veilspan.sources.stores import JdbcStore, PeriodStore, SealedStore
from veilspan.sources.token_index import TokenIndex

# One synthetic single-minute session every two minutes for three days.
SESSIONS = [
    (n, f"device-{n % 50}", f"ap-{n // 200}", minute_to_seconds(2 * n), 30)
    for n in range(2160)
]
HOUR = (minute_to_seconds(3000), minute_to_seconds(3059))
IN_THAT_HOUR = list(range(1500, 1530))


@pytest.fixture(scope="module")
def scheme(spark):
    return small_site.scheme(spark).prepared()


@pytest.fixture(scope="module")
def stored(frame, scheme):
    encrypted_df = stored_form(small_site.make_valid_sessions(frame, SESSIONS), scheme)
    return scratch.save(encrypted_df.repartitionByRange(20, "record_id"))


@pytest.fixture(scope="module")
def index(spark, stored, tmp_path_factory):
    token_index = TokenIndex(spark, tmp_path_factory.mktemp("index"))
    token_index.rebuild(stored, rows_per_bucket=25)
    return token_index


def get_ids_and_scan_fraction(result_df, column="c2"):
    """Return sorted record IDs and the largest scan of ``column`` as a fraction of all sessions."""

    def get_scan_counts(node):
        if node.nodeName() == "AdaptiveSparkPlan":
            return get_scan_counts(node.executedPlan())
        if node.nodeName().endswith("QueryStage"):
            return get_scan_counts(node.plan())
        if node.nodeName().startswith(("Scan parquet", "Scan JDBC")):
            reads_column = column in list(node.schema().names())
            return (
                [node.metrics().apply("numOutputRows").value()] if reads_column else []
            )
        return sum(
            (
                get_scan_counts(node.children().apply(i))
                for i in range(node.children().size())
            ),
            [],
        )

    ids = sorted(row.asDict().get("record_id") for row in result_df.collect())
    return ids, max(
        get_scan_counts(result_df._jdf.queryExecution().executedPlan())
    ) / len(SESSIONS)


def test_index_search_prunes_by_query_token(frame, index, scheme):
    minute_query_df = frame([(1, HOUR[0], HOUR[0], None)], schemas.RANGE_QUERY_SCHEMA)
    ids, scan_fraction = get_ids_and_scan_fraction(
        search.search_index(index, minute_query_df, scheme)
    )
    assert ids == [1500] and scan_fraction < 0.1


def test_store_side_query_prunes_records_outside_time_range(
    spark, frame, stored, index, scheme, tmp_path
):
    encrypted_queries = answering.EncryptedQueries(spark, tmp_path / "sent")
    hour_query_df = frame([(1, *HOUR, None)], schemas.RANGE_QUERY_SCHEMA)
    asking.send_questions(
        {"range": hour_query_df},
        scheme,
        encrypted_queries,
        ReportTables(tmp_path / "reports"),
    )
    ids, scan_fraction = get_ids_and_scan_fraction(
        answering.execute_queries(stored, encrypted_queries, index)
    )
    assert ids == IN_THAT_HOUR and scan_fraction < 0.15


def test_access_point_filter_is_pushed_down_to_parquet(frame, stored, scheme):
    hour_query_df = frame([(1, *HOUR, "ap-7")], schemas.RANGE_QUERY_SCHEMA)
    ids, scan_fraction = get_ids_and_scan_fraction(
        search.search_ranges(stored, hour_query_df, scheme)
    )
    assert ids == IN_THAT_HOUR and scan_fraction < 0.2
    devices_df = frame([], "mac_address string")
    ids, scan_fraction = get_ids_and_scan_fraction(
        search.select_by_identifiers(stored, devices_df, hour_query_df, KEY)
    )
    assert ids == list(range(1400, 1600)) and scan_fraction < 0.2


def test_access_point_filter_is_pushed_down_to_jdbc(
    spark, frame, stored, scheme, tmp_path
):
    # Spark ships with Derby, which runs in-process and opens no port.
    spark.sparkContext.setSystemProperty(
        "derby.stream.error.file", str(tmp_path / "derby.log")
    )
    store = JdbcStore(
        spark, "jdbc:derby:memory:pruning;create=true", "t", connections=2
    )
    store.append(stored, "load")
    hour_query_df = frame([(1, *HOUR, "ap-7")], schemas.RANGE_QUERY_SCHEMA)
    ids, scan_fraction = get_ids_and_scan_fraction(
        search.search_ranges(store.read(), hour_query_df, scheme)
    )
    assert ids == IN_THAT_HOUR and scan_fraction < 0.1


def test_sealed_presence_check_prunes_other_days(spark, frame, tmp_path):
    keys = SAMPLE_KEYS.seal
    domain = small_site.DOMAIN
    reports = ReportTables(tmp_path / "reports")
    sealer = Sealer.open(SealedStore(spark, tmp_path / "sealed"), keys, domain, reports)
    sealer.load_sessions(frame(SESSIONS, small_site.SESSION_COLUMNS), "load")
    query_df = frame(
        [(1, minute_to_seconds(0), minute_to_seconds(9), None, "device-1")],
        schemas.PRESENCE_QUERY_SCHEMA,
    )
    present_df = sealed.check_presence(
        sealer.store.read(), query_df, keys, domain
    ).filter("present")
    ids, scan_fraction = get_ids_and_scan_fraction(present_df, "tokens")
    assert len(ids) == 1 and scan_fraction < 0.4


def test_query_across_period_boundary_scans_only_two_periods(
    spark, frame, scheme, tmp_path
):
    multi_period_sessions = [
        (n, mac, ap, minute_to_seconds(20 * n), 1500) for n, mac, ap, *_ in SESSIONS
    ]
    store = PeriodStore(spark, tmp_path / "periods")
    reports = ReportTables(tmp_path / "reports")
    load_periods(
        frame(multi_period_sessions, small_site.SESSION_COLUMNS),
        store,
        scheme,
        reports,
        "load",
    )
    boundary_query_df = frame(
        [(1, minute_to_seconds(4300), minute_to_seconds(4340), None)],
        schemas.RANGE_QUERY_SCHEMA,
    )
    ids, scan_fraction = get_ids_and_scan_fraction(
        search.search_periods(store, boundary_query_df, scheme, 10)
    )
    assert ids == [214, 215, 216, 217] and scan_fraction < 0.25
