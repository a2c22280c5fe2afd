"""Tests that the token index stays in sync with its store, reading only the data it needs."""

import pytest

from tests import small_site
from tests.brute_force.terms import minute_to_seconds
from veilspan.operators import search
from veilspan.operators.encryption import stored_form
from veilspan.sources import schemas, scratch
from veilspan.sources.stores import ParquetStore
from veilspan.sources.token_index import TokenIndex

# One synthetic session every two minutes.
SESSIONS = [
    (n, f"device-{n}", "lobby", minute_to_seconds(2 * n), 30) for n in range(40)
]


@pytest.fixture(scope="module")
def scheme(spark):
    return small_site.scheme(spark)


@pytest.fixture(scope="module")
def rows(frame, scheme):
    return scratch.save(
        stored_form(small_site.make_valid_sessions(frame, SESSIONS), scheme)
    )


@pytest.fixture
def store(spark, tmp_path):
    return ParquetStore(spark, tmp_path / "store")


@pytest.fixture
def index(spark, tmp_path):
    return TokenIndex(spark, tmp_path / "index")


def read_indexed_ids(index):
    return {row.record_id for row in index.read().collect()}


def test_new_loads_are_indexed_incrementally_in_separate_buckets(
    frame, scheme, rows, store, index
):
    store.append(rows.filter("record_id % 2 = 0"), "even")
    index.catch_up(store, rows_per_bucket=3)
    initial_files = set(index.read().inputFiles())
    store.append(rows.filter("record_id % 2 = 1"), "odd")
    store.append(rows.filter("record_id = 4"), "redelivered")
    store.append(rows.filter("false"), "empty")
    index.catch_up(store, rows_per_bucket=7)
    index.catch_up(store)

    assert initial_files < set(index.read().inputFiles()) and index.n_loads() == 4
    queries = [
        (n, minute_to_seconds(2 * n), minute_to_seconds(2 * n), None) for n in (4, 7)
    ]
    for query in queries:
        actual_df = search.search_index(
            index, frame([query], schemas.RANGE_QUERY_SCHEMA), scheme
        )
        assert actual_df.collect() == [(query[0], query[0], 1)]


def test_store_deletes_propagate_to_index(rows, store, index):
    store.append(rows, "all")
    index.catch_up(store)
    store.replace(store.read().filter("record_id < 3"))
    index.catch_up(store)
    assert read_indexed_ids(index) == {0, 1, 2}


def test_index_distinguishes_stores_with_same_load_ids(
    spark, rows, store, index, tmp_path
):
    other_store = ParquetStore(spark, tmp_path / "other")
    for first_id, target_store in ((0, store), (10, other_store)):
        for n in range(2):
            target_store.append(
                rows.filter(f"record_id = {first_id + n}"), f"night-{n}"
            )
            index.catch_up(target_store)
            assert read_indexed_ids(index) == set(range(first_id, first_id + n + 1))


def test_index_with_unknown_source_is_rebuilt(rows, store, index):
    index.rebuild(rows)
    store.append(rows.filter("record_id = 5"), "one")
    index.catch_up(store)
    assert read_indexed_ids(index) == {5}
