"""Time-range queries on access points, run against the encrypted store.

Each query runs in three steps: encrypt the query, match tokens in the store, and decrypt only
the results.
"""

from pyspark.sql import DataFrame

from veilspan.functions.cipher import contains_pad_char
from veilspan.operators import store_side
from veilspan.operators.encryption import (
    EncryptionScheme,
    decrypt_columns,
    decrypt_fields,
    decrypt_sessions,
    encrypt_columns,
)
from veilspan.operators.frames import aggregate, with_scan_id
from veilspan.operators.places import place_names
from veilspan.operators.questions import (
    validate_queries,
    encrypt_range_queries,
    select_in_domain_queries,
    build_search_tokens,
)
from veilspan.operators.sessions import STAY_COLUMNS
from veilspan.operators.skew import KeySkew, Lookup
from veilspan.operators.time_index import split_into_periods
from veilspan.sources.stores import PeriodStore, check_domain
from veilspan.sources.token_index import TokenIndex


def search_ranges(
    stored: DataFrame, questions: DataFrame, scheme: EncryptionScheme
) -> DataFrame:
    """Count overlapping rows (``n_rows``) per query and ``record_id``, at minute granularity."""
    rows = with_scan_id(
        filter_by_queried_access_points(
            stored.select("record_id", "c2", "c3"), questions, scheme
        )
    )
    query_tokens = encrypt_range_queries(questions, scheme)
    matches = store_side.match_ranges(rows, query_tokens, "record_id", "row_id")
    return aggregate(
        matches, ["query_id", "record_id"], n_rows="count(DISTINCT row_id)"
    )


def search_index(
    index: TokenIndex, questions: DataFrame, scheme: EncryptionScheme
) -> DataFrame:
    """Find the same pairs as ``search_ranges`` using the index, with the matched ``n_tokens``."""
    matches = store_side.match_tokens(
        *_load_postings_and_tokens(index, questions, scheme)
    )
    return aggregate(
        matches, ["query_id", "record_id"], n_tokens="count(DISTINCT token)"
    )


def search_periods(
    store: PeriodStore, questions: DataFrame, scheme: EncryptionScheme, n_periods: int
) -> DataFrame:
    """Count distinct matching sessions per query and ``record_id``, with first and last period.

    All periods reuse the same tokens, so each query is split at period boundaries and each part
    is matched only against its own period. Other periods are not read.
    """
    check_domain(store, scheme.domain, scheme.key)
    # Stored names never contain the pad character; a name ending in it would collide once encrypted.
    questions = questions.filter(f"{contains_pad_char('access_point')} IS NOT TRUE")
    full_domain = scheme.domain.repeated(n_periods)
    period_queries = split_into_periods(
        select_in_domain_queries(questions, full_domain), scheme.domain
    )
    encrypted = encrypt_columns(period_queries, scheme.key, ap_enc="access_point")
    ranges = encrypted.selectExpr(
        "query_id", "period_no", "ap_enc", "first_minute", "last_minute"
    )
    queried_periods = Lookup.measure(period_queries.select("period_no").distinct())
    stored = filter_by_queried_access_points(
        queried_periods.restrict(store.read(), "period_no"), questions, scheme
    )
    query_tokens = build_search_tokens(ranges, scheme.token_map)
    return aggregate(
        store_side.match_ranges(
            stored, query_tokens, "record_id", "c1", "c4", "period_no"
        ),
        ["query_id", "record_id"],
        n_sessions="count(DISTINCT c1, c2, c4)",
        first_period="min(period_no)",
        last_period="max(period_no)",
    )


def filter_by_queried_access_points(
    stored: DataFrame, questions: DataFrame, scheme: EncryptionScheme
) -> DataFrame:
    """Push down a filter on ``c2`` if all valid queries target a small set of access points."""
    access_points = (
        validate_queries(questions).filter("reason IS NULL").select("access_point")
    )
    if not access_points.filter("access_point IS NULL").isEmpty():
        return stored
    encrypted = encrypt_columns(
        access_points.distinct(), scheme.key, c2="access_point"
    ).select("c2")
    return stored.filter(Lookup.measure(encrypted).as_condition("c2") or "true")


def _hits(
    stored: DataFrame, questions: DataFrame, scheme: EncryptionScheme, *columns: str
) -> DataFrame:
    query_tokens = encrypt_range_queries(questions, scheme)
    return store_side.match_ranges(
        filter_by_queried_access_points(stored, questions, scheme),
        query_tokens,
        *columns,
    )


def _load_postings_and_tokens(
    index: TokenIndex, questions: DataFrame, scheme: EncryptionScheme
) -> tuple[DataFrame, Lookup]:
    query_tokens = encrypt_range_queries(questions, scheme)
    return (
        filter_by_queried_access_points(
            index.read_for(query_tokens), questions, scheme
        ),
        query_tokens,
    )


def search_exactly(
    stored: DataFrame, questions: DataFrame, scheme: EncryptionScheme
) -> DataFrame:
    """Return the distinct decrypted sessions that overlap each range, at second granularity.

    Each record is decrypted once, regardless of how many queries match it.
    """
    matches = _hits(stored, questions, scheme, "record_id", "c1", "c4")
    candidates = aggregate(
        matches, ["record_id", "c1", "c2", "c4"], query_ids="collect_set(query_id)"
    )
    decrypted = decrypt_sessions(candidates, scheme.key, scheme.domain).filter(
        "readable"
    )
    sessions = decrypted.selectExpr(
        "record_id", *STAY_COLUMNS, "explode(query_ids) AS query_id"
    )
    bounds = questions.selectExpr(
        "query_id",
        "unix_seconds(range_start) AS from_s",
        "unix_seconds(range_end) AS until_s",
    )
    with_bounds = Lookup.measure(bounds).join(sessions, ["query_id"])
    return with_bounds.filter("start_s <= until_s AND end_s >= from_s").selectExpr(
        "query_id",
        "record_id",
        "mac_address",
        "access_point",
        "timestamp_seconds(start_s) AS start_time",
        "timestamp_seconds(end_s) AS end_time",
    )


def count_people(
    stored: DataFrame,
    questions: DataFrame,
    scheme: EncryptionScheme,
    with_sessions: bool = False,
) -> DataFrame:
    """Count distinct devices, and optionally distinct record ids, per query and access point."""
    matches = _hits(
        stored.filter("c1 IS NOT NULL"), questions, scheme, "c1", "record_id"
    )
    metrics = {"people": "count(DISTINCT c1)"}
    if with_sessions:
        metrics["n_sessions"] = "count(DISTINCT record_id)"
    counts = aggregate(matches, ["query_id", "c2"], **metrics)
    decrypted = decrypt_columns(counts, scheme.key, access_point="c2")
    return decrypted.filter("access_point IS NOT NULL").selectExpr(
        "query_id", "access_point", *metrics
    )


def count_people_by_level(
    stored: DataFrame,
    questions: DataFrame,
    directory: DataFrame,
    scheme: EncryptionScheme,
) -> DataFrame:
    """Count distinct devices per query at the floor, building and site levels."""
    stored = filter_by_queried_access_points(stored, questions, scheme)
    query_tokens = encrypt_range_queries(questions, scheme)
    matches = store_side.match_ranges(
        stored.filter("c1 IS NOT NULL"), query_tokens, "c1"
    )
    locations = place_names(stored, scheme.key).join(directory, "access_point", "left")
    with_location = Lookup.save(
        locations.selectExpr("c2", "building", "floor_no")
    ).join(matches.distinct(), ["c2"], crowding=KeySkew(stored, ["c2"]))
    levels = with_location.selectExpr(
        "query_id",
        "c1",
        "stack(3, 'site', NULL, NULL, 'building', building, NULL, 'floor', building, floor_no)"
        " AS (level, building, floor_no)",
    ).filter(
        "level = 'site' OR building IS NOT NULL AND (level = 'building' OR floor_no IS NOT NULL)"
    )
    group_keys = ["query_id", "level", "building", "floor_no"]
    return aggregate(levels, group_keys, people="count(DISTINCT c1)")


def summarize_ranges(
    index: TokenIndex, questions: DataFrame, scheme: EncryptionScheme
) -> DataFrame:
    """Return each query's ``status`` and its distinct record, device and access point counts."""
    count_columns = {"n_records": "record_id", "people": "c1", "n_access_points": "c2"}
    counts = store_side.count_matches(
        *_load_postings_and_tokens(index, questions, scheme), **count_columns
    )
    results = validate_queries(questions).join(counts, "query_id", "left")
    return results.selectExpr(
        "query_id",
        "IF(reason IS NULL, 'answered', 'rejected') AS status",
        *(
            f"IF(reason IS NULL, coalesce({name}, 0), NULL) AS {name}"
            for name in count_columns
        ),
    )


def select_by_identifiers(
    stored: DataFrame, devices: DataFrame, access_points: DataFrame, key: bytes
) -> DataFrame:
    """Return the encrypted rows that match a listed ``mac_address`` or ``access_point``."""

    def build_encrypted_lookup(
        identifiers: DataFrame, input_column: str, output_column: str
    ) -> Lookup:
        ciphertexts = encrypt_columns(
            identifiers, key, **{output_column: input_column}
        ).selectExpr(output_column)
        return Lookup.save(ciphertexts.distinct())

    return store_side.match_identifiers(
        stored,
        build_encrypted_lookup(devices, "mac_address", "c1"),
        build_encrypted_lookup(access_points, "access_point", "c2"),
    )


def preview_decrypted(stored: DataFrame, key: bytes, n: int) -> DataFrame:
    """Take the first ``n`` stored rows, deduplicate them by record id and decrypt only those."""
    preview = store_side.first_per_id(store_side.take_first_rows(stored, n))
    return decrypt_fields(preview, key).selectExpr(
        "record_id", "mac_address", "access_point", "c3 AS internal_nodes", "stay"
    )
