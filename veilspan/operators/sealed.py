"""The sealed layout: a hardened alternative to the five-column store.

* ``ap_enc`` holds the access point, and ``stay_enc`` the device with its exact times. Both use
  AES-GCM with fresh nonces and are bound to their column and record id, so equal plaintexts give
  different ciphertexts, and a value that was altered or moved fails to decrypt.
* ``mac_tag`` and ``ap_tag`` are keyed hashes that allow equality search and counting.
* ``tokens`` are keyed hashes of node numbers, sorted and without depths. They need no map file.
* ``day_tag`` is a keyed hash of the session's start day, or one shared tag for the few sessions
  that last beyond the next day. It is the partition column, so searches prune other days' files.
"""

import hmac
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from veilspan.domain import MINUTES_PER_DAY, TimeDomain
from veilspan.functions.cipher import (
    gcm_decrypt,
    gcm_decrypt_bytes,
    gcm_encrypt,
    hmac_hex,
)
from veilspan.functions.stays import pack_stay, unpack_stay
from veilspan.functions.times import to_minute_offset
from veilspan.keys import SealKeys
from veilspan.operators import store_side
from veilspan.operators.frames import (
    aggregate,
    estimate_partition_count,
    with_columns,
    with_columns_evaluated_once,
)
from veilspan.operators.minutes import expand_tokens_to_minutes
from veilspan.operators.presence import DeviceQuestions, presence_answers
from veilspan.operators.questions import select_in_domain_queries, build_search_tokens
from veilspan.operators.sessions import with_minutes
from veilspan.operators.skew import Lookup
from veilspan.operators.time_index import Indexer
from veilspan.operators.token_map import TokenMap
from veilspan.sources import scratch
from veilspan.sources.reports import ReportTables

_DAY_TAG_BYTES = 7
_FIRST_DAY = f"first_minute div {MINUTES_PER_DAY}"
_LAST_DAY = f"last_minute div {MINUTES_PER_DAY}"
_STAY = pack_stay("mac_address", "start_s", "end_s")
_DEVICE, _START, _END = unpack_stay("stay")
_SESSION = (
    f"{_DEVICE} AS mac_address",
    "access_point",
    f"{_START} AS start_s",
    f"{_END} AS end_s",
)


def equality_tag_sql(column: str, keys: SealKeys) -> str:
    """Return SQL for a plaintext column's equality tag. Tags are domain-separated by column name."""
    prefixed = f"concat('{column}:', {column})"
    return f"unhex({hmac_hex(prefixed, keys.tags)})"


def _day_tag(day: int | None, keys: SealKeys) -> str:
    """Return the SQL literal for a day's tag, or for the long-session tag if ``day`` is None."""
    digest = hmac.digest(keys.tags, f"day:{day}".encode(), "sha256")
    return f"{int.from_bytes(digest[:_DAY_TAG_BYTES])}L"


def _day_tag_sql(day_expr: str, keys: SealKeys, domain: TimeDomain) -> str:
    """Return SQL for the tag of a day in the domain."""
    return f"array({', '.join(_day_tag(day, keys) for day in range(domain.days))})[int({day_expr})]"


def _aad_sql(column: str, record_id: str = "record_id") -> str:
    return f"concat('{column}:', string({record_id}))"


def build_sealed_token_map(
    spark: SparkSession, keys: SealKeys, domain: TimeDomain
) -> TokenMap:
    """Build a sealed store's token map. Each token is hashed once, however many sessions use it."""
    return TokenMap.keyed(spark, keys.tokens, domain, binary=True)


def build_sealed_indexer(
    spark: SparkSession, keys: SealKeys, domain: TimeDomain
) -> Indexer:
    """Build the indexer that generates a sealed store's token arrays."""
    return Indexer.of_tokens(build_sealed_token_map(spark, keys, domain))


def partition_for_sealing(
    sessions: DataFrame, keys: SealKeys, domain: TimeDomain
) -> DataFrame:
    """Range-partition the session columns to be sealed, so that a task can sort each partition.

    A partition holds whole days of some access points, so its file has few distinct tags however
    large the site is. Partitions follow tag order, which leaks no names or dates to the store.
    """
    if (n_partitions := estimate_partition_count(sessions)) == 1:
        return sessions
    packed = sessions.selectExpr("record_id", "access_point", f"{_STAY} AS stay")
    day_tag = _day_tag_sql(
        f"{to_minute_offset(_START, domain)} div {MINUTES_PER_DAY}", keys, domain
    )
    partition_exprs = map(
        F.expr, (day_tag, equality_tag_sql("access_point", keys), "record_id", "stay")
    )
    partitioned = packed.repartitionByRange(n_partitions, *partition_exprs)
    return with_minutes(partitioned.selectExpr("record_id", *_SESSION), domain)


def seal(sessions: DataFrame, keys: SealKeys, indexer: Indexer) -> DataFrame:
    """Encrypt and index each session as one sealed row, without a shuffle."""
    day_tag = _day_tag_sql(_FIRST_DAY, keys, indexer.cuts.domain)
    is_long = f"{_LAST_DAY} > {_FIRST_DAY} + 1"
    sealed = indexer.with_labels(sessions).selectExpr(
        "record_id",
        f"IF({is_long}, {_day_tag(None, keys)}, {day_tag}) AS day_tag",
        f"{equality_tag_sql('mac_address', keys)} AS mac_tag",
        f"{equality_tag_sql('access_point', keys)} AS ap_tag",
        "sort_array(labels) AS tokens",
        f"{gcm_encrypt('access_point', keys.values, _aad_sql('ap_enc'))} AS ap_enc",
        f"{gcm_encrypt(_STAY, keys.values, _aad_sql('stay_enc'))} AS stay_enc",
    )
    return sealed.sortWithinPartitions("day_tag", "ap_tag", "mac_tag")


def unseal(sealed: DataFrame, keys: SealKeys) -> DataFrame:
    """Add decrypted ``mac_address, access_point, start_s, end_s``; tampered values become null."""
    decrypted = with_columns_evaluated_once(
        sealed,
        access_point=gcm_decrypt("ap_enc", keys.values, _aad_sql("ap_enc")),
        stay=gcm_decrypt_bytes("stay_enc", keys.values, _aad_sql("stay_enc")),
    )
    return decrypted.selectExpr(*sealed.columns, *_SESSION)


def filter_by_day_tags(
    sealed: DataFrame, ranges: DataFrame, keys: SealKeys
) -> DataFrame:
    """Keep the day partitions that may overlap a range. The domain bounds the number of tags."""
    days = ranges.selectExpr(
        f"explode(sequence({_FIRST_DAY} - 1, {_LAST_DAY})) AS day"
    ).distinct()
    return sealed.filter(
        _has_day_tag_sql([None, *(row.day for row in days.collect())], keys)
    )


def _has_day_tag_sql(days: Iterable[int | None], keys: SealKeys) -> str:
    """Return a SQL predicate that matches rows tagged with any of ``days``."""
    tags = sorted(_day_tag(day, keys) for day in days)
    return f"day_tag IN ({', '.join(tags)})" if tags else "false"


def _days_after(cutoff_minute: int, domain: TimeDomain) -> range:
    return range(max(cutoff_minute // MINUTES_PER_DAY + 1, 0), domain.days)


def unexpired_day_tags(
    keys: SealKeys, domain: TimeDomain, cutoff_minute: int
) -> set[int]:
    """Return the day tags of the partitions that ``drop_expired`` retains in full."""
    days = _days_after(cutoff_minute, domain)
    return {int(_day_tag(day, keys).removesuffix("L")) for day in days}


def drop_expired(
    sealed: DataFrame, keys: SealKeys, domain: TimeDomain, cutoff_minute: int
) -> DataFrame:
    """Drop rows that end before ``cutoff_minute``, without decrypting anything.

    Day tags decide most rows: older partitions are pruned, and later ones are kept without
    exploding their tokens. Tokens decide for the cutoff day, the day before, and long sessions;
    among those, rows with no recognized token are kept.
    """
    cutoff_day = cutoff_minute // MINUTES_PER_DAY
    is_expired_day = _has_day_tag_sql(range(min(cutoff_day - 1, domain.days)), keys)
    is_unexpired_day = _has_day_tag_sql(_days_after(cutoff_minute, domain), keys)
    candidates = sealed.filter(
        f"day_tag IS NULL OR NOT ({is_expired_day} OR {is_unexpired_day})"
    ).selectExpr("*", "unhex(sha2(to_json(tokens), 256)) AS list_digest")
    recent_expr = f"last_minute >= {cutoff_minute} AS recent"
    token_recency = build_sealed_token_map(sealed.sparkSession, keys, domain).lookup(
        "token", recent_expr
    )
    matched_tokens = token_recency.join(
        candidates.selectExpr("list_digest", "explode(tokens) AS token"), ["token"]
    )
    token_lists = aggregate(matched_tokens, ["list_digest"], recent="any(recent)")
    expired = Lookup.save(token_lists.filter("NOT recent").drop("recent"))
    retained = expired.join(candidates, ["list_digest"], "anti").drop("list_digest")
    return sealed.filter(is_unexpired_day).unionByName(retained)


def count_people(
    sealed: DataFrame,
    queries: DataFrame,
    keys: SealKeys,
    domain: TimeDomain,
    reports: ReportTables | None = None,
) -> DataFrame:
    """Count distinct devices and record ids per query and access point, using only tags and tokens.

    One stored name is decrypted per access point in the result. If it is corrupted, the other rows
    with that tag are tried, and those that fail are reported as ``damaged_names``.
    """
    tagged_queries = select_in_domain_queries(queries, domain).selectExpr(
        "query_id",
        "first_minute",
        "last_minute",
        f"{equality_tag_sql('access_point', keys)} AS asked_tag",
    )
    tokens = build_search_tokens(
        tagged_queries, build_sealed_token_map(sealed.sparkSession, keys, domain)
    )
    candidates = filter_by_day_tags(sealed, tagged_queries, keys)
    counts = aggregate(
        store_side.match_sealed(candidates, tokens),
        ["query_id", "ap_tag"],
        people="count(DISTINCT mac_tag)",
        n_sessions="count(DISTINCT record_id)",
    )
    counts = scratch.save(counts)
    names = _decrypt_access_point_names(
        sealed, candidates, Lookup.measure(counts.select("ap_tag")), keys, reports
    )
    named_counts = names.join(counts, ["ap_tag"], "left")
    return named_counts.select("query_id", "access_point", "people", "n_sessions")


def _decrypt_access_point_names(
    sealed: DataFrame,
    candidates: DataFrame,
    tags: Lookup,
    keys: SealKeys,
    reports: ReportTables | None,
) -> Lookup:
    """Return the ``access_point`` for each ``ap_tag`` that has at least one intact row."""

    def decrypt_and_verify(df: DataFrame) -> DataFrame:
        df = with_columns_evaluated_once(
            df.select("ap_tag", "record_id", "ap_enc"),
            access_point=gcm_decrypt("ap_enc", keys.values, _aad_sql("ap_enc")),
        )
        return with_columns(
            df, intact=f"{equality_tag_sql('access_point', keys)} <=> ap_tag"
        )

    samples = aggregate(
        candidates, ["ap_tag"], example="min(struct(record_id, ap_enc))"
    )
    decrypted = Lookup.save(
        decrypt_and_verify(
            tags.restrict(samples, "ap_tag").selectExpr("ap_tag", "example.*")
        )
    )
    failed_tags = Lookup.measure(decrypted.table.filter("NOT intact").select("ap_tag"))
    names = decrypted.table.filter("intact")
    if not failed_tags.is_empty:
        fallback_rows = decrypt_and_verify(failed_tags.restrict(sealed, "ap_tag"))
        if reports:
            reports.add(
                "damaged_names",
                fallback_rows.filter("NOT intact").drop("access_point", "intact"),
            )
        names = names.unionByName(fallback_rows.filter("intact"))
    return Lookup(names.select("ap_tag", "access_point").distinct(), decrypted.n_bytes)


def check_presence(
    sealed: DataFrame, queries: DataFrame, keys: SealKeys, domain: TimeDomain
) -> DataFrame:
    """Run the presence check on a sealed store, matching on tags instead of ciphertexts.

    Nothing is decrypted, so the value key is not used.
    """
    ranges = select_in_domain_queries(queries, domain)
    tagged_queries = with_columns(
        ranges,
        c1=equality_tag_sql("mac_address", keys),
        place=f"hex({equality_tag_sql('access_point', keys)})",
    )
    device_queries = DeviceQuestions.file(tagged_queries, domain)
    candidates = filter_by_day_tags(sealed, ranges, keys)
    tagged_rows = candidates.selectExpr(
        "mac_tag AS c1", "hex(ap_tag) AS c2", "record_id", "tokens"
    )
    tokens = store_side.filter_by_devices(
        tagged_rows, device_queries.devices
    ).selectExpr("c1", "c2", "record_id AS member", "explode(tokens) AS token")
    minutes = expand_tokens_to_minutes(
        tokens, build_sealed_token_map(sealed.sparkSession, keys, domain)
    )
    return presence_answers(queries, device_queries, minutes)
