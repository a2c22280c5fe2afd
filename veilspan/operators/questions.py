"""The trusted side of a search: validating and encrypting plaintext queries.

A query has a ``query_id``, a closed range from ``range_start`` to ``range_end``, and an
``access_point``, where null matches any. A query for a single device also has ``mac_address``.
"""

from pyspark.sql import DataFrame

from veilspan.domain import TimeDomain
from veilspan.functions.rules import first_violated_rule, all_rules_pass
from veilspan.functions.times import to_minute_offset
from veilspan.operators.encryption import EncryptionScheme, encrypt_columns
from veilspan.operators.skew import Lookup, total_bytes_sql
from veilspan.operators.token_map import TokenMap

_TOKEN_BYTES_PER_TASK = 64 * 2**20


def _rules(queries: DataFrame) -> dict[str, str]:
    has_device_column = "mac_address" in queries.columns
    return {
        **({"missing_device": "mac_address IS NULL"} if has_device_column else {}),
        "missing_bound": "range_start IS NULL OR range_end IS NULL",
        "inverted_range": "unix_seconds(range_start) > unix_seconds(range_end)",
    }


def validate_queries(queries: DataFrame) -> DataFrame:
    """Add ``reason``, the first validation rule that a query violates, or null if it is valid."""
    return queries.selectExpr("*", f"{first_violated_rule(_rules(queries))} AS reason")


def unusable_questions(queries: DataFrame) -> DataFrame:
    """Return the queries that fail validation, each with its ``reason``."""
    return validate_queries(queries).filter("reason IS NOT NULL")


def select_in_domain_queries(queries: DataFrame, domain: TimeDomain) -> DataFrame:
    """Return valid queries that overlap the domain, with ``first_minute`` and ``last_minute``."""
    start_offset = to_minute_offset("unix_seconds(range_start)", domain)
    end_offset = to_minute_offset("unix_seconds(range_end)", domain)
    clipped = queries.filter(all_rules_pass(_rules(queries))).selectExpr(
        "*",
        f"greatest({start_offset}, 0) AS first_minute",
        f"least({end_offset}, {domain.minutes - 1}) AS last_minute",
    )
    return clipped.filter("first_minute <= last_minute")


def build_search_tokens(queries: DataFrame, token_map: TokenMap) -> Lookup:
    """Replace each minute range with the ``token`` of every node that overlaps it.

    The range's own cover is not enough: two intervals can overlap without sharing a cover node.
    With all overlapping nodes, a row overlaps the range if and only if it has one of the tokens.
    """
    domain = token_map.domain
    chunk_minutes = domain.chunk_minutes
    passthrough_columns = [
        name for name in queries.columns if name not in ("first_minute", "last_minute")
    ]
    query_chunks = queries.selectExpr(
        *passthrough_columns,
        "first_minute AS asked_from",
        "last_minute AS asked_until",
        f"explode(sequence(first_minute div {chunk_minutes}, last_minute div {chunk_minutes})) AS chunk",
    )
    n_chunks, chunk_bytes = query_chunks.selectExpr(
        "count(*)", total_bytes_sql(query_chunks)
    ).first()
    # A chunk has fewer than two nodes per minute.
    n_bytes = 2 * chunk_minutes * (chunk_bytes + n_chunks * token_map.token_bytes)

    nodes = token_map.nodes.selectExpr(
        "*", f"first_minute div {chunk_minutes} AS chunk"
    )
    if (n_partitions := min(n_bytes // _TOKEN_BYTES_PER_TASK, domain.n_nodes)) > 1:
        nodes = nodes.repartition(n_partitions, "node_no")
    candidates = Lookup(query_chunks, chunk_bytes).join(nodes, ["chunk"])
    overlapping = candidates.filter(
        "first_minute <= asked_until AND last_minute >= asked_from"
    )
    return Lookup(overlapping.selectExpr(*passthrough_columns, "token"), n_bytes)


def encrypt_range_queries(queries: DataFrame, scheme: EncryptionScheme) -> Lookup:
    """Encrypt queries into rows of ``query_id, ap_enc, token``, which is all the store sees."""
    valid_queries = select_in_domain_queries(queries, scheme.domain)
    encrypted = encrypt_columns(valid_queries, scheme.key, ap_enc="access_point")
    ranges = encrypted.selectExpr("query_id", "ap_enc", "first_minute", "last_minute")
    return build_search_tokens(ranges, scheme.token_map)
