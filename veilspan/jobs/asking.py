"""Trusted-side query preparation: encrypts queries for store-side execution."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame

from veilspan.domain import MINUTES_PER_DAY
from veilspan.functions.cipher import hmac_hex
from veilspan.functions.literals import literal
from veilspan.jobs.answering import EncryptedQueries
from veilspan.operators.encryption import EncryptionScheme, encrypt_columns
from veilspan.operators.frames import with_columns
from veilspan.operators.questions import (
    select_in_domain_queries,
    build_search_tokens,
    unusable_questions,
)
from veilspan.sources import scratch
from veilspan.sources.reports import ReportTables

_QUERY_COLUMNS = ("source", "query_id", "c1", "ap_enc")
_RANGE_LENGTH_SQL = "last_minute - first_minute + 1"
_MINUTES_PER_HOUR = 60
_LABEL_DIGITS = 24


@scratch.scope()
def send_questions(
    sources: Mapping[str, DataFrame],
    scheme: EncryptionScheme,
    target: EncryptedQueries,
    reports: ReportTables,
) -> None:
    """Encrypt the valid queries in ``sources``, keyed by source name, and write them to ``target``.

    Two tokens per minute per query would exceed the size of the store, so the full days and hours
    of a range are replaced by opaque labels, whose tokens are listed once for all queries.
    This leaks to the store which tokens share an hour or a day, but not which hour or day it is.
    """
    invalid_dfs = (
        unusable_questions(df).selectExpr(
            f"{literal(source)} AS source", "query_id", "reason"
        )
        for source, df in sources.items()
    )
    reports.add("unusable_questions", reduce(DataFrame.union, invalid_dfs))
    ranges_df = reduce(
        DataFrame.union,
        (_encrypt_query_filters(*source, scheme) for source in sources.items()),
    )
    segments_df = scratch.save(
        _split_ranges(_split_ranges(ranges_df, MINUTES_PER_DAY), _MINUTES_PER_HOUR)
    )
    is_full_span = f"{_RANGE_LENGTH_SQL} >= {_MINUTES_PER_HOUR}"
    # Tokens never contain a comma, so the comma prefix keeps labels from colliding with them.
    digest = hmac_hex("concat_ws(':', 'span', first_minute, last_minute)", scheme.key)
    labeled_df = with_columns(
        segments_df.filter(is_full_span),
        label=f"',' || left({digest}, {_LABEL_DIGITS})",
    )

    boundary_terms_df = build_search_tokens(
        segments_df.filter(f"NOT {is_full_span}"), scheme.token_map
    ).table
    terms_df = boundary_terms_df.unionByName(
        labeled_df.selectExpr(*_QUERY_COLUMNS, "label AS token")
    )
    spans_df = labeled_df.select("label", "first_minute", "last_minute").distinct()
    label_tokens_df = build_search_tokens(spans_df, scheme.token_map).table
    # Repartition and sort by token to hide the chronological order in which rows were generated.
    output_df = terms_df.unionByName(label_tokens_df, allowMissingColumns=True).hint(
        "rebalance", "token"
    )
    target.replace(output_df.sortWithinPartitions("token", "label", *_QUERY_COLUMNS))


def _encrypt_query_filters(
    source: str, queries_df: DataFrame, scheme: EncryptionScheme
) -> DataFrame:
    device_expr = (
        "mac_address" if "mac_address" in queries_df.columns else "string(NULL)"
    )
    in_domain_df = select_in_domain_queries(queries_df, scheme.domain)
    encrypted_df = encrypt_columns(
        in_domain_df, scheme.key, c1=device_expr, ap_enc="access_point"
    )
    with_source_df = encrypted_df.selectExpr("*", f"{literal(source)} AS source")
    return with_source_df.select(*_QUERY_COLUMNS, "first_minute", "last_minute")


def _split_ranges(ranges_df: DataFrame, step_minutes: int) -> DataFrame:
    """Split ranges at multiples of ``step_minutes``, leaving ranges of one full day intact."""
    is_full_day = f"first_minute % {MINUTES_PER_DAY} = 0 AND {_RANGE_LENGTH_SQL} = {MINUTES_PER_DAY}"
    step = f"IF({is_full_day}, {MINUTES_PER_DAY}, {step_minutes})"
    starts = f"explode(sequence(first_minute div {step} * {step}, last_minute, bigint({step})))"
    return ranges_df.selectExpr(
        "*", f"{step} AS step", f"{starts} AS start"
    ).selectExpr(
        *_QUERY_COLUMNS,
        "greatest(first_minute, start) AS first_minute",
        "least(last_minute, start + step - 1) AS last_minute",
    )
