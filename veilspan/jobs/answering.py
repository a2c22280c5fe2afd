"""Store-side query execution: takes encrypted queries and returns the matching rows.

This module needs no key or token map, so it can run on the store's own cluster.
"""

from pyspark.sql import DataFrame, SparkSession

from veilspan.operators.frames import aggregate, with_scan_id
from veilspan.operators.skew import Lookup
from veilspan.operators.store_side import match_tokens, explode_tokens
from veilspan.sources.tables import ParquetTable
from veilspan.sources.token_index import TokenIndex

# Beyond a few days' worth of query tokens, a full scan of the store is faster than the index.
MAX_INDEXED_TOKENS = 10_000

_RESULT_COLUMNS = ("record_id", "c1", "c2", "c4")


class EncryptedQueries(ParquetTable):
    """Table of encrypted queries, the only query data shared with the store.

    A row with a ``source`` is a search term: its query matches stored rows that have this ``token``
    and, where set, the same ``c1`` and ``ap_enc``. A row with a ``label`` maps that label to one of
    the tokens it expands to when a query uses it in place of a ``token``.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        string_columns = dict.fromkeys(
            ("source", "c1", "ap_enc", "token", "label"), "string"
        )
        super().__init__(spark, path, {"query_id": "bigint", **string_columns})


def execute_queries(
    stored_df: DataFrame, queries: EncryptedQueries, index: TokenIndex | None = None
) -> DataFrame:
    """Return each query's ``source`` and ``query_id`` with its matching rows, excluding ``c3``.

    If ``index`` is given, selective queries read only the records that contain their tokens.
    """
    queries_df = queries.read()
    terms_df = queries_df.filter("source IS NOT NULL").drop("label")
    label_tokens_df = queries_df.filter("label IS NOT NULL").select("token", "label")
    # The label lists stay small: a token spans one or two hours and days, or a few more if chunks
    # are very long.
    labels_by_token_df = aggregate(
        label_tokens_df, ["token"], labels="collect_list(label)"
    )
    label_lookup = Lookup(labels_by_token_df, Lookup.measure(label_tokens_df).n_bytes)

    def find_matches(records_df: DataFrame, search_terms_df: DataFrame) -> DataFrame:
        exploded_df = explode_tokens(
            with_scan_id(records_df), "row_id", *_RESULT_COLUMNS
        )
        tokens_df = label_lookup.join(exploded_df, ["token"], "left")
        token_or_label = (
            "explode(array_append(coalesce(labels, array()), token)) AS token"
        )
        matches_df = match_tokens(
            tokens_df.selectExpr("row_id", *_RESULT_COLUMNS, token_or_label),
            Lookup.measure(search_terms_df),
        )
        return (
            matches_df.select("source", "query_id", "row_id", *_RESULT_COLUMNS)
            .distinct()
            .drop("row_id")
        )

    candidates_df = (
        _prune_by_index(stored_df, queries_df, index) if index else stored_df
    )
    device_terms_df = terms_df.filter("c1 IS NOT NULL")
    device_lookup = Lookup.save(device_terms_df.select("c1").distinct())
    device_matches_df = find_matches(
        device_lookup.restrict(candidates_df, "c1"), device_terms_df
    )
    time_matches_df = find_matches(
        candidates_df, terms_df.filter("c1 IS NULL").drop("c1")
    )
    return time_matches_df.union(device_matches_df)


def _prune_by_index(
    stored_df: DataFrame, queries_df: DataFrame, index: TokenIndex
) -> DataFrame:
    """Select candidate rows via the index. IDs increase with time, so candidates are clustered."""
    token_lookup = Lookup.save(
        queries_df.filter("NOT contains(token, ',')").select("token").distinct()
    )
    if token_lookup.table.count() > MAX_INDEXED_TOKENS:
        return stored_df
    postings_df = token_lookup.restrict(index.read_for(token_lookup), "token")
    id_lookup = Lookup.save(postings_df.select("record_id").distinct())
    min_id, max_id = id_lookup.table.selectExpr(
        "min(record_id)", "max(record_id)"
    ).first()
    in_range_df = stored_df.filter(stored_df["record_id"].between(min_id, max_id))
    return id_lookup.restrict(in_range_df, "record_id")
