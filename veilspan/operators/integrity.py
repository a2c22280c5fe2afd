"""Store integrity checks for corrupt rows, missing records and conflicting record ids."""

from pyspark.sql import DataFrame

from veilspan.domain import TimeDomain
from veilspan.functions.masks import bit_runs
from veilspan.functions.rules import first_violated_rule
from veilspan.functions.token_lists import split_entries, format_entry, pack
from veilspan.operators.encryption import (
    EncryptionScheme,
    decrypt_sessions,
    encrypt_fields,
)
from veilspan.operators.frames import aggregate, with_columns_evaluated_once
from veilspan.operators.numbering import add_row_numbers
from veilspan.operators.sessions import STAY_COLUMNS
from veilspan.operators.skew import KeySkew, Lookup
from veilspan.operators.store_side import aggregate_token_entries
from veilspan.operators.token_map import TokenMap
from veilspan.sources.schemas import STORE_SCHEMA

# Each bitmask holds 2**5 record ids.
_ID_BLOCK_BITS = 5

# Folds over a row's nodes in time order to count distinct minutes, in total and within the stay.
_INDEXED_MINUTES = """
    aggregate(
        sort_array(nodes),
        named_struct('next', 0L, 'total', 0L, 'inside', 0L),
        (so_far, node) -> named_struct(
            'next', greatest(so_far.next, node.hi + 1),
            'total', so_far.total + greatest(0, node.hi + 1 - greatest(node.lo, so_far.next)),
            'inside', so_far.inside + greatest(
                0, least(node.hi, last_minute) + 1 - greatest(node.lo, so_far.next, first_minute))))
"""


def find_corrupt_rows(store_df: DataFrame, scheme: EncryptionScheme) -> DataFrame:
    """Return rows that fail to decrypt or whose index does not match their encrypted stay.

    Each row has a ``finding``, the ``n_missing`` and ``n_extra`` minute counts for its index, and
    the ``rebuilt`` token list. A list that equals the rebuilt one needs no further checks, so
    only the few mismatches are unpacked and shuffled.
    """
    sessions_df = decrypt_sessions(store_df, scheme.key, scheme.domain)
    intervals_df = sessions_df.selectExpr(
        *STORE_SCHEMA, "readable", "first_minute", "last_minute"
    )
    matches_rebuilt = f"rebuilt = {pack(split_entries('c3'))} AND NOT contains(concat(';', rebuilt), ';,')"
    compared_df = with_columns_evaluated_once(
        scheme.indexer.with_token_list(intervals_df, "rebuilt"),
        sound=f"readable AND {matches_rebuilt}",
    )
    nodes_df = aggregate_token_entries(
        compared_df.filter("sound IS NOT TRUE").drop("sound"),
        scheme.token_map.lookup(
            "token", "struct(first_minute AS lo, last_minute AS hi) AS node"
        ),
        nodes="collect_list(node)",
    )
    coverage_df = with_columns_evaluated_once(
        nodes_df, indexed=_INDEXED_MINUTES
    ).selectExpr(
        "*",
        "IF(readable, last_minute - first_minute + 1 - indexed.inside, NULL) AS n_missing",
        "IF(readable, indexed.total - indexed.inside, NULL) AS n_extra",
    )
    finding_expr = first_violated_rule(
        {
            "unreadable": "NOT readable",
            "no_index": "indexed.total = 0",
            "wrong_minutes": "n_missing + n_extra > 0",
        }
    )
    findings_df = coverage_df.selectExpr(
        *STORE_SCHEMA, f"{finding_expr} AS finding", "n_missing", "n_extra", "rebuilt"
    )
    return findings_df.filter("finding IS NOT NULL")


def apply_repairs(store_df: DataFrame, findings: Lookup) -> DataFrame:
    """Apply the rebuilt token lists from ``findings`` and flag updated rows as ``repaired``."""
    join_keys = ["record_id", "c1", "c2", "old_list", "c4"]
    old_list_expr = "coalesce(c3, '') AS old_list"
    repairable_df = findings.table.filter("finding != 'unreadable'").selectExpr(
        "*", old_list_expr
    )
    repair_lookup = Lookup(
        repairable_df.selectExpr(*join_keys, "rebuilt").distinct(), findings.n_bytes
    )
    return repair_lookup.join(
        store_df.selectExpr("*", old_list_expr), join_keys, "left"
    ).selectExpr(
        "record_id",
        "c1",
        "c2",
        "coalesce(rebuilt, c3) AS c3",
        "c4",
        "rebuilt IS NOT NULL AS repaired",
    )


def relabel_tokens(
    store_df: DataFrame, old_map: TokenMap, new_map: TokenMap
) -> DataFrame:
    """Remap stored tokens to ``new_map``, dropping unknown ones and counting them in ``n_dropped``."""
    old_lookup = old_map.lookup("node_no", "token")
    new_lookup = new_map.lookup(
        "node_no", f"{format_entry('token', 'depth')} AS new_entry"
    )
    remap_lookup = Lookup.save(
        old_lookup.join(new_lookup.table, ["node_no"]).drop("node_no")
    )
    remapped_df = aggregate_token_entries(
        store_df, remap_lookup, entries="collect_list(new_entry)"
    )
    return remapped_df.selectExpr(
        "record_id",
        "c1",
        "c2",
        f"{pack('entries')} AS c3",
        "c4",
        f"bigint(coalesce(array_size({split_entries('c3')}), 0) - size(entries)) AS n_dropped",
    )


def find_id_gaps(store_df: DataFrame) -> DataFrame:
    """Return the ranges of missing record ids between the minimum and maximum id.

    Ids are packed into bitmasks before the shuffle, and only runs of consecutive ids are sorted.
    """
    blocks_df = aggregate(
        store_df,
        [f"shiftright(record_id, {_ID_BLOCK_BITS}) AS block"],
        mask=f"bit_or(shiftleft(1L, int(record_id & {2**_ID_BLOCK_BITS - 1})))",
    )
    runs_df = blocks_df.selectExpr(
        f"shiftleft(block, {_ID_BLOCK_BITS}) AS base", f"inline({bit_runs('mask')})"
    ).selectExpr("base + low AS first_id", "base + high AS last_id")
    numbered_df, _ = add_row_numbers(runs_df, ["first_id"], "run_no")
    bounds_df = numbered_df.selectExpr(
        "stack(2, run_no, last_id, NULL, run_no - 1, NULL, first_id) AS (gap_no, below, above)"
    )
    gaps_df = aggregate(bounds_df, ["gap_no"], below="max(below)", above="max(above)")
    return gaps_df.filter("try_add(below, 1) < above").selectExpr(
        "below + 1 AS first_missing",
        "above - 1 AS last_missing",
        "try_subtract(above - 1, below) AS n_missing",
    )


def reconcile(
    messages_df: DataFrame, store_df: DataFrame, key: bytes, domain: TimeDomain
) -> DataFrame:
    """Report whether each valid message's session is ``stored`` and, if not, why.

    Its id may be ``missing``, used only by ``unreadable`` rows, or ``id_taken`` by another session.
    Messages are encrypted before the join, so no decrypted value is persisted or shuffled.
    """
    join_keys = ["record_id", "c1", "c2", "c4"]
    store_lookup = Lookup.save(
        decrypt_sessions(store_df, key, domain)
        .selectExpr(*join_keys, "readable")
        .distinct()
    )
    ids_df = aggregate(
        store_lookup.table, ["record_id"], any_readable="bool_or(readable)"
    )
    encrypted_df = encrypt_fields(messages_df, key).selectExpr("message_id", *join_keys)
    skew = KeySkew(messages_df, ["record_id"])
    joined_df = store_lookup.join(encrypted_df, join_keys, "left", skew)
    joined_df = Lookup(ids_df, store_lookup.n_bytes).join(
        joined_df, ["record_id"], "left", skew
    )
    status_expr = """
        CASE WHEN readable THEN 'stored' WHEN any_readable THEN 'id_taken'
             WHEN NOT any_readable THEN 'unreadable' ELSE 'missing' END"""
    return joined_df.selectExpr("message_id", "record_id", f"{status_expr} AS status")


def find_id_conflicts(
    messages_df: DataFrame, store_df: DataFrame, key: bytes, domain: TimeDomain
) -> DataFrame:
    """Return record ids shared by different sessions across valid messages and readable rows."""
    record_columns = ["record_id", *STAY_COLUMNS]
    readable_df = decrypt_sessions(store_df, key, domain).filter("readable")
    combined_df = messages_df.selectExpr(*record_columns, "true AS sent").unionByName(
        readable_df.selectExpr(*record_columns, "false AS sent")
    )
    sessions_df = aggregate(
        combined_df,
        record_columns,
        in_topic="bool_or(sent)",
        in_store="bool_or(NOT sent)",
    )
    id_counts_df = aggregate(
        sessions_df,
        ["record_id"],
        n_sessions="count(*)",
        n_in_topic="count_if(in_topic)",
        n_in_store="count_if(in_store)",
    )
    return id_counts_df.filter("n_sessions > 1")
