"""Leakage analysis: what the untrusted store could learn without a key.

Functions that take a key use it only to evaluate inferences made without it.
"""

from pyspark.sql import DataFrame

from veilspan.domain import TimeDomain
from veilspan.functions.token_lists import split_entries, extract_token
from veilspan.operators.components import connected_components
from veilspan.operators.encryption import (
    EncryptionScheme,
    decrypt_columns,
    decrypt_sessions,
)
from veilspan.operators.frames import (
    aggregate,
    repartition_if_large,
    with_columns_evaluated_once,
    with_scan_id,
)
from veilspan.operators.numbering import add_row_numbers
from veilspan.operators.questions import encrypt_range_queries
from veilspan.operators.store_side import join_queries, explode_tokens

# Length of the base64 prefix of an encrypted stay that depends only on its first block (start minute).
_FIRST_BLOCK_CHARACTERS = 21

_BUCKETS_PER_HEAVY_HITTER = 16


def measure_frequency_leakage(store_df: DataFrame) -> DataFrame:
    """Compute value frequency statistics and entropy for each deterministic field."""
    field_exprs = {
        "c1": "c1",
        "c2": "c2",
        "c4": "c4",
        "c4_start": f"left(c4, {_FIRST_BLOCK_CHARACTERS})",
    }
    stack_args = ", ".join(f"'{field}', {sql}" for field, sql in field_exprs.items())
    values_df = store_df.selectExpr(
        f"stack({len(field_exprs)}, {stack_args}) AS (field, value)"
    )
    tokens_df = (
        explode_tokens(store_df)
        .filter("token != ''")
        .selectExpr("'token' AS field", "token")
    )
    counts_df = aggregate(
        values_df.filter("value IS NOT NULL").union(tokens_df),
        ["field", "value"],
        n="count(*)",
    )
    field_literals = ", ".join(f"'{field}'" for field in (*field_exprs, "token"))
    all_fields_df = store_df.sparkSession.sql(
        f"SELECT explode(array({field_literals})) AS field"
    )
    return aggregate(
        counts_df.unionByName(all_fields_df, allowMissingColumns=True),
        ["field"],
        n_values="coalesce(sum(n), 0)",
        n_distinct="count(n)",
        n_once="count_if(n = 1)",
        top_count="coalesce(max(n), 0)",
        entropy_bits="IF(count(n) > 1, log2(sum(n)) - sum(n * log2(n)) / sum(n), 0D)",
    )


def find_frequent_ciphertexts(store_df: DataFrame, one_in: int = 200) -> DataFrame:
    """Return ``c1`` and ``c2`` values with a frequency of at least ``1 / one_in``, with counts.

    The first pass counts values into a fixed number of hash buckets. A heavy hitter's bucket must
    also reach the threshold, and few can, so the second pass counts only values in those buckets.
    """
    if not 1 <= one_in <= 10_000:
        raise ValueError("one_in must lie between 1 and 10,000")
    bucket_expr = f"pmod(xxhash64(ciphertext), {_BUCKETS_PER_HEAVY_HITTER * one_in})"
    values_df = store_df.selectExpr(
        "stack(2, 'c1', c1, 'c2', c2) AS (field, ciphertext)"
    ).filter("ciphertext IS NOT NULL")
    bucket_counts = aggregate(
        values_df, ["field", f"{bucket_expr} AS slot"], n="count(*)"
    ).collect()
    candidate_filters = ["false"]
    threshold_filters = ["false"]
    for field in ("c1", "c2"):
        counts = {row.slot: row.n for row in bucket_counts if row.field == field}
        total = sum(counts.values())
        if heavy_buckets := ", ".join(
            str(bucket) for bucket, n in counts.items() if n * one_in >= total
        ):
            candidate_filters.append(
                f"field = '{field}' AND {bucket_expr} IN ({heavy_buckets})"
            )
            threshold_filters.append(
                f"field = '{field}' AND n_rows * {one_in} >= {total}"
            )
    candidate_counts_df = aggregate(
        values_df.filter(" OR ".join(candidate_filters)),
        ["field", "ciphertext"],
        n_rows="count(*)",
    )
    return candidate_counts_df.filter(" OR ".join(threshold_filters))


def frequency_attack(
    store_df: DataFrame, known_sessions_df: DataFrame, key: bytes
) -> DataFrame:
    """Guess each ``c2`` as the access point with the same frequency rank in a plaintext log."""

    def rank_by_frequency(df: DataFrame, column: str) -> DataFrame:
        counts_df = aggregate(
            df.filter(f"{column} IS NOT NULL"), [column], n_rows="count(*)"
        )
        ranked_df, _ = add_row_numbers(
            counts_df, [counts_df["n_rows"].desc(), column], "freq_rank"
        )
        return ranked_df

    known_ranks_df = rank_by_frequency(known_sessions_df, "access_point").selectExpr(
        "freq_rank", "access_point AS guess"
    )
    guesses_df = rank_by_frequency(store_df, "c2").join(
        known_ranks_df, "freq_rank", "left"
    )
    return decrypt_columns(guesses_df, key, truth="c2").selectExpr(
        "c2", "n_rows", "freq_rank", "guess", "(guess = truth) IS TRUE AS correct"
    )


def lengths_by_depth_profile(
    store_df: DataFrame, key: bytes, domain: TimeDomain
) -> DataFrame:
    """Aggregate session lengths by depth profile, the per-depth token counts visible in plaintext."""
    terminated_list = "concat(coalesce(c3, ''), ';')"
    depth_counts = ", ".join(
        f"string((octet_length({terminated_list}) - octet_length(replace({terminated_list}, '{suffix}', '')))"
        f" div {len(suffix)})"
        for suffix in (f",{depth};" for depth in domain.depths)
    )
    sessions_df = decrypt_sessions(store_df, key, domain).filter("readable")
    lengths_df = aggregate(
        sessions_df,
        [
            f"concat_ws('-', {depth_counts}) AS depth_profile",
            "last_minute - first_minute + 1 AS minutes",
        ],
        n="count(*)",
    )
    return aggregate(
        lengths_df,
        ["depth_profile"],
        n_rows="sum(n)",
        min_minutes="min(minutes)",
        max_minutes="max(minutes)",
        n_lengths="count(*)",
    )


def find_linkable_tokens(store_df: DataFrame) -> DataFrame:
    """Return the connected components of tokens that co-occur in stored rows.

    Linking each token to its row's minimum token gives the same components as linking every pair.
    """
    tokens_expr = f"array_remove(transform({split_entries('c3')}, entry -> {extract_token('entry')}), '')"
    token_lists_df = with_columns_evaluated_once(
        store_df.selectExpr("c3"), tokens=tokens_expr
    )
    min_token_df = with_columns_evaluated_once(token_lists_df, a="array_min(tokens)")
    components_df = connected_components(
        min_token_df.selectExpr("a", "explode(tokens) AS b")
    )
    return components_df.selectExpr(
        "vertex AS token", "component AS group_token", "size AS group_size"
    )


def group_by_access_pattern(
    store_df: DataFrame, queries_df: DataFrame, scheme: EncryptionScheme
) -> DataFrame:
    """Group stored rows by the access ``pattern`` the store observes: the queries they match.

    Each group has its row count, device count and first and last indexed minute, which show how
    far the pattern narrows down a row's time range. Nothing is decrypted.
    """
    rows_df = repartition_if_large(
        with_scan_id(store_df.select("c1", "c2", "c3")), "row_id"
    )
    entries_df = rows_df.selectExpr(
        "row_id", "c1", "c2", f"explode_outer({split_entries('c3')}) AS entry"
    )
    tokens_df = entries_df.selectExpr(
        "* EXCEPT (entry)", f"{extract_token('entry')} AS token"
    )
    node_lookup = scheme.token_map.lookup("token", "first_minute", "last_minute")
    token_ranges_df = node_lookup.join(tokens_df, ["token"], "left")
    matches_df = join_queries(
        token_ranges_df, encrypt_range_queries(queries_df, scheme), ["token"], "left"
    )
    matched_ids_expr = "collect_set(IF(ap_enc IS NULL OR ap_enc = c2, query_id, NULL))"
    pattern_expr = (
        f"array_join(CAST(sort_array({matched_ids_expr}) AS array<string>), ',')"
    )
    range_aggs = {
        "first_minute": "min(first_minute)",
        "last_minute": "max(last_minute)",
    }
    patterns_df = aggregate(
        matches_df, ["row_id", "c1"], pattern=pattern_expr, **range_aggs
    )
    count_aggs = {"n_rows": "count(*)", "n_devices": "count(DISTINCT c1)"}
    return aggregate(patterns_df, ["pattern"], **count_aggs, **range_aggs)
