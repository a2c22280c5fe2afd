"""Operations that run on the untrusted store side.

No function here takes an encryption key, a token map or plaintext. Inputs are stored rows and
tables of tokens, tags and ciphertexts, so these functions can run wherever the store is hosted.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from veilspan.functions.token_lists import split_entries, pack, extract_token
from veilspan.operators.frames import (
    aggregate,
    repartition_if_large,
    spread,
    estimate_partition_count,
    with_columns,
    with_columns_evaluated_once,
    with_row_id,
)
from veilspan.operators.skew import KeySkew, Lookup
from veilspan.sources.schemas import STORE_SCHEMA

CONTENT_COLUMNS = ("c1", "c2", "c3", "c4")


def explode_tokens(stored: DataFrame, *columns: str) -> DataFrame:
    """Explode each token list into one row per entry, with ``columns`` and its ``token``."""
    entries = stored.selectExpr(*columns, f"explode({split_entries('c3')}) AS entry")
    return entries.selectExpr("*", f"{extract_token('entry')} AS token").drop("entry")


def match_ranges(stored: DataFrame, questions: Lookup, *columns: str) -> DataFrame:
    """Return ``query_id``, ``c2`` and ``columns`` for rows that match encrypted range queries.

    This is an interval join run as an equi-join on tokens. A row appears once per matching
    token, so callers must count distinct values.
    """
    matches = match_tokens(explode_tokens(stored, "c2", *columns), questions)
    return matches.selectExpr("query_id", "c2", *columns)


def match_tokens(tokens: DataFrame, questions: Lookup) -> DataFrame:
    """Join rows of ``token`` and ``c2`` to their matching queries.

    The access point is part of the join key, so a row is never paired with queries for other
    access points. Any other column present on both sides is also part of the join key.
    """
    keyed_tokens = tokens.selectExpr("*", "explode(array(nullif(c2, ''), '')) AS place")
    keyed_queries = questions.view("* EXCEPT (ap_enc)", "coalesce(ap_enc, '') AS place")
    join_keys = [
        name for name in keyed_queries.table.columns if name in keyed_tokens.columns
    ]
    return join_queries(keyed_tokens, keyed_queries, join_keys).drop("place")


def count_matches(
    tokens: DataFrame, questions: Lookup, **count_columns: str
) -> DataFrame:
    """Count distinct non-null values of each of ``count_columns`` in each query's matches.

    Queries are packed into bitmasks in batches of 64. A task then holds and shuffles each value
    once per batch instead of once per matching query.
    """
    query_ids = questions.table.select("query_id").distinct()
    query_numbers = Lookup.save(
        query_ids.selectExpr("*", "monotonically_increasing_id() AS question_no")
    )
    masks = aggregate(
        query_numbers.join(questions.table, ["query_id"]),
        ["token", "ap_enc", "question_no & -64 AS first_no"],
        askers="bit_or(shiftleft(1L, int(question_no & 63)))",
    )
    columns = list(dict.fromkeys(count_columns.values()))
    matches = match_tokens(tokens, Lookup.save(masks))
    distinct_values = matches.groupingSets(
        [("first_no", name) for name in columns], "first_no", *columns
    ).agg(F.expr("bit_or(askers) AS askers"))
    counts_by_mask = aggregate(
        distinct_values,
        ["first_no", "askers"],
        **{name: f"count({col})" for name, col in count_columns.items()},
    )
    bits = counts_by_mask.selectExpr("*", "explode(sequence(0, 63)) AS bit")
    totals = aggregate(
        bits.filter("getbit(askers, bit) = 1"),
        ["first_no + bit AS question_no"],
        **{name: f"sum({name})" for name in count_columns},
    )
    return query_numbers.join(totals, ["question_no"]).select(
        "query_id", *count_columns
    )


def join_queries(
    tokens: DataFrame, questions: Lookup, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join rows to queries on ``token`` and the rest of ``on``; ``how`` is inner or left.

    A few long ranges can produce too many rows to broadcast, but most of their tokens belong to
    identical sets of queries. Such tokens are grouped into an equivalence class, keyed by a
    128-bit digest of the queries, and the queries are listed once per class. This avoids
    shuffling the exploded store.
    """
    if questions.is_small:
        return questions.join(tokens, on, how)
    query_columns = ", ".join(
        name for name in questions.table.columns if name != "token"
    )
    hash_sums = (
        f"sum(CAST(xxhash64({seed}, to_json(struct({query_columns}))) AS decimal(28)))"
        for seed in (1, 2)
    )
    digest = f"unhex(left(sha2(concat_ws(':', {', '.join(hash_sums)}), 256), 32))"
    token_classes = Lookup.save(
        aggregate(questions.table, ["token"], token_class=digest)
    )
    min_tokens = aggregate(token_classes.table, ["token_class"], token="min(token)")
    representatives = Lookup(min_tokens, token_classes.n_bytes)
    class_queries = Lookup.save(
        representatives.join(questions.table, ["token"]).drop("token")
    )
    join_keys = ["token_class" if name == "token" else name for name in on]
    classified = token_classes.join(tokens, ["token"], how)
    if how == "inner":
        classified = class_queries.sieve(classified, join_keys)
    return class_queries.join(classified, join_keys, how).drop("token_class")


def match_sealed(sealed: DataFrame, questions: Lookup) -> DataFrame:
    """Return the distinct ``query_id, record_id, mac_tag, ap_tag`` matches in a sealed store."""
    record_columns = ("record_id", "mac_tag", "ap_tag")
    tokens = sealed.selectExpr(*record_columns, "explode(tokens) AS token")
    candidates = join_queries(tokens, questions, ["token"])
    matches = candidates.filter("asked_tag IS NULL OR asked_tag = ap_tag")
    return matches.selectExpr("query_id", *record_columns).distinct()


def filter_by_devices(stored: DataFrame, devices: Lookup) -> DataFrame:
    """Return the rows whose ``c1`` is in ``devices``."""
    return devices.restrict(stored, "c1")


def exclude_devices(stored: DataFrame, devices: Lookup) -> DataFrame:
    """Return the rows whose ``c1`` is null or not in ``devices``."""
    return devices.join(stored, ["c1"], "anti").selectExpr(*stored.columns)


def match_identifiers(stored: DataFrame, devices: Lookup, places: Lookup) -> DataFrame:
    """Return rows with ``c1`` in ``devices`` or ``c2`` in ``places``, flagging which matched.

    Neither lookup may contain duplicates.
    """
    device_filter = devices.as_condition("c1")
    access_point_filter = places.as_condition("c2")
    if device_filter and access_point_filter:
        flagged = with_columns(
            stored, by_device=device_filter, by_access_point=access_point_filter
        )
    else:
        flagged = devices.view("c1", "true AS by_device").join(stored, ["c1"], "left")
        flagged = places.view("c2", "true AS by_access_point").join(
            flagged, ["c2"], "left", KeySkew(stored, ["c2"])
        )
    return flagged.filter("by_device OR by_access_point").selectExpr(
        *STORE_SCHEMA,
        "by_device IS TRUE AS by_device",
        "by_access_point IS TRUE AS by_access_point",
    )


def find_new_rows(
    incoming: Lookup, stored: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Anti-join ``incoming``, which must not be empty, against ``stored`` on ``columns``.

    Only stored rows within the incoming record id range are read. Ids increase monotonically, so
    Parquet statistics or the database's index skip most of a large table.
    """
    min_id, max_id = incoming.table.selectExpr(
        "min(record_id)", "max(record_id)"
    ).first()
    candidates = stored.filter(f"record_id BETWEEN {min_id}L AND {max_id}L").select(
        *columns
    )
    existing = incoming.view(*columns).join(candidates, columns, "semi").distinct()
    return Lookup(existing, incoming.n_bytes).join(
        spread(incoming.table), columns, "anti"
    )


def aggregate_token_entries(
    rows: DataFrame, tokens: Lookup, **aggregates: str
) -> DataFrame:
    """Join each row's ``c3`` entries to ``tokens`` and add ``aggregates`` over the result.

    Unknown tokens and rows without entries contribute nulls. Only the first entry carries the
    full row. There is one shuffle, on a unique row id; for large tables it precedes the explode.
    """
    numbered = with_row_id(rows)
    if tokens.is_small:
        numbered = repartition_if_large(numbered, "row_id")
    entries = numbered.selectExpr(
        "row_id",
        f"struct({', '.join(rows.columns)}) AS row",
        f"posexplode_outer({split_entries('c3')}) AS (nth, entry)",
    )
    entry_tokens = entries.selectExpr(
        "row_id", "IF(nth > 0, NULL, row) AS row", f"{extract_token('entry')} AS token"
    )
    joined = tokens.join(entry_tokens, ["token"], "left")
    aggregated = aggregate(joined, ["row_id"], row="any_value(row, true)", **aggregates)
    return aggregated.selectExpr("row.*", *aggregates)


def without_expired(stored: DataFrame, tokens: Lookup) -> DataFrame:
    """Keep rows with a ``recent`` token, plus rows with no known token, flagged ``undated``.

    The first entry is enough to identify most retained rows. Only the rest are exploded and
    shuffled, so a nightly run shuffles little more than the day of data that it drops.
    """
    first_token = extract_token("substring_index(c3, ';', 1)")
    probed = tokens.join(
        stored.selectExpr(*STORE_SCHEMA, f"{first_token} AS token"), ["token"], "left"
    )
    recent = probed.filter("recent IS TRUE").selectExpr(
        *STORE_SCHEMA, "false AS undated"
    )
    expiry_candidates = probed.filter("recent IS NOT TRUE").selectExpr(*STORE_SCHEMA)
    retained = aggregate_token_entries(
        expiry_candidates, tokens, recent="bool_or(recent)"
    ).filter("recent IS NOT FALSE")
    return recent.unionByName(
        retained.selectExpr(*STORE_SCHEMA, "recent IS NULL AS undated")
    )


def with_sorted_lists(stored: DataFrame) -> DataFrame:
    """Sort each row's token list, flagging the rows that changed as ``reordered``."""
    with_sorted = with_columns_evaluated_once(
        stored, in_order=f"coalesce({pack(split_entries('c3'))}, c3)"
    )
    return with_sorted.selectExpr(
        "record_id",
        "c1",
        "c2",
        "in_order AS c3",
        "c4",
        "(in_order != c3) IS TRUE AS reordered",
    )


def build_token_postings(stored: DataFrame, **sort_prefix: str) -> DataFrame:
    """Count entries per non-empty ``token``, ``record_id``, ``c1`` and ``c2``.

    Duplicate entries are rare, so a hash aggregation would hold them all in two hash tables.
    They are counted in a single sort instead: by the ``sort_prefix`` columns, which are derived
    from the token, and then by token.
    """
    keys = ("token", "record_id", "c1", "c2")
    tokens = with_columns(
        explode_tokens(stored, *keys[1:]).filter("token != ''"), **sort_prefix
    )
    window = f"(PARTITION BY {', '.join([*sort_prefix, *keys])} ORDER BY token)"
    with_counts = with_columns(
        tokens, n_entries=f"count(*) OVER {window}", nth=f"row_number() OVER {window}"
    )
    return with_counts.filter("nth = n_entries").select(
        *keys, "n_entries", *sort_prefix
    )


def count_entries_per_record(postings: DataFrame, stored: DataFrame) -> DataFrame:
    """Sum ``n_entries`` per ``token`` and ``record_id`` over the ``postings`` of ``stored``.

    Only an id shared by several rows can have multiple postings for a token. Postings with unique
    ids need no aggregation, so nearly all of them bypass the shuffle.
    """
    keys = ["token", "record_id"]
    possible_duplicates, unique = _find_reused_ids(stored).sift(
        postings.select(*keys, "n_entries"), ["record_id"]
    )
    partitioned = possible_duplicates.repartition(
        estimate_partition_count(possible_duplicates), *keys
    )
    return unique.unionByName(aggregate(partitioned, keys, n_entries="sum(n_entries)"))


def take_first_rows(stored: DataFrame, n: int) -> DataFrame:
    """Return the first ``n`` rows by record id and content. Each task keeps only its top ``n``."""
    return stored.orderBy(
        *(stored[name].asc_nulls_last() for name in STORE_SCHEMA)
    ).limit(n)


def first_per_id(stored: DataFrame, *precedence: str, **aggregates: str) -> DataFrame:
    """Return the first row per record id, ordered by ``precedence``, then content (nulls last)."""
    sort_keys = [*precedence, *(f"{name} IS NULL, {name}" for name in CONTENT_COLUMNS)]
    min_row_sql = f"min(struct({', '.join(sort_keys)}))"
    first_rows = aggregate(stored, ["record_id"], least=min_row_sql, **aggregates)
    fields = (f"least.{name}" for name in (*CONTENT_COLUMNS, *precedence))
    return first_rows.selectExpr("record_id", *fields, *aggregates)


def split_by_id_reuse(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split rows into those with a unique ``record_id`` and those with a duplicate or null one."""
    reused_ids = _find_reused_ids(rows)
    unique = reused_ids.join(
        rows.filter("record_id IS NOT NULL"), ["record_id"], "anti"
    )
    duplicates = reused_ids.join(
        reused_ids.sieve(rows, ["record_id"]), ["record_id"], "semi"
    )
    return unique, duplicates.unionByName(rows.filter("record_id IS NULL"))


def _find_reused_ids(rows: DataFrame) -> Lookup:
    counts = aggregate(rows, ["record_id"], n="count(*)")
    return Lookup.save(counts.filter("n > 1").select("record_id"))


def dedup_records(stored: DataFrame) -> DataFrame:
    """Deduplicate by record id, adding ``n_rows`` and ``n_versions`` (above 1 for a reused id)."""
    versions = aggregate(stored, list(STORE_SCHEMA), copies="count(*)")
    return first_per_id(versions, n_rows="sum(copies)", n_versions="count(*)")
