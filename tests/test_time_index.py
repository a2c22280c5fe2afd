"""Tests for interval splitting, covers and token lists, including exhaustive cases and custom domains."""

import random
from datetime import UTC, date, datetime

import pytest

from tests.brute_force import terms
from tests.brute_force.site import group_by_key
from tests.compare import assert_same_rows, collect_rows
from veilspan import TimeDomain
from veilspan.operators.covers import IntervalSplitter, cover_intervals
from veilspan.operators.questions import build_search_tokens
from veilspan.operators.time_index import Indexer
from veilspan.operators.token_map import TokenMap

INTERVALS_SCHEMA = "first_minute bigint, last_minute bigint"


def make_numeric_token_map(spark, domain):
    labels_df = spark.range(2 * domain.leaves).selectExpr(
        "id AS node_no", "string(id) AS token"
    )
    return TokenMap(labels_df, domain)


def test_brute_force_matches_worked_examples():
    assert terms.pieces(0, 64) == [(0, 64)]
    assert terms.pieces(60, 130) == [(60, 64), (65, 128), (128, 130)]
    assert terms.dyadic_cover(0, 7) == [(0, 2), (4, 2)]
    assert terms.dyadic_cover(2, 9) == [(2, 1), (4, 2), (8, 1)]
    assert terms.uniform_cover(0, 7) == [(0, 2), (4, 1), (6, 0), (7, 0)]
    assert terms.uniform_cover(2, 7) == [(2, 0), (3, 0), (4, 1), (6, 1)]
    assert terms.node_number(60, 1) == 131100


def test_default_domain():
    domain = TimeDomain()
    assert (domain.epoch_s, domain.leaves, domain.n_nodes) == (
        terms.EPOCH,
        2**18,
        283_500,
    )
    assert domain.minute_at(datetime(2015, 10, 20)) == 7200
    assert domain.minute_at(datetime(2015, 10, 14, 23, 59, 59, tzinfo=UTC)) == -1


@pytest.mark.parametrize("chunk", [2, 60, 2048])
def test_rejects_invalid_chunk_lengths(chunk):
    with pytest.raises(ValueError, match="chunk_minutes"):
        TimeDomain(chunk_minutes=chunk)


@pytest.mark.parametrize("aligned", [False, True])
@pytest.mark.parametrize("uniform", [False, True])
def test_covers_match_brute_force_for_all_short_intervals(frame, aligned, uniform):
    intervals = [(first, last) for first in range(135) for last in range(first, 200)]
    split_fn = terms.aligned_pieces if aligned else terms.pieces
    cover_fn = terms.uniform_cover if uniform else terms.dyadic_cover
    input_df = frame(intervals, INTERVALS_SCHEMA).selectExpr(
        "*", "first_minute AS s", "last_minute AS e"
    )
    actual = collect_rows(
        cover_intervals(input_df, IntervalSplitter(TimeDomain(), aligned), uniform)
    )
    pieces = (
        (interval, i, piece)
        for interval in intervals
        for i, piece in enumerate(split_fn(*interval), 1)
    )
    assert_same_rows(
        actual,
        [
            (*interval, i, *node)
            for interval, i, piece in pieces
            for node in cover_fn(*piece)
        ],
    )


def test_uniform_cover_depths_depend_on_length_not_position(frame):
    intervals_df = frame(
        [(first, last) for first in range(64) for last in range(first, 65)],
        INTERVALS_SCHEMA,
    )
    input_df = intervals_df.selectExpr(
        "*", "first_minute AS start", "last_minute - first_minute AS length"
    )
    nodes = collect_rows(cover_intervals(input_df, IntervalSplitter(TimeDomain())))
    depths = group_by_key(
        (((row.length, row.start), row.depth) for row in nodes), sorted
    )
    assert all(profile == depths[length, 0] for (length, _), profile in depths.items())


@pytest.mark.parametrize(
    ("days", "chunk", "aligned"),
    [(1, 4, False), (3, 64, False), (3, 16, True), (5, 256, True)],
)
def test_labels_match_brute_force_in_custom_domains(spark, frame, days, chunk, aligned):
    domain = TimeDomain(date(2024, 2, 28), days, chunk)
    height = domain.leaves.bit_length() - 1
    last_minute = domain.minutes - 1
    rng = random.Random(1)
    intervals = {
        tuple(sorted(rng.sample(range(domain.minutes), 2))) for _ in range(100)
    }
    intervals |= {
        (0, last_minute),
        (last_minute, last_minute),
        (0, 0),
        (0, chunk),
        (chunk, 2 * chunk + 1),
    }
    token_map = make_numeric_token_map(spark, domain)
    indexer = Indexer.of_tokens(token_map) if aligned else Indexer.of_entries(token_map)
    for *interval, labels in collect_rows(
        indexer.with_labels(frame(intervals, INTERVALS_SCHEMA))
    ):
        pieces = (terms.aligned_pieces if aligned else terms.pieces)(*interval, chunk)
        nodes = [node for piece in pieces for node in terms.uniform_cover(*piece)]
        expected = [
            f"{terms.node_number(*n, height)}{'' if aligned else f',{n[1]}'}"
            for n in nodes
        ]
        assert sorted(labels) == sorted(expected)


def test_eight_hour_query_produces_948_search_tokens(spark, frame):
    token_map = make_numeric_token_map(spark, TimeDomain())
    assert (
        build_search_tokens(
            frame([(13500, 13979)], INTERVALS_SCHEMA), token_map
        ).table.count()
        == 948
    )


def test_token_map_rejects_duplicate_tokens(frame):
    labels_df = frame(
        [(262142, "twice"), (262143, "twice")], "node_no bigint, token string"
    )
    with pytest.raises(ValueError, match="several nodes"):
        TokenMap(labels_df, TimeDomain()).check_distinct()
