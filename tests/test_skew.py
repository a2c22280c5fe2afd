"""Tests for code paths triggered only by large or skewed data. Devices and locations are synthetic."""

import math
import random
from collections import Counter
from itertools import pairwise

import pytest

from tests import small_site
from tests.brute_force import exact
from tests.brute_force.site import group_by_key
from tests.brute_force.terms import EPOCH, Session, minute_to_seconds
from tests.compare import assert_same_rows, collect_rows
from veilspan.operators import companions, movement, numbering
from veilspan.operators.skew import KeySkew, Lookup
from veilspan.sources.topics import stream_parquet
from veilspan.streaming import runner


@pytest.fixture(scope="module")
def lopsided(spark):
    """Return a skewed DataFrame with some null keys, where a third of the rows are duplicates of key 0."""
    key_expr = "CASE WHEN id % 3 = 0 THEN 0 WHEN id % 50 != 1 THEN id END AS key"
    return spark.range(0, 6000, numPartitions=24).selectExpr(key_expr)


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_salted_join_matches_unsalted_join(spark, lopsided, no_broadcasts, how):
    lookup_df = spark.range(400).selectExpr("int(id div 2) AS key", "id AS value")
    salted_df = Lookup.measure(lookup_df).join(lopsided, ["key"], how)
    assert_same_rows(
        collect_rows(salted_df), collect_rows(lopsided.join(lookup_df, "key", how))
    )


def test_salted_join_distributes_hot_key_across_partitions(
    spark, lopsided, no_broadcasts
):
    lookup_df = spark.range(6000).toDF("key")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        joined_df = Lookup.measure(lookup_df).join(lopsided, ["key"])
        partition_sizes = Counter(
            collect_rows(joined_df.selectExpr("spark_partition_id() AS task"))
        )
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert max(partition_sizes.values()) < partition_sizes.total() / 4


def test_uniformly_distributed_keys_are_not_split(spark):
    assert not KeySkew(spark.range(5000), ["id"]).splits


def test_skewed_micro_batch_is_rebalanced(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(runner, "_ROWS_PER_TASK", 1)
    spark.range(0, 2000, numPartitions=1).write.parquet(str(tmp_path / "source"))
    partition_sizes = Counter()

    def count_rows_per_partition(batch):
        partition_sizes.update(
            collect_rows(batch.rows.selectExpr("spark_partition_id() AS task"))
        )

    stream = stream_parquet(spark, tmp_path / "source", {"id": "bigint"})
    config = runner.StreamConfig(tmp_path / "checkpoint", interval=None)
    runner.start(stream, count_rows_per_partition, config).awaitTermination()
    assert partition_sizes.total() == 2000
    assert (
        max(partition_sizes.values())
        <= 2 * 2000 / spark.sparkContext.defaultParallelism
    )


def test_duplicate_rows_get_consecutive_ids(frame):
    rows = [small_site.SESSIONS[1]] * 500 + [
        (n, None, "x", None, n) for n in range(300)
    ]
    sessions_df = frame(rows, small_site.SESSION_COLUMNS).repartition(5)
    numbered_rows = sorted(
        collect_rows(numbering.assign_record_ids(sessions_df, first_id=10))
    )
    assert [row.new_id for row in numbered_rows] == list(range(10, 810))
    assert [row.record_id for row in numbered_rows] == sorted(row[0] for row in rows)


@pytest.fixture(scope="module")
def placeholder_stays():
    """Return bursty stays skewed toward one device, with duplicates, ties and nested intervals."""
    rng = random.Random(2)

    def make_stay(mac):
        start = EPOCH + rng.randrange(40) * 5000 + rng.randrange(30) * 20
        duration = rng.choice(
            [0, 20, 300, 4100, 12000] if rng.random() < 0.05 else [0, 20, 60]
        )
        return Session(mac, rng.choice("wxyz"), start, start + duration)

    stays = [make_stay("placeholder") for _ in range(700)] + [
        make_stay(f"d{n % 200}") for n in range(800)
    ]
    return stays + stays[:1] * 300


def stays_to_sessions(frame, stays):
    return small_site.make_valid_sessions(
        frame, [(0, s.mac, s.ap, s.start, s.end - s.start) for s in stays]
    )


def test_splitting_skewed_device_preserves_stay_order(frame, placeholder_stays):
    sessions_df = stays_to_sessions(frame, placeholder_stays)
    assert KeySkew(sessions_df, ["mac_address"]).splits
    sorted_stays = sorted(
        set(placeholder_stays), key=lambda stay: (stay.start, stay.end, stay.ap)
    )
    expected = [
        (*stay, next_stay and next_stay.start, next_stay and next_stay.ap)
        for timeline in group_by_key((stay.mac, stay) for stay in sorted_stays).values()
        for stay, next_stay in pairwise([*timeline, None])
    ]
    paired_df = movement.with_next_stay(sessions_df)
    actual_df = paired_df.selectExpr(
        "* EXCEPT (next)", "next.start_s AS s", "next.access_point AS ap"
    )
    assert_same_rows(collect_rows(actual_df), expected)


def test_splitting_skewed_device_preserves_visits(frame, placeholder_stays):
    building_by_ap = {"w": "west", "x": "east", "y": "east"}
    directory_df = frame(building_by_ap.items(), "access_point string, building string")
    matched_stays = (stay for stay in placeholder_stays if stay.ap in building_by_ap)
    stays_by_key = group_by_key(
        (((stay.mac, building_by_ap[stay.ap]), stay) for stay in matched_stays), set
    )
    expected = [
        (*key, *v)
        for key, stays in stays_by_key.items()
        for v in exact.sessionize_visits(stays, 900)
    ]
    actual_df = movement.building_visits(
        stays_to_sessions(frame, placeholder_stays), directory_df
    )
    assert_same_rows(collect_rows(actual_df), expected)


def assert_grouped_exactly(frame, minutes_by_mac):
    rows = [
        (0, mac, "hall", minute_to_seconds(m), 1)
        for mac, minutes in minutes_by_mac.items()
        for m in minutes
    ]
    actual_df = companions.group_devices(small_site.make_valid_sessions(frame, rows))
    expected = exact.resolve_identities(
        {mac: set(minutes) for mac, minutes in minutes_by_mac.items()}
    )
    assert_same_rows(collect_rows(actual_df), expected)


@pytest.fixture
def small_crowds(monkeypatch):
    monkeypatch.setattr(companions, "MAX_RANKED_SIGHTINGS", 40)
    monkeypatch.setattr(companions, "MAX_PAIRED_DEVICES", 4)


def test_grouping_is_exact_for_dense_clusters_chains_and_high_volume_devices(
    frame, small_crowds
):
    rng = random.Random(4)
    minutes_by_mac = {f"class-{n}": rng.sample(range(12), 9) for n in range(60)}
    minutes_by_mac |= {
        f"passer-{n}": rng.sample(range(30), rng.randint(3, 14)) for n in range(60)
    }
    minutes_by_mac |= {f"link-{n}": range(100 + 4 * n, 110 + 4 * n) for n in range(12)}
    minutes_by_mac |= {
        "huge-a": range(500, 570),
        "huge-b": range(530, 600),
        "huge-c": range(561, 631),
    }
    minutes_by_mac |= {"four-a": range(900, 904), "four-b": range(900, 904)}
    assert_grouped_exactly(frame, minutes_by_mac)


def test_finds_pairs_near_threshold_when_all_sightings_are_hot_keys(
    frame, small_crowds
):
    rng = random.Random(6)
    minutes_by_mac = {}
    for n in range(300):
        union = rng.sample(range(1500), rng.choice([5, 7, 10, 13, 20, 30, 40, 55, 60]))
        overlap_size = max(5, math.ceil(2 * len(union) / 5)) - n % 2
        split_index = rng.randint(overlap_size, len(union))
        minutes_by_mac |= {
            f"a{n}": union[:split_index],
            f"b{n}": union[:overlap_size] + union[split_index:],
        }
    assert_grouped_exactly(frame, minutes_by_mac)
