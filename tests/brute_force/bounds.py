"""Invariant and error-bound checks for plans with approximate, model-based or variable output."""

import hashlib
import math
from bisect import bisect_left, bisect_right
from collections import Counter
from statistics import fmean

import numpy as np

from tests.brute_force import exact, terms
from tests.brute_force.site import group_by_key
from tests.brute_force.terms import minute_to_seconds, day_to_date

CHECKS = {}


def check(function):
    CHECKS[function.__name__] = function
    return function


def commonest(values):
    return min((-n, value) for value, n in Counter(values).items())[1]


@check
def stream_publish_wifi_log(site, rows):
    expected = [
        (ln.row.line_id, ln.fields[1], exact.message_body(ln)) for ln in site.good_lines
    ]
    assert sorted((row.line_id, row.msg_key, row.msg_body) for row in rows) == expected
    assert sorted(row.record_id for row in rows) == list(range(1, len(rows) + 1))
    record_ids = {row.line_id: row.record_id for row in rows}
    lines = sorted(
        (line.row for line in site.good_lines), key=lambda row: record_ids[row.line_id]
    )
    for line_numbers in group_by_key(
        (row.file_name, row.line_no) for row in lines
    ).values():
        assert line_numbers == sorted(line_numbers)


@check
def sample_micro_batches(site, rows):
    stored = exact.stream_encrypt_ingest(site)
    assert Counter(row[1:] for row in rows) <= Counter(stored)
    sample_sizes = Counter(row.batch_no for row in rows).values()
    assert max(sample_sizes, default=0) == min(10, len(stored))


@check
def seal_sessions(site, rows):
    expected = (
        (r.record_id, *s, ";".join(terms.sealed_tokens(s))) for r, s in site.valid
    )
    assert Counter(row[:6] for row in rows) == Counter(expected)
    tag_pairs = {(("mac", row.mac_address), row.mac_tag) for row in rows}
    tag_pairs |= {(("ap", row.access_point), row.ap_tag) for row in rows}
    assert (
        len(tag_pairs)
        == len(dict(tag_pairs))
        == exact.n_distinct(tag for _, tag in tag_pairs)
    )


@check
def approx_people_count(site, rows):
    def get_periods(day):
        return (
            ("day", day_to_date(day)),
            ("week", day_to_date(day - day % 7)),
            ("all", day_to_date(0)),
        )

    device_days = {
        (building, m // 1440, c1)
        for building, m, c1 in exact.get_building_sightings(site)
    }
    expected = group_by_key(
        (((b, *p), c1) for b, day, c1 in device_days for p in get_periods(day)),
        exact.n_distinct,
    )
    assert sorted(row[:3] for row in rows) == sorted(expected)
    errors = [(abs(row.people - expected[row[:3]]), expected[row[:3]]) for row in rows]
    assert all(row.people >= 1 for row in rows)
    assert all(error <= max(3, 0.15 * count) for error, count in errors)
    assert sum(error <= max(1, 0.05 * count) for error, count in errors) >= 0.95 * len(
        rows
    )


@check
def approx_stay_quantiles(site, rows):
    durations = group_by_key(
        ((session.ap, row.duration_s) for row, session in site.valid), sorted
    )
    assert sorted(row[:2] for row in rows) == sorted(
        (ap, len(d)) for ap, d in durations.items()
    )
    for ap, n, *estimates in rows:
        assert estimates == sorted(estimates)
        for quantile, value in zip((0.5, 0.9, 0.99), estimates):
            lo, hi = (
                bisect_fn(durations[ap], value)
                for bisect_fn in (bisect_left, bisect_right)
            )
            assert any(
                abs(rank - quantile * n) <= 0.005 * n + 1
                for rank in range(lo + 1, hi + 1)
            )


@check
def approx_heavy_ciphertexts(site, rows):
    expected = []
    for field in ("c1", "c2"):
        counts = Counter(getattr(row, field) for row in site.store)
        del counts[None]
        total = counts.total()
        expected += [
            (field, value, n) for value, n in counts.items() if 200 * n >= total
        ]
    assert sorted(rows) == sorted(expected)


@check
def noisy_occupancy_release(site, rows):
    sightings = exact.get_building_sightings(site)
    top_buildings = group_by_key(
        (((c1, day_to_date(m // 1440)), b) for b, m, c1 in sightings), commonest
    )
    true_counts = Counter(
        (building, day) for (_, day), building in top_buildings.items()
    )
    expected_keys = [
        (b, day_to_date(day))
        for b in set(site.buildings.values())
        for day in range(100)
    ]
    assert sorted(row[:2] for row in rows) == sorted(expected_keys)
    if errors := [row.noisy_people - true_counts[row[:2]] for row in rows]:
        assert max(map(abs, errors)) <= 30
        assert abs(fmean(errors)) <= 7 / math.sqrt(len(rows))
        assert abs(fmean(map(abs, errors)) - 1) <= 5 / math.sqrt(len(rows))


@check
def token_order_recovery(site, rows):
    nodes = {node for row in site.store for node in row.nodes}
    start_counts = Counter(lo for lo, _ in nodes)
    for row in rows:
        assert row.n_pairs == sum(
            start_counts[lo + 2**d + row.minutes_between] for lo, d in nodes
        )
        assert row.n_correct <= row.n_decided <= row.n_pairs
    scores = {(row.clue, row.minutes_between): row for row in rows}
    for signal in ("record_ids", "written_depths", "co_occurrence"):
        assert scores[signal, 1440].n_correct > 0.5 * scores[signal, 1440].n_decided
        assert scores[signal, 64].recovered > 0.6
    assert (
        scores["list_order", 0].n_correct > 0.9 * scores["list_order", 0].n_decided > 0
    )
    assert scores["combined", 0].recovered > scores["record_ids", 0].recovered


@check
def forecast_occupancy(site, rows):
    def get_occupancy(building, hour):
        return site.building_hours.get((building, hour), 0)

    test_keys = [
        (b, hour) for b in set(site.buildings.values()) for hour in range(504, 672)
    ]
    expected = [
        (b, minute_to_seconds(60 * hour), get_occupancy(b, hour))
        for b, hour in test_keys
    ]
    assert sorted(row[:3] for row in rows) == sorted(expected)
    assert all(0 <= row.predicted < math.inf for row in rows)
    baseline_sse = sum(
        (get_occupancy(b, hour) - get_occupancy(b, hour - 168)) ** 2
        for b, hour in test_keys
    )
    assert sum((row.actual - row.predicted) ** 2 for row in rows) <= 0.9 * baseline_sse


@check
def cluster_access_points(site, rows):
    known_aps = {row.access_point for row in site.table("access_points")}
    hours = group_by_key(
        (s.ap, s.start // 3600 % 24) for s in site.stays if s.ap in known_aps
    )
    assert sorted(row[:2] for row in rows) == sorted(
        (ap, len(h)) for ap, h in hours.items()
    )
    features = np.array(
        [np.bincount(hours[row[0]], minlength=24) / row[1] for row in rows]
    )
    clusters = np.array([row.cluster for row in rows])
    assert set(clusters) == set(range(5))
    centroids = np.array(
        [features[clusters == cluster].mean(axis=0) for cluster in range(5)]
    )
    distances = np.linalg.norm(features[:, None] - centroids[None], axis=2)
    assigned_distances = distances[np.arange(len(rows)), clusters]
    assert np.allclose(
        assigned_distances, [row.distance for row in rows], rtol=0, atol=1e-9
    )
    assert np.mean(assigned_distances <= distances.min(axis=1) + 1e-12) >= 0.95
    assert (assigned_distances**2).sum() <= 0.6 * (
        (features - features.mean(axis=0)) ** 2
    ).sum()


@check
def infer_device_profile(site, rows):
    device_labels = (
        (s.mac, row.profile) for row, s in site.valid if row.profile is not None
    )
    expected = [
        (mac, label, hashlib.sha256(mac.encode()).hexdigest()[0] in "0123")
        for mac, label in group_by_key(device_labels, commonest).items()
    ]
    assert sorted(row[:3] for row in rows) == sorted(expected)
    train_labels = [row.label for row in rows if not row.held_out]
    assert {row.predicted for row in rows} <= (set(train_labels) or {None})
    held_out = [row for row in rows if row.held_out]
    if len(held_out) >= 100:
        majority_label = commonest(train_labels)
        accuracy = fmean(row.predicted == row.label for row in held_out)
        assert accuracy >= fmean(row.label == majority_label for row in held_out) + 0.15


@check
def predict_next_access_point(site, rows):
    cutoff = minute_to_seconds(21 * 1440)
    expected = [(*a, b.ap) for a, b in site.moves if b.start >= cutoff]
    assert sorted(row[:5] for row in rows) == sorted(expected)
    baseline = group_by_key(
        ((a.ap, b.ap) for a, b in site.moves if b.start < cutoff), commonest
    )
    n_correct = sum(row.predicted_ap == row.actual_ap for row in rows)
    assert n_correct >= sum(
        baseline.get(row.from_ap) == row.actual_ap for row in rows
    ) - 0.02 * len(rows)
