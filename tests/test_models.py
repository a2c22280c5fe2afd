"""Model tests on synthetic sessions with known expected results."""

import random

import pytest

from tests import small_site
from tests.brute_force.terms import minute_to_seconds
from tests.compare import assert_same_rows, collect_rows
from veilspan import TimeDomain
from veilspan.models import building_load, next_place, profiles, rhythms
from veilspan.operators.sessions import valid_sessions


@pytest.mark.parametrize(("n_places", "n_rhythms"), [(2, 2), (5, 5), (40, 3), (40, 5)])
def test_each_distinct_usage_pattern_gets_its_own_cluster(frame, n_places, n_rhythms):
    hour_by_ap = {f"place-{n}": min(n, n_rhythms - 1) for n in range(n_places)}
    rows = [
        (0, "device", ap, minute_to_seconds(60 * hour), 1)
        for ap, hour in hour_by_ap.items()
    ]
    access_points_df = frame([(ap,) for ap in hour_by_ap], "access_point string")
    assignments = collect_rows(
        rhythms.cluster_access_points(
            small_site.make_valid_sessions(frame, rows), access_points_df
        )
    )
    assert len({row.cluster for row in assignments}) == n_rhythms
    assert {row.distance for row in assignments} == {0}


def test_forecast_ignores_outlier_and_holdout_week(frame):
    devices_by_day = dict.fromkeys(range(21), 3) | {5: 40, 22: 9}
    rows = [
        (0, f"d{n}", "ap", minute_to_seconds(1440 * d), 1)
        for d in devices_by_day
        for n in range(devices_by_day[d])
    ]
    sessions_df = valid_sessions(frame(rows, small_site.SESSION_COLUMNS), TimeDomain())
    access_points_df = frame([("ap", "hall")], "access_point string, building string")
    forecast = collect_rows(
        building_load.forecast_occupancy(sessions_df, access_points_df, TimeDomain())
    )
    assert len(forecast) == 168
    expected_midnight_rows = [
        ("hall", minute_to_seconds(1440 * day), devices_by_day.get(day, 0), 3.0)
        for day in range(21, 28)
    ]
    assert_same_rows(
        [row for row in forecast if row.predicted or row.actual], expected_midnight_rows
    )


def test_profiles_are_independent_of_holdout_labels_and_partitioning(frame):
    rows = [
        (n % 2, f"d{n}", "ap", minute_to_seconds(n), 60 + 9000 * (n % 2))
        for n in range(120)
    ]
    true_profile_sql = "IF(record_id = 1, 'facility', 'guest')"
    mislabelled_profile_sql = (
        f"IF({profiles.HOLDOUT_CONDITION}, 'wrong', {true_profile_sql}) AS profile"
    )
    sessions_df = (
        small_site.make_valid_sessions(frame, rows)
        .selectExpr("*", mislabelled_profile_sql)
        .repartition(3)
    )
    predictions = collect_rows(profiles.infer_profiles(sessions_df, small_site.DOMAIN))
    expected = [
        (mac, "facility" if is_facility else "guest") for is_facility, mac, *_ in rows
    ]
    assert any(row.held_out for row in predictions)
    assert_same_rows(
        [(row.mac_address, row.predicted) for row in predictions], expected
    )


def test_classifier_learns_every_profile_with_many_classes(frame):
    rows = [
        (n % 70, f"d{n}", "ap", minute_to_seconds(20 * (n % 70)), 60 * (n % 7))
        for n in range(1400)
    ]
    sessions_df = small_site.make_valid_sessions(frame, rows).selectExpr(
        "*", "string(record_id) AS profile"
    )
    predictions = collect_rows(profiles.infer_profiles(sessions_df, small_site.DOMAIN))
    assert len({row.label for row in predictions if row.predicted == row.label}) == 70


def test_clustering_raises_when_not_converged(frame):
    rng = random.Random(0)
    ap_hours = [(n, rng.randrange(6)) for n in range(200) for _ in range(10)]
    rows = [
        (0, f"d{k}", f"ap{n}", minute_to_seconds(60 * hour), 1)
        for k, (n, hour) in enumerate(ap_hours)
    ]
    access_points_df = frame([(f"ap{n}",) for n in range(200)], "access_point string")
    with pytest.raises(RuntimeError, match="settled only"):
        rhythms.cluster_access_points(
            small_site.make_valid_sessions(frame, rows),
            access_points_df,
            max_iterations=0,
        )


def test_device_history_outweighs_global_transitions(frame):
    def make_trip_sessions(mac, minute, origin, destination):
        return [
            (0, mac, origin, minute_to_seconds(minute), 60),
            (0, mac, destination, minute_to_seconds(minute + 1), 60),
        ]

    trips = [(f"other-{n}", 0, "door", "canteen") for n in range(25)]
    trips += [("regular", 30 * n, "door", "gym") for n in range(20)]
    trips += [(mac, 2000, "door", "gym") for mac in ("regular", "newcomer")]
    trips += [("lost", 2000, "cellar", "gym")]
    sessions_df = small_site.make_valid_sessions(
        frame, [row for trip in trips for row in make_trip_sessions(*trip)]
    )
    predictions = collect_rows(
        next_place.predict_next_places(sessions_df, minute_to_seconds(1440))
    )
    predicted_ap_by_mac = {row.mac_address: row.predicted_ap for row in predictions}
    assert predicted_ap_by_mac == {
        "regular": "gym",
        "newcomer": "canteen",
        "lost": None,
    }
