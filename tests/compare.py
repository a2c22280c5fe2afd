"""Order-insensitive assertions for comparing DataFrames with expected rows."""

import math
from collections import Counter

from tests.brute_force.bounds import CHECKS
from tests.brute_force.exact import RESULTS
from tests.brute_force.site import as_tuples
from tests.brute_force.terms import nulls_last


def collect_rows(df):
    """Collect a DataFrame's rows, with timestamps as Unix seconds."""
    return as_tuples(df.toArrow())


def assert_same_rows(actual, expected):
    actual, expected = list(actual), list(expected)
    actual_counts, expected_counts = (
        Counter(map(_without_floats, r)) for r in (actual, expected)
    )
    unexpected = actual_counts - expected_counts
    missing = expected_counts - actual_counts
    assert not unexpected and not missing, (
        f"{unexpected.total()} unexpected rows like {str(list(unexpected)[:3])[:600]};"
        f" {missing.total()} missing like {str(list(missing)[:3])[:600]}"
    )
    if any(isinstance(value, float) for row in expected[:1] for value in row):
        for row, expected_row in zip(
            sorted(actual, key=nulls_last), sorted(expected, key=nulls_last)
        ):
            for a, b in zip(row, expected_row):
                assert a == b or math.isclose(a, b, rel_tol=1e-6, abs_tol=1e-12), (
                    row,
                    expected_row,
                )


def _without_floats(row):
    return tuple(value for value in row if not isinstance(value, float))


def assert_plan_result(name, site, rows):
    """Validate a plan's result against its brute-force reference."""
    if name in RESULTS:
        assert_same_rows(rows, RESULTS[name](site))
    else:
        CHECKS[name](site, rows)
