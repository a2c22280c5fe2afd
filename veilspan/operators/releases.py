"""Occupancy counts for publication, protected by small-cell suppression or Laplace noise."""

from pyspark.sql import DataFrame

from veilspan.functions.cipher import hmac_hex
from veilspan.functions.numbers import double
from veilspan.functions.times import day_date, hour_start
from veilspan.operators.encryption import EncryptionScheme
from veilspan.operators.frames import aggregate
from veilspan.operators.minutes import DAY, merge_minutes
from veilspan.operators.occupancy import building_minutes, place_minutes
from veilspan.operators.places import in_listed_buildings, with_place_names

# 13 hex digits are 52 bits, which a double represents exactly even after adding 0.5.
_NOISE_HASH_DIGITS = 13


def suppressed_occupancy(
    store: DataFrame,
    directory: DataFrame,
    scheme: EncryptionScheme,
    min_people: int = 5,
) -> DataFrame:
    """Return hourly counts per access point, suppressing those below ``min_people``.

    Cells below the threshold are pooled per building and hour as ``building_rest``; pools that
    are still too small are dropped.
    """
    hourly_devices = (
        place_minutes(store, scheme).selectExpr("c2", "hour", "c1").distinct()
    )
    counts = aggregate(hourly_devices, ["c2", "hour"], people="count(*)")
    cells = with_place_names(counts, store, scheme.key).selectExpr(
        "'access_point' AS level", "access_point AS place", "hour", "people"
    )
    # A cell's first min_people devices show whether it is small, and are all its devices if it is.
    # Spark applies this limit before the shuffle, so no single task receives all of a skewed cell.
    window = "PARTITION BY c2, hour"
    capped_devices = hourly_devices.selectExpr(
        "*", f"row_number() OVER ({window} ORDER BY c1) AS nth"
    ).filter(f"nth <= {min_people}")
    below_threshold = capped_devices.selectExpr(
        "*", f"count(*) OVER ({window}) AS n"
    ).filter(f"n < {min_people}")
    pooled_counts = aggregate(
        in_listed_buildings(below_threshold, directory, scheme.key),
        ["'building_rest' AS level", "building AS place", "hour"],
        people="count(DISTINCT c1)",
    )
    published = cells.unionByName(pooled_counts).filter(f"people >= {min_people}")
    return published.selectExpr(
        "level", "place", f"{hour_start('hour', scheme.domain)} AS hour_start", "people"
    )


def noisy_occupancy(
    store: DataFrame,
    directory: DataFrame,
    scheme: EncryptionScheme,
    secret: bytes,
    epsilon: float = 1.0,
) -> DataFrame:
    """Count devices per building and domain day, adding Laplace noise of scale ``1 / epsilon``.

    Each day a device is counted only where it stayed longest, so the daily sensitivity is 1. Empty
    days are published too, since omitting them would reveal that they are empty. The noise is a
    keyed function of building and day, so reruns reproduce it and it can't be averaged out. For the
    same reason, rotate the secret whenever the data changes.
    """
    if epsilon <= 0:
        raise ValueError("epsilon must be positive")
    domain = scheme.domain
    minutes = merge_minutes(
        building_minutes(store, directory, scheme), ["building", "c1"]
    )
    dwell_times = aggregate(
        minutes, ["c1", f"{DAY} AS day", "building"], n="sum(bit_count(mask))"
    )
    primary_buildings = aggregate(
        dwell_times, ["c1", "day"], building="min(struct(-n, building)).building"
    )
    date_spine = (
        directory.filter("building IS NOT NULL")
        .selectExpr("building")
        .distinct()
        .selectExpr("building", f"explode(sequence(0L, {domain.days - 1}L)) AS day")
    )
    counts = aggregate(
        primary_buildings.unionByName(date_spine, allowMissingColumns=True),
        ["building", f"{day_date('day', domain)} AS day"],
        people="count(c1)",
    )
    digest = hmac_hex("concat(string(day), ' ', building)", secret)
    uniform_draw = f"(double(conv(left({digest}, {_NOISE_HASH_DIGITS}), 16, 10)) + 0.5D) / {16**_NOISE_HASH_DIGITS}D"
    noise = f"IF(draw < 0.5D, ln(2 * draw), -ln(2 - 2 * draw)) / {double(epsilon)}"
    with_draws = counts.selectExpr("*", f"{uniform_draw} AS draw")
    return with_draws.selectExpr("building", "day", f"people + {noise} AS noisy_people")
