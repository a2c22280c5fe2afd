"""Group devices that are carried together.

A device's observations are the distinct (access point, minute) pairs at which its sessions start.
Two devices match if their observations meet both an overlap and a Jaccard similarity threshold.

This is an exact set-similarity join with prefix filtering (Xiao, Wang, Lin and Yu, "Efficient
Similarity Joins for Near Duplicate Detection", WWW 2008). Matching devices must share one of their
rarest observations, so only those generate candidate pairs, while verification uses all of them.
If even a prefix observation is frequent, it is combined with a second one to generate candidates.
"""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import DataFrame

from veilspan.operators.components import connected_components
from veilspan.operators.frames import aggregate, with_row_id
from veilspan.operators.skew import KeySkew, Lookup
from veilspan.sources import scratch

OBSERVATION_COLUMNS = ("access_point", "minute")

# A device with more observations is not sorted in a single task; its whole set is the prefix.
MAX_RANKED_SIGHTINGS = 5000

# A key shared by more devices is a hot key, and its devices are not joined pairwise directly.
MAX_PAIRED_DEVICES = 32


@dataclass(frozen=True)
class SimilarityThresholds:
    """Minimum overlap (``min_shared``) and Jaccard similarity (``min_share``) for a match."""

    min_shared: int = 5
    min_share: Fraction = Fraction(2, 5)

    def __post_init__(self) -> None:
        if self.min_shared < 2 or not 0 < self.min_share <= 1:
            raise ValueError(
                "min_shared must be at least 2, and min_share above 0 and at most 1"
            )

    def needed(self, size: str, other_size: str | None = None) -> str:
        """Return SQL for the minimum overlap with a set of ``other_size`` (any size if omitted)."""
        numerator = self.min_share.numerator
        denominator = self.min_share.denominator
        if other_size:
            size = f"({size} + {other_size})"
            denominator = denominator + numerator
        return f"greatest({self.min_shared}, ({numerator} * {size} + {denominator - 1}) div {denominator})"


def group_devices(
    sessions: DataFrame, thresholds: SimilarityThresholds | None = None
) -> DataFrame:
    """Group matching devices into connected components.

    Each device gets its component's lowest MAC address as ``person`` and size as ``n_devices``.
    """
    # Use numeric device ids internally, since MAC addresses would dominate the shuffle size.
    device_ids = with_row_id(sessions.select("mac_address").distinct())
    devices = Lookup.save(device_ids.withColumnRenamed("row_id", "device"))
    starts = sessions.selectExpr(
        "mac_address", "access_point", "first_minute AS minute"
    )
    observations = (
        devices.join(starts, ["mac_address"])
        .select("device", *OBSERVATION_COLUMNS)
        .distinct()
    )
    components = _find_device_components(
        scratch.save(observations), thresholds or SimilarityThresholds()
    )
    members = scratch.save(
        devices.join(components.withColumnRenamed("vertex", "device"), ["device"])
    )
    person_ids = Lookup.save(
        aggregate(members, ["component"], person="min(mac_address)")
    )
    with_person = person_ids.join(members, ["component"])
    return with_person.selectExpr("mac_address", "person", "size AS n_devices")


def _find_device_components(
    observations: DataFrame, thresholds: SimilarityThresholds
) -> DataFrame:
    """Return each device as a ``vertex`` with its ``component`` and that component's ``size``."""
    sizes = Lookup.save(aggregate(observations, ["device"], size="count(*)"))
    shared = Lookup.save(_rank_shared_observations(observations, sizes, thresholds))
    signatures = Lookup.save(_build_signatures(shared.table, thresholds))

    groups = sizes.view("device AS a", "device AS b")
    hot_signatures = _find_hot_signatures(signatures.table)
    if hot_signatures.is_empty:
        candidates = _select_smaller_side(signatures).join(
            _select_larger_side(signatures.table), ["signature"]
        )
    else:
        # Pre-group devices that move together by comparing each with one representative per hot key.
        seed_pairs = hot_signatures.join(
            _select_larger_side(signatures.table), ["signature"]
        )
        components = connected_components(
            _verify_candidate_pairs(seed_pairs, shared, thresholds).union(groups.table)
        )
        groups = Lookup.save(components.selectExpr("vertex AS a", "component AS b"))
        candidates = _find_cross_group_candidates(
            signatures, groups.view("a AS device", "b AS circle")
        )

    return connected_components(
        _verify_candidate_pairs(candidates, shared, thresholds).union(groups.table)
    )


def _rank_shared_observations(
    observations: DataFrame, sizes: Lookup, thresholds: SimilarityThresholds
) -> DataFrame:
    """Rank the observations each device shares with others by descending frequency, as ``nth``."""
    frequencies = aggregate(observations, OBSERVATION_COLUMNS, crowd="count(*)").filter(
        "crowd > 1"
    )
    frequency_lookup = Lookup.save(frequencies)
    shared = frequency_lookup.join(
        frequency_lookup.sieve(observations, OBSERVATION_COLUMNS), OBSERVATION_COLUMNS
    )
    with_size = sizes.join(
        shared, ["device"], crowding=KeySkew(observations, ["device"])
    )
    is_oversized = f"size > {MAX_RANKED_SIGHTINGS}"
    key_columns = ", ".join(OBSERVATION_COLUMNS)
    window = f"PARTITION BY device, IF({is_oversized}, hash({key_columns}), 0) ORDER BY crowd DESC, {key_columns}"
    return with_size.filter(f"size >= {thresholds.min_shared}").selectExpr(
        "*", f"IF({is_oversized}, NULL, row_number() OVER ({window})) AS nth"
    )


def _build_signatures(shared: DataFrame, thresholds: SimilarityThresholds) -> DataFrame:
    """Build the hash signatures used as join keys for candidate generation.

    Any two matching devices share a signature, flagged ``as_smaller`` for the smaller set and
    ``as_larger`` for the larger one.

    With a minimum overlap of k, the k - 1 most frequent observations can be left out of the prefix;
    k is higher against a larger set. A hot observation in the prefix is ``coupled`` with each one
    that could be the second rarest in common, unless those outnumber the devices that share it.
    """
    min_overlap = thresholds.needed("size")
    min_overlap_larger = thresholds.needed("size", "size")
    is_hot = f"crowd > {MAX_PAIRED_DEVICES}"
    hashed = shared.selectExpr(
        "*", f"xxhash64({', '.join(OBSERVATION_COLUMNS)}) AS sighting"
    )
    prefix = hashed.filter(f"(nth >= {min_overlap}) IS NOT FALSE").selectExpr(
        "*",
        f"(nth >= {min_overlap_larger}) IS NOT FALSE AS rarest",
        f"({is_hot} AND nth - {min_overlap} < crowd) IS TRUE AS coupled",
    )
    # A device that uses an observation uncoupled must also be paired with devices that couple it,
    # regardless of which set is larger.
    single_signatures = prefix.selectExpr(
        "device",
        "size",
        f"""stack(2, sighting, rarest AND NOT coupled, true,
                     ~sighting, rarest AND coupled, {is_hot} AND NOT coupled)
            AS (signature, as_smaller, as_larger)""",
    )
    second_observations = hashed.filter(
        f"{is_hot} AND nth >= {min_overlap} - 1"
    ).selectExpr("device", "sighting AS second", "nth AS second_nth")
    observation_pairs = (
        prefix.filter("coupled")
        .join(second_observations, "device")
        .filter("second_nth < nth")
    )
    pair_signatures = observation_pairs.selectExpr(
        "device",
        "size",
        "xxhash64(sighting, second)",
        f"second_nth >= {min_overlap_larger} - 1",
        "true",
    )
    return single_signatures.filter("as_smaller OR as_larger").union(pair_signatures)


def _select_smaller_side(signatures: Lookup, *columns: str) -> Lookup:
    smaller = Lookup(signatures.table.filter("as_smaller"), signatures.n_bytes)
    return smaller.view("signature", "device AS a", "size AS size_a", *columns)


def _select_larger_side(signatures: DataFrame, *columns: str) -> DataFrame:
    larger = signatures.filter("as_larger")
    return larger.selectExpr("signature", "device AS b", "size AS size_b", *columns)


def _find_hot_signatures(signatures: DataFrame) -> Lookup:
    """Find signatures that are still hot keys on both sides of the join.

    Each is returned with a representative: its device with the fewest observations.
    """
    min_side_count = "least(count_if(as_smaller), count_if(as_larger))"
    counts = aggregate(signatures, ["signature"], n=min_side_count)
    hot_signatures = Lookup.measure(counts.filter(f"n > {MAX_PAIRED_DEVICES}"))
    if hot_signatures.is_empty:
        return hot_signatures
    members = hot_signatures.join(
        signatures.filter("as_smaller"), ["signature"], "semi"
    )
    representatives = aggregate(
        members, ["signature"], first="min(struct(size AS size_a, device AS a))"
    )
    return Lookup.save(representatives.selectExpr("signature", "first.*"))


def _find_cross_group_candidates(signatures: Lookup, groups: Lookup) -> DataFrame:
    """Return pairs of devices that share a signature but belong to different groups.

    Each device is joined to the other groups first and only then to their members, so pairs within
    a group are never generated.
    """
    with_group = Lookup.save(groups.join(signatures.table, ["device"]))
    smaller = _select_smaller_side(with_group, "circle AS circle_a")
    larger = _select_larger_side(with_group.table, "circle")
    join_keys = ["signature", "circle_a"]
    signature_groups = Lookup(
        smaller.table.selectExpr(*join_keys).distinct(), smaller.n_bytes
    )
    skew = KeySkew(larger, ["signature"])
    cross_group = signature_groups.join(larger, ["signature"], crowding=skew).filter(
        "circle != circle_a"
    )
    return smaller.join(cross_group, join_keys, crowding=skew)


def _verify_candidate_pairs(
    candidates: DataFrame, shared: Lookup, thresholds: SimilarityThresholds
) -> DataFrame:
    """Return candidates ``a, b`` that meet the thresholds, checking every observation of ``a``."""
    pair_columns = ["a", "size_a", "b", "size_b"]
    size_filtered = candidates.filter(
        f"(size_a < size_b OR size_a = size_b AND a < b) AND size_a >= {thresholds.needed('size_b')}"
    )
    shared_a, shared_b = (
        shared.view(f"device AS {side}", *OBSERVATION_COLUMNS) for side in "ab"
    )
    probes = Lookup.save(size_filtered.selectExpr(*pair_columns).distinct()).join(
        shared_a.table, ["a"]
    )
    overlaps = aggregate(
        shared_b.join(probes, ["b", *OBSERVATION_COLUMNS], "semi"),
        pair_columns,
        n="count(*)",
    )
    return overlaps.filter(f"n >= {thresholds.needed('size_a', 'size_b')}").selectExpr(
        "a", "b"
    )
