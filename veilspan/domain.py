"""The time domain over which sessions are indexed, at minute granularity."""

from __future__ import annotations

import hmac
from dataclasses import dataclass, replace
from datetime import UTC, date, datetime, time

MINUTES_PER_DAY = 1440
CHUNK_LENGTHS = tuple(2**depth for depth in range(2, 11))


class DomainMismatch(ValueError):
    """Raised when opening a store or token map that was created for a different time domain."""


@dataclass(frozen=True)
class TimeDomain:
    """A range of whole UTC days, modeled as a binary tree with one leaf per minute.

    A node of depth ``d`` spans ``2**d`` minutes. Sessions are split every ``chunk_minutes``, so
    only nodes shorter than a chunk are ever stored. Longer chunks give a smaller index and
    slightly slower searches. A store must be read with the domain it was written with.
    """

    first_day: date = date(2015, 10, 15)
    days: int = 100
    chunk_minutes: int = 64

    def __post_init__(self) -> None:
        if self.days < 1:
            raise ValueError("a time domain needs at least one day")
        if self.chunk_minutes not in CHUNK_LENGTHS:
            raise ValueError(f"chunk_minutes must be one of {CHUNK_LENGTHS}")

    @property
    def epoch_s(self) -> int:
        """Unix time of minute 0."""
        return int(datetime.combine(self.first_day, time(), UTC).timestamp())

    @property
    def horizon_s(self) -> int:
        """Unix time of the end of the domain (exclusive)."""
        return self.epoch_s + 60 * self.minutes

    @property
    def minutes(self) -> int:
        """Length of the domain in minutes."""
        return self.days * MINUTES_PER_DAY

    @property
    def leaves(self) -> int:
        """Number of leaves: the length in minutes, rounded up to a power of two."""
        return 2 ** (self.minutes - 1).bit_length()

    @property
    def depths(self) -> range:
        """The depths at which nodes are stored."""
        return range(self.chunk_minutes.bit_length() - 1)

    @property
    def n_chunks(self) -> int:
        """Number of chunks needed to cover the domain."""
        return (self.minutes - 1) // self.chunk_minutes + 1

    @property
    def n_nodes(self) -> int:
        """Number of nodes in a complete token map."""
        return sum(len(self.node_numbers(depth)) for depth in self.depths)

    def repeated(self, periods: int) -> TimeDomain:
        """Return a domain spanning ``periods`` consecutive domains of this length."""
        return replace(self, days=periods * self.days)

    def stamp(self, key: bytes) -> str:
        """Return an HMAC fingerprint that identifies the domain but hides its dates from the store."""
        description = f"domain:{self.first_day}:{self.days}:{self.chunk_minutes}"
        return hmac.digest(key, description.encode(), "sha256").hex()

    def node_numbers(self, depth: int) -> range:
        """Return the domain's node numbers at ``depth``, assigned breadth-first below the root."""
        first_node = (self.leaves >> depth) - 2
        return range(first_node, first_node + ((self.minutes - 1) >> depth) + 1)

    def minute_at(self, timestamp: datetime) -> int:
        """Return the minute offset of ``timestamp``. Naive datetimes are treated as UTC."""
        aware_timestamp = (
            timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)
        )
        return int((aware_timestamp.timestamp() - self.epoch_s) // 60)
