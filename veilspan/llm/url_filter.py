"""Allow or block URLs using host and path rules, with no limit on the number of rules.

Rules are stored in a memory-mapped digest array. For each URL, the host and its parent domains are
looked up first. A matching host entry lists the path lengths of its rules, and only path prefixes
of those lengths are looked up next. Pages are never shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame

from veilspan.llm import urls
from veilspan.llm.digest_array import DigestArray
from veilspan.llm.tasks import Columns, with_computed_columns
from veilspan.operators.frames import aggregate, with_columns

ALLOW, BLOCK = "allow", "block"


@dataclass(frozen=True)
class UrlFilter:
    """An index of URL rules, with a default verdict for URLs that match no rule."""

    rules: DigestArray
    longest_host: int
    default: str

    @classmethod
    def build(
        cls, rules: DataFrame, folder: str, default: str = ALLOW, **options: int
    ) -> UrlFilter:
        """Write ``rules`` (``host``, ``path``, ``verdict``) to a folder in shared storage.

        A null or empty path matches every path; other paths get a leading ``/`` if it is missing.
        Rules without a valid host or verdict are ignored. If rules differ only in their verdict,
        block takes precedence. ``options`` are passed to ``DigestArray.build``.
        """
        valid_rules = rules.filter(
            f"host RLIKE '^[^/]+$' AND verdict IN ('{ALLOW}', '{BLOCK}')"
        )
        valid_rules = valid_rules.selectExpr(
            f"{urls.ascii_lower('host')} AS host",
            "regexp_replace(coalesce(path, ''), '^(?=[^/])', '/') AS path",
            "verdict",
        )
        entries = valid_rules.selectExpr("host || path AS key", "verdict").unionByName(
            valid_rules.selectExpr("host AS key", "length(path) AS length"),
            allowMissingColumns=True,
        )
        merged = aggregate(
            entries, ["key"], verdict="max(verdict)", lengths="collect_set(length)"
        )
        max_host_length = valid_rules.selectExpr(
            "coalesce(max(length(host)), 0)"
        ).first()[0]
        return cls(
            DigestArray.build(merged, folder, **options), max_host_length, default
        )

    def judge(self, pages: DataFrame) -> DataFrame:
        """Add each ``url``'s ``host`` and ``path``, the matching ``rule`` and the ``verdict``.

        A rule matches its host and all subdomains if its path is a prefix of the URL's path. The
        longest rule wins, with ties going to the longer host. A URL that is null or has no ``://``
        gets an empty host and path and matches no rule. URLs may be of any length. Each input row
        produces one output row, so empty input gives empty output. Existing columns with the same
        names are replaced.
        """
        parsed = with_columns(pages, host=urls.host("url"), path=urls.path("url"))
        address_expr = "make_valid_utf8(host || path)"
        return with_computed_columns(
            parsed, "rule string, verdict string", self._decide, address_expr
        )

    def _decide(self, addresses: pa.Array) -> Columns:
        parts = [address.partition("/") for address in addresses.to_pylist()]
        domains = {
            host: list(self._domains(host)) for host in {host for host, _, _ in parts}
        }
        prefix_lengths = self.rules.find(
            list(set().union(*domains.values())), "lengths"
        )
        candidates = [
            [
                domain + (slash + rest)[:length]
                for domain in domains[host]
                for length in prefix_lengths.get(domain, ())
            ]
            for host, slash, rest in parts
        ]
        verdicts = self.rules.find(list(set().union(*candidates)), "verdict")
        rules = [
            max(filter(verdicts.get, keys), key=len, default=None)
            for keys in candidates
        ]
        return {
            "rule": rules,
            "verdict": [verdicts.get(rule, self.default) for rule in rules],
        }

    def _domains(self, host: str) -> Iterator[str]:
        """Yield the host and its parent domains, longest first, skipping any too long to match."""
        if len(host) > self.longest_host:
            host = host[-self.longest_host - 1 :].partition(".")[2]
        while host:
            yield host
            host = host.partition(".")[2]
