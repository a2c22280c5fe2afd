"""Prefix filtering to prune similarity join candidates without false negatives.

With shingles sorted by ascending frequency, two similar bags must share a shingle in their
prefixes: from the first shared shingle on, each needs enough left to reach the required overlap
(Xiao, Wang, Lin and Yu, "Efficient similarity joins for near duplicate detection", WWW 2008).
Many variants of the same text pass this filter, so they are pruned further with a parity bitmap in
which each shingle flips one bit. The Hamming distance between two bitmaps is a lower bound on the
number of shingles in which the bags differ.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame

from veilspan.llm.arrays import run_ids
from veilspan.llm.bag_minhash import Bags
from veilspan.llm.tasks import Columns, map_slices
from veilspan.operators.frames import aggregate
from veilspan.operators.skew import KeySkew, Lookup
from veilspan.sources import scratch

# Average number of candidates per prefix entry in one batch, which keeps the batch cost linear.
PARTNERS_PER_INSTALMENT = 32

_PARITY_WORDS = 8


def select_prefix_shingles(
    texts: DataFrame, shingle_words: int, threshold: float
) -> DataFrame:
    """Return each document's prefix: the shingles that could be the first shared with a match.

    Each row has ``doc_id``, the bag's ``size`` and ``parity`` bitmap, the ``shingle``, and the
    number of shingles ``remaining``, including that one. Documents with too many unshared
    shingles produce no rows.
    """

    def summarize_bags(batch: pa.RecordBatch) -> Columns:
        bags = Bags.of(batch["text"], shingle_words)
        return {
            "doc_id": batch["doc_id"],
            "bag": bags.fingerprints()[0].view("i8"),
            "size": bags.sizes,
            "parity": list(bags.parities(_PARITY_WORDS).view("i8")),
        }

    def explode_shingles(batch: pa.RecordBatch) -> Columns:
        bags = Bags.of(batch["text"], shingle_words)
        row_indices = run_ids(bags.sizes)
        return {
            "doc_id": batch["doc_id"].take(row_indices),
            "bag": bags.fingerprints()[0].view("i8")[row_indices],
            "shingle": bags.occurrences().view("i8"),
        }

    shingles = scratch.save(
        map_slices(texts, "doc_id bigint, bag bigint, shingle bigint", explode_shingles)
    )
    counts = aggregate(shingles, ["shingle"], n="count(*)").filter("n > 1")
    shared_shingles = KeySkew(shingles, ["shingle"]).join(shingles, counts, ["shingle"])
    # Shingles unique to one document sort first, so only shared shingles count as remaining.
    remaining_sql = (
        "row_number() OVER (PARTITION BY doc_id, bag ORDER BY n DESC, shingle DESC)"
    )
    ranked = shared_shingles.selectExpr(
        "doc_id", "bag", "shingle", f"{remaining_sql} AS remaining"
    )
    ddl = "doc_id bigint, bag bigint, size bigint, parity array<bigint>"
    enriched = ranked.join(
        map_slices(texts, ddl, summarize_bags), ["doc_id", "bag"]
    ).drop("bag")
    return scratch.save(enriched.filter(f"remaining >= {threshold}D * size - 1e-6"))


class CrossClassPairs:
    """Candidate pairs of documents from different clusters that share a prefix shingle.

    For each shingle, documents in the largest cluster are never paired with each other. The cost of
    a large cluster is thus its size times the number of documents outside it, not its size squared.
    """

    def __init__(self, prefixes: DataFrame, threshold: float) -> None:
        """``prefixes`` is the output of ``select_prefix_shingles`` with ``class_id`` added."""
        self._threshold = threshold
        # The smaller document in a pair needs at least the overlap required for an equal-size match.
        flagged = prefixes.selectExpr(
            "*", f"{self._suffices('remaining', 'size')} AS leads"
        )
        min_sizes = aggregate(
            flagged.filter("leads"), ["shingle"], least_size="min(size)"
        )
        eligible = Lookup.save(min_sizes).join(flagged, ["shingle"])
        eligible = scratch.save(
            eligible.filter(self._suffices("remaining", "least_size"))
        )

        groups = aggregate(
            aggregate(eligible, ["shingle", "class_id"], n="count(*)"),
            ["shingle"],
            largest_class="max(struct(n, class_id)).class_id",
            n_texts="sum(n)",
            n_outsiders="sum(n) - max(n)",
        )
        self._groups = Lookup.save(groups.filter("n_outsiders > 0"))
        self._entries = self._groups.join(eligible, ["shingle"]).selectExpr(
            *flagged.columns, "class_id != largest_class AS outsider"
        )

    @property
    def is_empty(self) -> bool:
        """Whether no prefix shingle is shared between clusters."""
        return self._groups.is_empty

    @property
    def affordable_share(self) -> float:
        """The fraction of pairs that fits in one batch; 1 or more if they all fit."""
        fraction_sql = f"{PARTNERS_PER_INSTALMENT} * sum(n_texts) / sum(double(n_texts) * n_outsiders)"
        return self._groups.table.selectExpr(fraction_sql).first()[0]

    def between(self, start: float, stop: float) -> DataFrame:
        """Return the pairs ``a``, ``b`` whose smaller document hashes into ``[start, stop)``.

        Hashes are normalized to the range 0 to 1.
        """
        hash_sql = "pmod(xxhash64(doc_id), 4294967296) / 4294967296"
        smaller = self._entries.filter(
            f"leads AND {hash_sql} >= {start}D AND {hash_sql} < {stop}D"
        )
        smaller = smaller.selectExpr(
            "shingle",
            "outsider AS meets_all",
            "doc_id AS a",
            "class_id AS class_a",
            "size AS size_a",
            "remaining AS remaining_a",
            *(f"parity[{word}] AS parity_{word}" for word in range(_PARITY_WORDS)),
        )
        larger = self._entries.selectExpr(
            "*", "explode(IF(outsider, array(true, false), array(true))) AS meets_all"
        )
        joined = Lookup.save(smaller).join(larger, ["shingle", "meets_all"])
        hamming_distance = " + ".join(
            f"bit_count(parity[{w}] ^ parity_{w})" for w in range(_PARITY_WORDS)
        )
        max_overlap = f"least(remaining, remaining_a, (size + size_a - ({hamming_distance})) div 2)"
        can_match = self._suffices(max_overlap, "size_a")
        is_ordered = "(size_a < size OR size_a = size AND a < doc_id)"
        pairs = joined.filter(f"class_a != class_id AND {is_ordered} AND {can_match}")
        return pairs.selectExpr("a", "doc_id AS b").distinct()

    def _suffices(self, overlap: str, other_size: str) -> str:
        """Return SQL testing if ``overlap`` meets the threshold against a bag of ``other_size``."""
        overlap_ratio = self._threshold / (1 + self._threshold)
        return f"{overlap} >= {overlap_ratio}D * (size + {other_size}) - 1e-6"
