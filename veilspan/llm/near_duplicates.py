"""Cluster near-duplicate documents by the weighted Jaccard similarity of their word shingles.

Two documents share an edge if their shingle bags meet the similarity threshold, and a cluster is
a connected component. LSH banding of BagMinHash signatures buckets likely matches together, and
every edge is verified on the full bags. Buckets are never expanded into all pairs or truncated:

1. Documents with identical bags are deduplicated to one representative.
2. Each document is compared with the most central document it shares a bucket with. This resolves
   most buckets, meaning that all their documents end up in one cluster.
3. Documents in the remaining buckets go through a prefix filter, which has no false negatives and
   generates only cross-cluster pairs. Documents that only share boilerplate are pruned here.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from veilspan.llm.arrays import combine_hashes
from veilspan.llm.bag_minhash import Bags
from veilspan.llm.prefix_filter import CrossClassPairs, select_prefix_shingles
from veilspan.llm.tasks import SANITIZED_TEXT_SQL, Columns, map_slices
from veilspan.operators.components import connected_components
from veilspan.operators.frames import aggregate
from veilspan.operators.skew import KeySkew, Lookup
from veilspan.sources import scratch

_FINGERPRINT_COLUMNS = ["digest_a", "digest_b"]


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity and LSH settings for near-duplicate detection.

    A pair with similarity s shares no bucket with probability ``(1 - s**band_size) ** n_bands``.
    With the defaults, that is 5e-5 at the threshold and 2e-10 at 0.9.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    n_bands: int = 25
    band_size: int = 5


@scratch.result_only
def duplicate_classes(
    docs: DataFrame, likeness: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return each row's ``doc_id`` and ``class_id``, the minimum ID in its cluster.

    Words are split on ASCII whitespace, with A-Z lowercased. A text shorter than one shingle
    matches only texts with the same words, so null, empty and blank texts form one cluster. Rows
    with the same ID are treated as one document. A row with a null ID is never compared and has
    no cluster. The similarity threshold is inclusive. Long texts are compared in full, other
    columns are ignored, and empty input produces empty output.
    """
    texts = docs.selectExpr("bigint(doc_id) AS doc_id", f"{SANITIZED_TEXT_SQL} AS text")
    members = _with_representatives(scratch.save(_sketch(texts, likeness)))
    candidates = Lookup.save(
        _find_candidates(members.filter("doc_id = representative"))
    )
    candidate_texts = candidates.view("doc_id").join(texts, ["doc_id"], "semi")
    verifier = _PairVerifier(scratch.save(candidate_texts.distinct()), likeness)

    edges = verifier.links(_pair_with_centres(candidates.table)).table
    clusters = _Clusters.of(edges.unionByName(_links_by_id(members)))
    unresolved = _find_cross_cluster_candidates(candidates.table, clusters)
    if not unresolved.is_empty:
        clusters = _merge_clusters(
            unresolved.join(verifier.texts, ["doc_id"]), clusters, verifier
        )
    labeled = clusters.label(
        members.select("doc_id", "representative"), "representative"
    )
    return labeled.select("doc_id", "class_id")


def drop_near_duplicates(
    docs: DataFrame, likeness: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one row with the minimum ID per cluster, plus all rows with a null ID, unchanged."""
    clusters = duplicate_classes(docs, likeness).filter("doc_id IS NOT NULL")
    id_stats = aggregate(
        clusters, ["doc_id"], leads="max(class_id) = doc_id", n_rows="count(*)"
    )
    duplicate_ids = Lookup.save(
        id_stats.filter("NOT leads OR n_rows > 1").drop("n_rows")
    )
    rows = docs.selectExpr("doc_id", "struct(*) AS doc")
    deduplicated = duplicate_ids.join(rows, ["doc_id"], "anti")
    repeated_ids = Lookup.measure(duplicate_ids.table.filter("leads"))
    if not repeated_ids.is_empty:
        repeated_rows = repeated_ids.join(rows, ["doc_id"], "semi")
        deduplicated = deduplicated.unionByName(
            aggregate(repeated_rows, ["doc_id"], doc="min_by(doc, to_json(doc))")
        )
    return deduplicated.select("doc.*")


@dataclass(frozen=True)
class _PairVerifier:
    """Verifies candidate pairs by comparing their full texts."""

    texts: DataFrame
    likeness: SimilarityConfig

    def links(self, pairs: DataFrame) -> Lookup:
        """Return the pairs ``a``, ``b`` that meet the similarity threshold."""
        likeness = self.likeness

        def verify_batch(batch: pa.RecordBatch) -> Columns:
            a, b = (
                Bags.of(batch[f"text_{side}"], likeness.shingle_words) for side in "ab"
            )
            is_similar = pa.array(a.similarities(b) >= likeness.threshold)
            return {side: batch[side].filter(is_similar) for side in "ab"}

        saved_pairs = Lookup.save(pairs)
        joined = saved_pairs.table
        for side in "ab":
            texts = self.texts.selectExpr(f"doc_id AS {side}", f"text AS text_{side}")
            paired_texts = saved_pairs.view(side).join(texts, [side], "semi")
            joined = KeySkew(saved_pairs.table, [side]).join(
                joined, paired_texts, [side]
            )
        return Lookup.save(
            map_slices(joined, "a bigint, b bigint", verify_batch, by="text_a")
        )


@dataclass(frozen=True)
class _Clusters:
    """The edges found so far and the cluster label of each document they connect."""

    links: DataFrame
    labels: Lookup

    @classmethod
    def of(cls, edges: DataFrame) -> _Clusters:
        return cls(edges, Lookup.save(connected_components(edges).drop("size")))

    def merged_by(self, new_edges: Lookup) -> _Clusters:
        return (
            self
            if new_edges.is_empty
            else _Clusters.of(self.links.unionByName(new_edges.table))
        )

    def label(self, df: DataFrame, id_column: str = "doc_id") -> DataFrame:
        """Add the ``class_id`` of the document identified by ``id_column``."""
        joined = self.labels.view(f"vertex AS {id_column}", "component").join(
            df, [id_column], "left"
        )
        return joined.selectExpr(
            *df.columns, f"coalesce(component, {id_column}) AS class_id"
        )


def _sketch(texts: DataFrame, likeness: SimilarityConfig) -> DataFrame:
    """Compute each document's fingerprint and its LSH ``buckets``, one per band."""

    def sketch_batch(batch: pa.RecordBatch) -> Columns:
        bags = Bags.of(batch["text"], likeness.shingle_words)
        n_hashes = likeness.n_bands * likeness.band_size
        positional_hashes = combine_hashes(
            bags.signatures(n_hashes), np.arange(n_hashes)
        ).view(np.int64)
        buckets = positional_hashes.reshape(-1, likeness.band_size).sum(axis=1)
        offsets = np.arange(len(batch) + 1, dtype=np.int32) * likeness.n_bands
        digests = (digest.view(np.int64) for digest in bags.fingerprints())
        return {
            "doc_id": batch["doc_id"],
            "buckets": pa.ListArray.from_arrays(offsets, buckets),
            **dict(zip(_FINGERPRINT_COLUMNS, digests, strict=True)),
        }

    ddl = "doc_id bigint, digest_a bigint, digest_b bigint, buckets array<bigint>"
    return map_slices(texts, ddl, sketch_batch)


def _with_representatives(sketches: DataFrame) -> DataFrame:
    """Add ``representative``, the minimum ID among documents with an identical bag."""
    bags = aggregate(
        sketches, _FINGERPRINT_COLUMNS, first_id="min(doc_id)", n="count(*)"
    )
    joined = Lookup.save(bags.filter("n > 1").drop("n")).join(
        sketches, _FINGERPRINT_COLUMNS, "left"
    )
    representative_sql = "IF(doc_id IS NULL, NULL, coalesce(first_id, doc_id))"
    return joined.selectExpr(
        "doc_id", "buckets", f"{representative_sql} AS representative"
    )


def _links_by_id(members: DataFrame) -> DataFrame:
    """Build edges from each repeated ID to the representatives of all its texts."""
    id_counts = aggregate(
        members.filter("doc_id IS NOT NULL"), ["doc_id"], n="count(*)"
    )
    repeated_rows = Lookup.save(id_counts.filter("n > 1")).restrict(members, "doc_id")
    return repeated_rows.selectExpr("doc_id AS a", "representative AS b")


def _find_candidates(sketches: DataFrame) -> DataFrame:
    """Return documents with shared ``buckets``; ``centrality`` is those buckets' total size."""
    entries = sketches.selectExpr("doc_id", "explode(buckets) AS bucket")
    shared_buckets = Lookup.save(
        aggregate(entries, ["bucket"], n="count(*)").filter("n > 1")
    )
    return aggregate(
        shared_buckets.join(entries, ["bucket"]),
        ["doc_id"],
        buckets="collect_set(bucket)",
        centrality="sum(n)",
    )


def _pair_with_centres(candidates: DataFrame) -> DataFrame:
    """Pair each document with the most central one across its buckets, excluding self-pairs."""
    entries = candidates.selectExpr(
        "doc_id", "centrality", "explode(buckets) AS bucket"
    )
    most_central = aggregate(
        entries, ["bucket"], best="max(struct(centrality, doc_id))"
    )
    centres = most_central.selectExpr(
        "bucket", "best.centrality AS pull", "best.doc_id AS centre"
    )
    with_centres = Lookup.save(centres).join(entries, ["bucket"])
    return aggregate(
        with_centres, ["doc_id AS a"], b="max(struct(pull, centre)).centre"
    ).filter("a != b")


def _find_cross_cluster_candidates(
    candidates: DataFrame, clusters: _Clusters
) -> Lookup:
    """Return the IDs of documents that share a bucket with a document from another cluster."""
    entries = clusters.label(candidates).selectExpr(
        "doc_id", "class_id", "explode(buckets) bucket"
    )
    buckets = aggregate(entries, ["bucket"], mixed="min(class_id) != max(class_id)")
    mixed_buckets = Lookup.save(buckets.filter("mixed").drop("mixed"))
    return Lookup.save(
        mixed_buckets.join(entries, ["bucket"], "semi").select("doc_id").distinct()
    )


def _merge_clusters(
    texts: DataFrame, clusters: _Clusters, verifier: _PairVerifier
) -> _Clusters:
    """Merge all clusters that are connected by a similar pair in ``texts``.

    Large sets of pairs are processed in batches of increasing size, because the edges found in
    one batch merge clusters and so eliminate most pairs from the next.
    """
    likeness = verifier.likeness
    prefixes = select_prefix_shingles(texts, likeness.shingle_words, likeness.threshold)
    progress = 0.0
    while progress < 1:
        pairs = CrossClassPairs(clusters.label(prefixes), likeness.threshold)
        if pairs.is_empty:
            break
        start = progress
        progress = progress + max(progress, pairs.affordable_share)
        clusters = clusters.merged_by(verifier.links(pairs.between(start, progress)))
    return clusters
