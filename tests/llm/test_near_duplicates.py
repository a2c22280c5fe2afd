import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import (
    DOCS_SCHEMA,
    collect_multiset,
    lower,
    generate_text,
    split_words,
)
from veilspan.llm import prefix_filter, queries
from veilspan.llm.arrays import mix_bits
from veilspan.llm.bag_minhash import Bags
from veilspan.llm.near_duplicates import drop_near_duplicates, duplicate_classes


def count_shingles(text):
    words = split_words(lower(text or ""))
    return Counter(tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1)))


def brute_force_clusters(docs):
    bags = {n: count_shingles(text) for n, text in docs if n is not None}
    inverted_index = defaultdict(list)
    for n, bag in bags.items():
        for shingle in bag:
            inverted_index[shingle].append(n)
    overlaps = Counter()
    for shingle, ids in inverted_index.items():
        for a, b in combinations(ids, 2):
            overlaps[a, b] += min(bags[a][shingle], bags[b][shingle])
    clusters = {n: {n} for n in bags}
    sizes = {n: bag.total() for n, bag in bags.items()}
    for (a, b), overlap in overlaps.items():
        if 5 * overlap >= 4 * (sizes[a] + sizes[b] - overlap):
            merged = clusters[a] | clusters[b]
            clusters.update(dict.fromkeys(merged, merged))
    return Counter((n, None if n is None else min(clusters[n])) for n, _ in docs)


def apply_random_edits(text, rng, n_edits):
    words = text.split()
    for _ in range(n_edits):
        pos = rng.randrange(len(words))
        words[pos : pos + rng.randrange(2)] = [f"new{rng.random()}"] * rng.randrange(2)
    return " ".join(words)


@pytest.mark.parametrize(
    ("a", "b"),
    [
        ([1] * 40 + [0] * 10, [0] * 10 + [1] * 40),
        ([3], [4]),
        ([1000, 1], [700, 300]),
        ([5, 1, 9, 2, 0, 77], [6, 1, 3, 0, 4, 65]),
    ],
)
def test_signature_agreement_estimates_weighted_jaccard_similarity(a, b):
    a, b, trials = np.array(a), np.array(b), 200

    def compute_signatures(weights):
        shingles = mix_bits(np.arange(trials * len(weights)) + 1).reshape(trials, -1)[
            :, weights > 0
        ]
        offsets = np.arange(trials + 1) * shingles.shape[1]
        return Bags(
            shingles.ravel(), np.tile(weights[weights > 0], trials), offsets
        ).signatures(64)

    agreement = (compute_signatures(a) == compute_signatures(b)).mean(axis=1)
    similarity = np.minimum(a, b).sum() / np.maximum(a, b).sum()
    expected_std = np.sqrt(similarity * (1 - similarity) / 64)
    assert agreement.mean() == pytest.approx(
        similarity, abs=4 * expected_std / np.sqrt(trials)
    )
    assert agreement.std() == pytest.approx(expected_std, rel=0.2)


def test_signatures_are_independent_of_batching():
    texts = ["", "a", "x " * 99, generate_text(1, 300)]
    unbatched = [Bags.of(pa.array([text]), 5).signatures(125)[0] for text in texts]
    assert (Bags.of(pa.array(texts), 5).signatures(125) == unbatched).all()


def test_clusters_match_brute_force(spark, corpus_dir, texts):
    clusters_df = queries.near_duplicate_classes(spark, corpus_dir)
    assert collect_multiset(clusters_df, "doc_id", "class_id") == brute_force_clusters(
        texts
    )


def test_finds_all_duplicates_in_large_clusters_chains_and_boilerplate(
    frame, no_broadcasts, monkeypatch
):
    monkeypatch.setattr(prefix_filter, "PARTNERS_PER_INSTALMENT", 2)
    rng = random.Random(4)
    texts = [
        apply_random_edits(generate_text(1, 100), rng, rng.randrange(2, 6))
        for _ in range(120)
    ]
    texts += [
        f"{generate_text(2, 70)} {generate_text(100 + n, 4 + n % 25)}"
        for n in range(100)
    ]
    texts += [generate_text(3, 40)] * 100 + [generate_text(4, 80)]
    for _ in range(60):
        texts.append(apply_random_edits(texts[-1], rng, 1))
    texts += ["x " * n for n in (44, 54, 68)]
    rng.shuffle(texts)
    docs = list(enumerate(texts))
    assert collect_multiset(
        duplicate_classes(frame(docs, DOCS_SCHEMA))
    ) == brute_force_clusters(docs)


def test_shared_boilerplate_alone_yields_no_candidate_pairs(frame):
    docs_df = frame(
        [(n, f"{generate_text(0, 100)} {generate_text(n, 20)}") for n in range(1, 300)],
        DOCS_SCHEMA,
    )
    prefixes_df = prefix_filter.select_prefix_shingles(docs_df, 5, 0.8).selectExpr(
        "*", "doc_id AS class_id"
    )
    assert prefix_filter.CrossClassPairs(prefixes_df, 0.8).is_empty


def test_doc_id_with_two_texts_merges_their_clusters(frame):
    docs_df = frame(
        [(3, "first"), (5, "first"), (5, "second"), (7, "second"), (9, "third")],
        DOCS_SCHEMA,
    )
    assert collect_multiset(duplicate_classes(docs_df)) == {
        (3, 3): 1,
        (5, 3): 2,
        (7, 3): 1,
        (9, 9): 1,
    }


def test_deduplication_keeps_one_row_per_cluster(frame):
    text = generate_text(1, 100)
    expected = [
        (1, text, "a"),
        (4, None, "b"),
        (6, generate_text(2, 9), None),
        (None, text, "c"),
    ]
    duplicates = [
        (1, text, "a"),
        (2, text.upper(), "d"),
        (3, f"{text} more", "e"),
        (5, " ", "f"),
    ]
    docs_df = frame(
        duplicates + expected, "doc_id bigint, text string, class_id string"
    )
    assert collect_multiset(drop_near_duplicates(docs_df)) == Counter(expected)
