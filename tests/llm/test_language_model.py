import math
from collections import Counter, defaultdict

import pytest

from tests.llm.corpus import DOCS_SCHEMA, fold, lower, generate_text, split_words
from veilspan.llm import queries
from veilspan.llm.language_model import score_texts

END, START = ("end",), ("start",)


def tokenize(text):
    return [*split_words(lower(text)), END]


def extract_ngrams(text, order):
    padded = [START] * (order - 1) + tokenize(text)
    return [tuple(padded[i : i + order]) for i in range(len(padded) - order + 1)]


class Counts:
    def __init__(self, texts, order):
        full_ngrams = [ngram for text in texts for ngram in extract_ngrams(text, order)]
        self.ngrams = Counter(ngram[k:] for ngram in full_ngrams for k in range(order))
        self.contexts = Counter(
            ngram[k:-1] for ngram in full_ngrams for k in range(order)
        )

    def event(self, ngram, uniform_prob):
        """Return the bucket and probability estimates, from uniform to longest seen context."""
        suffixes = [
            ngram[k:] for k in reversed(range(len(ngram))) if self.contexts[ngram[k:-1]]
        ]
        bucket = len(suffixes), self.contexts[suffixes[-1][:-1]].bit_length()
        return bucket, [
            uniform_prob,
            *(self.ngrams[g] / self.contexts[g[:-1]] for g in suffixes),
        ]


def brute_force_scores(docs, order, without_own, tolerance=1e-3):
    retained_counts = Counts([text for n, text in docs if n % 5 > 1], order)
    pooled_counts = Counts([text for n, text in docs if n % 5], order)
    uniform_prob = 1 / (1 + sum(len(ngram) == 1 for ngram in pooled_counts.ngrams))
    deleted_ngrams = [
        ngram for n, text in docs if n % 5 == 1 for ngram in extract_ngrams(text, order)
    ]
    events = [retained_counts.event(ngram, uniform_prob) for ngram in deleted_ngrams]

    def weight_estimates(bucket, estimates):
        weights = [1 + expected_counts[bucket][k] for k in range(len(estimates))]
        return [weight / sum(weights) * p for weight, p in zip(weights, estimates)]

    expected_counts, prev_log_likelihood = defaultdict(Counter), -math.inf
    while True:
        new_counts = defaultdict(Counter)
        log_likelihood = 0
        for bucket, estimates in events:
            weighted = weight_estimates(bucket, estimates)
            new_counts[bucket].update(
                {k: p / sum(weighted) for k, p in enumerate(weighted)}
            )
            log_likelihood += math.log(sum(weighted)) / len(events)
        expected_counts = new_counts
        if log_likelihood - prev_log_likelihood < tolerance:
            break
        prev_log_likelihood = log_likelihood
    for doc_id, text in docs:
        if without_own:
            pooled_counts = Counts(
                [other for n, other in docs if n % 5 and n != doc_id], order
            )
        events = (
            pooled_counts.event(ngram, uniform_prob)
            for ngram in extract_ngrams(text, order)
        )
        yield doc_id, sum(math.log10(sum(weight_estimates(*event))) for event in events)


@pytest.mark.parametrize(("order", "without_own"), [(1, False), (3, False), (4, True)])
def test_scores_match_brute_force_across_blocks(frame, order, without_own):
    docs = [(n, generate_text(n % 150, n % 60, vocabulary=25)) for n in range(200)]
    docs += [(200, "Unseen words ONLY"), (201, "of the " * 300)]
    fold_filters = "doc_id % 5 > 0", "doc_id % 5 = 1"
    options = {"order": order, "without_own": without_own}
    scored_df = score_texts(
        frame(docs, DOCS_SCHEMA), *fold_filters, **options, block_bytes=2000
    )
    scores = {row.doc_id: row.score for row in scored_df.collect()}
    assert scores == pytest.approx(dict(brute_force_scores(docs, **options)), rel=1e-6)


def test_multilevel_counting_preserves_scores(frame):
    docs = [(n, generate_text(n % 150, n % 60, vocabulary=25)) for n in range(200)]
    docs += [(200, "Unseen words ONLY"), (201, "of the " * 300)]
    fold_filters = "doc_id % 5 > 0", "doc_id % 5 = 1"
    scored_df = score_texts(
        frame(docs, DOCS_SCHEMA),
        *fold_filters,
        order=2,
        block_bytes=2000,
        max_fan_out=3
    )
    scores = {row.doc_id: row.score for row in scored_df.collect()}
    assert scores == pytest.approx(dict(brute_force_scores(docs, 2, False)), rel=1e-6)


def test_unigram_columns_match_brute_force(spark, corpus_dir, texts):
    counts = Counter(
        token for n, text in texts if fold(n, 10) for token in tokenize(text)
    )
    smoothed_total = counts.total() + 0.1 * (len(counts) + 1)
    rows = queries.language_model_scores(spark, corpus_dir).collect()
    assert Counter(row.doc_id for row in rows) == Counter(n for n, _ in texts)
    text_by_id, total = dict(texts), counts.total()
    for row in rows:
        token_counts = [counts[token] for token in tokenize(text_by_id[row.doc_id])]
        assert bool(row.held_out) == (fold(row.doc_id, 10) == 0)
        assert row[2:5] == (len(token_counts), sum(map(bool, token_counts)), total)
        assert row.base_score == pytest.approx(
            sum(math.log10((c + 0.1) / smoothed_total) for c in token_counts)
        )
        assert -math.inf < row.score < 0
    held_out = [row for row in rows if row.held_out]
    assert sum(row.score for row in held_out) > sum(row.base_score for row in held_out)


def test_scores_are_zero_without_training_rows(frame):
    scored_df = score_texts(
        frame([(1, "a b"), (2, None)], DOCS_SCHEMA), training="false"
    )
    assert [(row.n_known, row.score) for row in scored_df.collect()] == [(0, 0), (0, 0)]


@pytest.mark.parametrize("deleted", ["true", "false"])
def test_handles_empty_retained_or_deleted_split(frame, deleted):
    scored_df = score_texts(frame([(1, "a b"), (2, "a")], DOCS_SCHEMA), deleted=deleted)
    assert all(-10 < row.score < 0 for row in scored_df.collect())
