"""Score texts with an n-gram model using deleted interpolation (Jelinek and Mercer, 1980).

A token's probability is a mixture of the uniform distribution and the maximum-likelihood estimate
of each order. A long context is more reliable the more often it was seen, so the weights are
bucketed by the longest context that occurs in training and the log2 of its count. The weights
maximize the likelihood of a held-out (deleted) split of the training texts, given the counts of
the retained split. The final estimates then use the counts of both splits.
"""

from __future__ import annotations

import math
import warnings

import numpy as np
from pyspark.sql import DataFrame

from veilspan.llm.arrays import run_sums
from veilspan.llm.ngram_counts import BLOCK_BYTES, CountedBlock, NgramCounts, Role
from veilspan.llm.tallies import MAX_FAN_OUT
from veilspan.llm.tasks import Columns
from veilspan.operators.frames import aggregate
from veilspan.sources import scratch

N_FREQUENCY_BUCKETS = 48
TEN_PERCENT_SAMPLE = "pmod(xxhash64(doc_id), 10) = 0"


@scratch.result_only
def score_texts(
    docs: DataFrame,
    training: str = "true",
    deleted: str = TEN_PERCENT_SAMPLE,
    order: int = 3,
    smoothing: float = 0.1,
    tolerance: float = 1e-3,
    without_own: bool = False,
    block_bytes: int = BLOCK_BYTES,
    max_fan_out: int = MAX_FAN_OUT,
) -> DataFrame:
    """Train a model on the rows matching the SQL predicate ``training``, and score all rows.

    ``deleted`` selects the training rows held out to fit the weights. Texts are split on ASCII
    whitespace, with A-Z lowercased and an end token appended, so a null or empty text has one
    token. Each output row has ``doc_id``, ``n_tokens``, ``n_known`` (tokens seen in training),
    ``train_tokens``, ``score`` (log10 of the text's probability), ``perplexity`` and, as a
    baseline, the ``unigram_score`` of a unigram model that adds ``smoothing`` to every count.

    Scores are biased in favor of the training texts. To filter those by perplexity, set
    ``without_own`` for leave-one-out scoring, which excludes each text's own counts.
    ``block_bytes`` and ``max_fan_out`` control how counting is distributed, never its result.

    Duplicate rows are each counted and scored. A predicate that evaluates to null, e.g. for a null
    id, is treated as false. Without training rows, every token is unknown and every score is 0.
    Long texts are not truncated, other columns are ignored, and empty input gives empty output.
    """
    role_sql = (
        f"IF({training}, IF({deleted}, {Role.DELETED}, {Role.RETAINED}), {Role.UNSEEN})"
    )
    counts = NgramCounts.of(docs, role_sql, order, block_bytes, max_fan_out)
    weights = fit_weights(counts, tolerance)
    n_outcomes = counts.vocabulary + 1
    train_tokens = counts.training_tokens

    def score_block(block: CountedBlock) -> Columns:
        buckets = _assign_buckets(block)
        unigram_counts = block.counts[0]
        n_tokens = np.diff(block.offsets)
        mixture_probs = weights[:, 0][buckets] / n_outcomes
        for n, estimate in enumerate(_estimate_probabilities(block), 1):
            mixture_probs += weights[:, n][buckets] * estimate
        unigram_probs = (unigram_counts + smoothing) / (
            train_tokens + smoothing * n_outcomes
        )
        scores = run_sums(np.log10(mixture_probs), block.offsets)
        return {
            "doc_id": block.doc_ids,
            "n_tokens": n_tokens,
            "n_known": run_sums(np.minimum(unigram_counts, 1), block.offsets),
            "train_tokens": np.full(len(scores), train_tokens),
            "unigram_score": run_sums(np.log10(unigram_probs), block.offsets),
            "score": scores,
            "perplexity": 10 ** (-scores / n_tokens),
        }

    schema = """doc_id bigint, n_tokens bigint, n_known bigint, train_tokens bigint,
        unigram_score double, score double, perplexity double"""
    return counts.map_all(schema, score_block, without_own)


def fit_weights(
    counts: NgramCounts, tolerance: float, max_iterations: int = 200
) -> np.ndarray:
    """Fit mixture weights per bucket and order (0 is uniform) by expectation-maximization.

    Each iteration runs one aggregation over the held-out tokens. Fitting stops when the per-token
    log-likelihood improves by less than ``tolerance``. Every valid order gets a pseudocount of
    one, so no weight drops to 0 and a bucket without held-out tokens gets equal weights.
    """
    orders = np.arange(counts.order + 1)
    pseudocounts = (orders <= np.repeat(orders, N_FREQUENCY_BUCKETS)[:, None]).astype(
        float
    )
    weights = pseudocounts / pseudocounts.sum(axis=1, keepdims=True)
    n_events = counts.n_tokens[Role.DELETED]
    if not n_events:
        return weights
    events_df = scratch.save(_held_out_events(counts))
    prev_log_likelihood = -math.inf
    for _ in range(max_iterations):
        expected_counts = pseudocounts.copy()
        log_likelihood = 0.0
        for row in sorted(
            _expectation_step(events_df, weights, 1 / (counts.vocabulary + 1)).collect()
        ):
            expected_counts[row.bucket] += row.credit
            log_likelihood += row.likelihood / n_events
        weights = expected_counts / expected_counts.sum(axis=1, keepdims=True)
        if log_likelihood - prev_log_likelihood < tolerance:
            return weights
        prev_log_likelihood = log_likelihood
    warnings.warn(
        f"mixture weights still moved after {max_iterations} steps", stacklevel=2
    )
    return weights


def _held_out_events(counts: NgramCounts) -> DataFrame:
    """Return each held-out token's bucket and estimates ``p1``, ``p2``, ... from retained texts."""

    def compute_events(block: CountedBlock) -> Columns:
        estimates = enumerate(_estimate_probabilities(block), 1)
        return {
            "bucket": _assign_buckets(block),
            **{f"p{n}": p.astype(np.float32) for n, p in estimates},
        }

    estimates_schema = ", ".join(f"p{n} float" for n in range(1, counts.order + 1))
    return counts.map_deleted(f"bucket int, {estimates_schema}", compute_events)


def _expectation_step(
    events_df: DataFrame, weights: np.ndarray, uniform_prob: float
) -> DataFrame:
    """Compute each bucket's log-likelihood and expected token count per order."""
    estimates = [f"{uniform_prob}D", *(f"p{n}" for n in range(1, weights.shape[1]))]
    components = {
        f"part{n}": f"array({', '.join(f'{w}D' for w in weights[:, n])})[bucket] * {estimate}"
        for n, estimate in enumerate(estimates)
    }
    weighted_df = events_df.selectExpr(
        "bucket", *(f"{sql} AS {name}" for name, sql in components.items())
    )
    mixture_df = weighted_df.selectExpr("*", f"{' + '.join(components)} AS mixed")
    expected_counts_sql = ", ".join(f"sum({name} / mixed)" for name in components)
    return aggregate(
        mixture_df,
        ["bucket"],
        likelihood="sum(ln(mixed))",
        credit=f"array({expected_counts_sql})",
    )


def _estimate_probabilities(block: CountedBlock) -> list[np.ndarray]:
    pairs = zip(block.counts, block.context_counts, strict=True)
    return [counts / np.maximum(context_counts, 1) for counts, context_counts in pairs]


def _assign_buckets(block: CountedBlock) -> np.ndarray:
    max_order = np.zeros(block.offsets[-1], np.int32)
    frequency = np.ones(block.offsets[-1])
    for context_counts in block.context_counts:
        seen = context_counts > 0
        max_order += seen
        np.copyto(frequency, context_counts, where=seen)
    return (
        max_order * N_FREQUENCY_BUCKETS
        + np.minimum(np.frexp(frequency)[1], N_FREQUENCY_BUCKETS)
        - 1
    )
