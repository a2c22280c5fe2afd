"""An NBSVM (naive Bayes SVM) text classifier (Wang and Manning, ACL 2012).

Each text is represented by binary hashed unigram and bigram features of words and word shapes.
Features are scaled by their log-count ratios between the two classes and L2-normalized, then a
linear model with hinge loss is fitted by dual coordinate descent (Hsieh et al., ICML 2008).
Training uses a bounded sample; scoring is a single pass with no shuffle.
"""

from __future__ import annotations

import warnings
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from veilspan.llm.arrays import changes, combine_hashes, mix_bits, run_ids, run_sums
from veilspan.llm.tasks import (
    SANITIZED_TEXT_SQL,
    Columns,
    iter_slices,
    with_computed_columns,
)
from veilspan.llm.words import Words
from veilspan.operators.frames import aggregate, with_columns
from veilspan.operators.skew import Lookup
from veilspan.sources import scratch

FEATURE_BITS = 20

# Sigmoid slope that maps a margin of +1 or -1 to a score of 0.95 or 0.05.
_SCORE_SLOPE = 3.0
_MAX_SHAPE_LENGTH = 15


def _build_byte_classes() -> np.ndarray:
    """Classify bytes as lowercase, uppercase, digit or non-ASCII; others each get their own class."""
    byte_classes = np.arange(256)
    for first, last in (b"az", b"AZ", b"09", b"\x80\xff"):
        byte_classes[first : last + 1] = first
    return byte_classes


_BYTE_CLASSES = _build_byte_classes()


@dataclass(frozen=True)
class TrainingConfig:
    """Sampling limits and hyperparameters for training.

    Training uses at most ``max_rows`` labelled texts totalling at most ``max_bytes``, sampled by
    id hash and never truncated. ``cost`` is the SVM C parameter (inverse regularization strength).
    """

    max_rows: int = 20_000
    max_bytes: int = 24 * 2**20
    cost: float = 1.0
    smoothing: float = 1.0
    tolerance: float = 0.1
    max_epochs: int = 200


@dataclass(frozen=True)
class QualityClassifier:
    """A fitted NBSVM model: a log-count ratio and weight per hashed feature, plus the intercept."""

    ratios: np.ndarray
    weights: np.ndarray
    intercept: float

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        config: TrainingConfig = TrainingConfig(),
    ) -> QualityClassifier:
        """Train on the texts in ``docs`` that have a ``label`` of 0 or 1 in ``labels``.

        Null ids, other label values and ids with conflicting labels are skipped, and rows are
        deduplicated. With one class, the model always predicts it; with none, every score is 0.5.
        """
        with scratch.scope():
            sample = _sample_labelled_docs(docs, labels, config)
        targets = 2 * sample["label"].to_numpy() - 1
        if len(set(targets)) < 2:
            zeros = np.zeros(2**FEATURE_BITS, np.float32)
            return cls(zeros, zeros, float(targets[0]) if len(targets) else 0.0)

        rows, texts = [], sample["text"].combine_chunks()
        for row_slice in iter_slices(texts):
            features, offsets = extract_text_features(texts[row_slice])
            rows += np.split(features.astype(np.int32), offsets[1:-1])
        ratios = log_count_ratios(rows, targets, config.smoothing)
        values = [ratios[row] / (np.linalg.norm(ratios[row]) or 1) for row in rows]
        weights, intercept = fit_linear_svm(rows, values, targets, config)
        return cls(ratios, weights.astype(np.float32), intercept)

    def score(self, docs: DataFrame) -> DataFrame:
        """Add ``score`` (0 to 1) and ``predicted`` (1 if the score is at least 0.5).

        The score depends only on the full text. Null, empty and blank texts get the same score.
        Each input row yields one output row, including duplicates and null ids, so empty input
        gives empty output. Existing columns with either name are replaced.
        """
        broadcast_terms = docs.sparkSession.sparkContext.broadcast(
            np.column_stack([self.ratios * self.weights, self.ratios**2])
        )
        intercept = self.intercept

        def score_batch(texts: pa.Array) -> Columns:
            features, offsets = extract_text_features(texts)
            terms = broadcast_terms.value.take(features, axis=0).astype(float)
            dot_products, sq_norms = (run_sums(column, offsets) for column in terms.T)
            margins = (
                dot_products / np.sqrt(np.where(sq_norms > 0, sq_norms, 1)) + intercept
            )
            return {"score": 1 / (1 + np.exp(-_SCORE_SLOPE * margins))}

        scored = with_computed_columns(docs, "score double", score_batch)
        return with_columns(scored, predicted="int(score >= 0.5)")

    def keep_accepted(self, docs: DataFrame) -> DataFrame:
        """Filter ``docs`` to the rows predicted as 1, leaving their columns unchanged."""
        scored = self.score(docs.selectExpr("text", "struct(*) AS doc"))
        return scored.filter("predicted = 1").select("doc.*")


def extract_text_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct feature indices as one flat array, with per-text offsets.

    A word shape encodes the classes of its first and last byte, its length, and whether it repeats
    the previous word. Shapes generalize patterns such as all caps or repetition to unseen words.
    Each text also gets a token for its log2 length bucket, so it has at least one feature.
    """
    words = Words.of(texts)
    data = np.frombuffer(words.data, np.uint8)
    text_ids = run_ids(words.counts)
    is_first_word = changes(text_ids)

    def lag(tokens: np.ndarray) -> np.ndarray:
        return np.where(is_first_word, 0, np.roll(tokens, 1))

    shapes = mix_bits(
        _BYTE_CLASSES[data[words.starts]] << 16
        | _BYTE_CLASSES[data[words.ends - 1]] << 8
        | np.minimum(words.ends - words.starts, _MAX_SHAPE_LENGTH) << 1
        | (words.hashes == lag(words.hashes))
    )
    length_hashes = mix_bits(~np.frexp(words.counts)[1].astype(np.int64))
    ngrams = [(np.arange(len(texts)), length_hashes)]
    for tokens in (words.hashes, shapes):
        ngrams += (text_ids, tokens), (text_ids, combine_hashes(lag(tokens), tokens))

    key_dtype = np.min_scalar_type(len(texts) << FEATURE_BITS)
    keys = np.concatenate(
        [
            ids.astype(key_dtype) << FEATURE_BITS
            | (hashes >> 64 - FEATURE_BITS).astype(key_dtype)
            for ids, hashes in ngrams
        ]
    )
    keys.sort()
    keys = keys[changes(keys)].astype(np.int64)
    offsets = np.searchsorted(keys, np.arange(len(texts) + 1) << FEATURE_BITS)
    return keys & 2**FEATURE_BITS - 1, offsets


def log_count_ratios(
    rows: list[np.ndarray], targets: np.ndarray, smoothing: float
) -> np.ndarray:
    """Compute each feature's smoothed positive-to-negative log-count ratio, or 0 if unseen."""
    counts = {target: np.zeros(2**FEATURE_BITS) for target in (1, -1)}
    for row, target in zip(rows, targets, strict=True):
        counts[target][row] += 1
    seen = counts[1] + counts[-1] > 0
    positive, negative = (counts[target][seen] + smoothing for target in (1, -1))
    ratios = np.zeros(2**FEATURE_BITS, np.float32)
    ratios[seen] = np.log(positive / positive.sum()) - np.log(negative / negative.sum())
    return ratios


def fit_linear_svm(
    rows: list[np.ndarray],
    values: list[np.ndarray],
    targets: np.ndarray,
    config: TrainingConfig,
) -> tuple[np.ndarray, float]:
    """Fit a linear SVM on L2-normalized sparse rows and return its weights and intercept.

    Each step maximizes the dual objective over one row's multiplier and updates the weights. Rows
    whose multiplier stays at a bound leave the active set until the rest converge (shrinking).
    """
    weights = np.zeros(2**FEATURE_BITS)
    intercept = 0.0
    alphas = [0.0] * len(rows)
    targets = targets.tolist()
    rng = np.random.default_rng(0)
    active = range(len(rows))
    for _ in range(config.max_epochs):
        max_violation, updated = 0.0, []
        for i in rng.permutation(active).tolist():
            row_weights = weights.take(rows[i])
            gradient = targets[i] * (float(row_weights @ values[i]) + intercept) - 1
            # Including the intercept's constant feature, each row has a squared norm of 2.
            new_alpha = min(max(alphas[i] - gradient / 2, 0.0), config.cost)
            if step := (new_alpha - alphas[i]) * targets[i]:
                weights.put(rows[i], row_weights + step * values[i])
                alphas[i], intercept = new_alpha, intercept + step
                max_violation = max(max_violation, abs(gradient))
                updated.append(i)
        if max_violation < config.tolerance and len(active) == len(rows):
            return weights, intercept
        active = updated if max_violation >= config.tolerance else range(len(rows))
    warnings.warn(
        f"the classifier still moved after {config.max_epochs} epochs", stacklevel=2
    )
    return weights, intercept


def _sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig
) -> pa.Table:
    label_bounds = aggregate(
        labels.filter("label IN (0, 1)"),
        ["doc_id"],
        label="int(min(label))",
        most="max(label)",
    )
    doc_ids = docs.select("doc_id").distinct()
    valid_labels = (
        label_bounds.filter("label = most").drop("most").join(doc_ids, "doc_id")
    )
    sampled_labels = Lookup.save(
        valid_labels.orderBy(F.xxhash64("doc_id")).limit(config.max_rows)
    )
    texts = sampled_labels.join(docs.select("doc_id", "text"), ["doc_id"]).selectExpr(
        "xxhash64(doc_id, text) AS draw", "label", f"{SANITIZED_TEXT_SQL} AS text"
    )
    sample = scratch.save(texts.distinct())

    sizes = sample.selectExpr("draw", "octet_length(text)").orderBy("draw")
    remaining_bytes, keys = config.max_bytes, []
    for key, n_bytes in sizes.limit(config.max_rows).collect():
        if n_bytes <= remaining_bytes:
            keys.append(key)
            remaining_bytes -= n_bytes
        elif remaining_bytes < config.max_bytes / 100:
            break  # Using up the remaining budget would bias the sample toward short texts.
    keys_df = docs.sparkSession.createDataFrame(
        pa.table({"draw": pa.array(keys, pa.int64())})
    )
    return (
        Lookup.measure(keys_df).join(sample, ["draw"], "semi").toArrow().sort_by("draw")
    )
