from collections import Counter

import numpy as np
import pytest

from tests.llm.corpus import DOCS_SCHEMA, fold, generate_text, read_rows
from veilspan.llm import queries
from veilspan.llm.quality_classifier import (
    QualityClassifier,
    TrainingConfig,
    fit_linear_svm,
    log_count_ratios,
)

LABELS_SCHEMA = "doc_id bigint, label int"


def test_held_out_recall_meets_per_class_thresholds(
    spark, corpus_dir, clean_dir, texts
):
    labels = {row["doc_id"]: row["quality"] for row in read_rows(clean_dir, "labels")}
    rows = queries.classifier_quality(spark, corpus_dir).collect()
    assert Counter(row.doc_id for row in rows) == Counter(doc_id for doc_id, _ in texts)
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5) for row in rows
    )
    assert all(bool(row.held_out) == (fold(row.doc_id, 3) == 1) for row in rows)
    for label, min_recall in ((0, 0.85), (1, 0.98)):
        class_rows = [
            row for row in rows if row.held_out and labels.get(row.doc_id) == label
        ]
        assert np.mean([row.predicted == label for row in class_rows]) >= min_recall


def test_held_out_labels_do_not_leak_into_training(spark, clean_dir, tmp_path):
    docs = queries.read_table(spark, clean_dir, "documents")
    flipped_label_sql = (
        f"IF({queries.in_fold_sql(1, 3)}, 1 - quality, quality) AS quality"
    )
    labels = queries.read_table(spark, clean_dir, "labels").selectExpr(
        "doc_id", flipped_label_sql
    )
    labels.write.parquet(str(tmp_path / "labels.parquet"))
    models = queries.fit_classifier(docs, clean_dir), queries.fit_classifier(
        docs, str(tmp_path)
    )
    assert (models[0].weights == models[1].weights).all()


def test_log_count_ratios_use_smoothed_class_frequencies():
    feature_indices = [np.array([0, 1]), np.array([0]), np.array([1, 2])]
    ratios = log_count_ratios(feature_indices, np.array([1, 1, -1]), smoothing=1)
    expected = np.log(np.array([3, 2, 1]) / 6) - np.log(np.array([1, 2, 2]) / 5)
    assert ratios[:4] == pytest.approx([*expected, 0])


def test_coordinate_descent_minimizes_primal_loss():
    rng = np.random.default_rng(0)
    features = rng.normal(size=(200, 4))
    features /= np.linalg.norm(features, axis=1, keepdims=True)
    labels = np.where(features @ [2, -1, 0, 1] + rng.normal(0.3, 0.5, 200) > 0, 1, -1)
    config = TrainingConfig(tolerance=1e-5, max_epochs=10_000)
    weights, intercept = fit_linear_svm(
        [np.arange(4)] * 200, list(features), labels, config
    )

    def primal_loss(params):
        return (
            params @ params / 2
            + np.maximum(1 - labels * (features @ params[:4] + params[4]), 0).sum()
        )

    fitted_params = np.append(weights[:4], intercept)
    assert all(
        primal_loss(fitted_params) <= primal_loss(fitted_params + step)
        for step in rng.normal(0, 0.01, (500, 5))
    )


@pytest.mark.parametrize("bound", [{"max_rows": 10}, {"max_bytes": 1500}])
def test_training_sample_respects_size_limits(frame, bound):
    docs = frame([(n, generate_text(n, 20)) for n in range(200)], DOCS_SCHEMA)
    labels = frame([(n, n % 2) for n in range(200)], LABELS_SCHEMA)
    model = QualityClassifier.fit(docs, labels, TrainingConfig(**bound))
    assert 0 < np.count_nonzero(model.ratios) < 12 * 4 * 20


@pytest.mark.parametrize(
    ("labels", "predicted"),
    [([], 1), ([(1, 0)], 0), ([(1, 1)], 1), ([(1, 0), (1, 1)], 1)],
)
def test_prediction_is_constant_without_both_classes(frame, labels, predicted):
    docs = frame([(1, "some words"), (2, None)], DOCS_SCHEMA)
    scored_df = QualityClassifier.fit(docs, frame(labels, LABELS_SCHEMA)).score(docs)
    assert [row.predicted for row in scored_df.collect()] == [predicted] * 2
