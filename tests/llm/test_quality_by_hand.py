"""Compare Spark co-training with an in-memory NumPy reference implementation."""

from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F

from tabsift.llm.quality import (
    CALIBRATION_INTERVAL,
    LOSS_TOLERANCE,
    VIEWS,
    CoTraining,
    extract_document_features,
)
from tabsift.llm.quality_views import CATEGORY_BUCKETS, QUANTIZATION_SCALE
from tabsift.sources.parquet import read_table


def sigmoid(logits):
    return np.exp(-np.logaddexp(0, -logits))


def add_intercept(*columns):
    return np.column_stack([np.ones(len(columns[0])), *columns])


def fit_ridge_logistic(x, y, sample_weight=1.0, prior=0.0):
    weights = np.zeros(x.shape[1])
    for _ in range(60):
        p = sigmoid(x @ weights)
        hessian = (x.T * sample_weight * p * (1 - p)) @ x + np.eye(len(weights))
        weights -= (
            np.linalg.solve(hessian, x.T @ (sample_weight * (p - y)) + weights - prior)
            / 2
        )
    return weights


def build_feature_matrix(rows, view):
    numeric, buckets = (
        np.array([row[view][field] for row in rows]) for field in ("numbers", "buckets")
    )
    hashed = (
        buckets / QUANTIZATION_SCALE
        if view == "content"
        else np.eye(CATEGORY_BUCKETS)[buckets].sum(axis=1)
    )
    means = numeric.mean(axis=0).round(6)
    stds = numeric.std(axis=0).round(6)
    return add_intercept((numeric - means) / np.where(stds == 0, 1, stds), hashed)


def reference_co_training(rows, true_labels, trainer):
    """Return the per-view and combined probabilities, and the number of pseudo-labels each view received."""
    labeled_indices = sorted(
        (n for n, row in enumerate(rows) if row.id in true_labels),
        key=lambda n: true_labels[rows[n].id],
    )
    calibration_indices = labeled_indices[
        CALIBRATION_INTERVAL - 1 :: CALIBRATION_INTERVAL
    ]
    seed_labels = {
        n: true_labels[rows[n].id]
        for n in labeled_indices
        if n not in calibration_indices
    }
    calibration_labels = np.array(
        [true_labels[rows[n].id] for n in calibration_indices]
    )
    features = {view: build_feature_matrix(rows, view) for view in VIEWS}
    pseudo_labels = {view: {} for view in VIEWS}

    def fit_predict_logits(view):
        train_labels = seed_labels | pseudo_labels[view]
        sample_weight = np.array(
            [
                1 if n in seed_labels else trainer.pseudo_label_weight
                for n in train_labels
            ]
        )
        weights = fit_ridge_logistic(
            features[view][list(train_labels)],
            np.array(list(train_labels.values())),
            sample_weight,
        )
        margins = add_intercept(features[view] @ weights)
        return margins @ fit_ridge_logistic(
            margins[calibration_indices], calibration_labels, prior=np.array([0, 1])
        )

    def compute_log_loss(view):
        return -np.log(
            sigmoid(
                fit_predict_logits(view)[calibration_indices]
                * (2 * calibration_labels - 1)
            )
        ).sum()

    for _ in range(trainer.exchanges):
        probabilities = {view: sigmoid(fit_predict_logits(view)) for view in VIEWS}
        for teacher, student in (VIEWS, VIEWS[::-1]):
            previous_labels = dict(pseudo_labels[student])
            previous_loss = compute_log_loss(student)
            for n, probability in enumerate(probabilities[teacher]):
                if (
                    rows[n].id not in true_labels
                    and max(probability, 1 - probability) >= trainer.confidence
                ):
                    pseudo_labels[student].setdefault(n, int(probability > 0.5))
            if compute_log_loss(student) > previous_loss + LOSS_TOLERANCE:
                pseudo_labels[student] = previous_labels

    logits = [fit_predict_logits(view) for view in VIEWS]
    n_positive = sum(true_labels.values())
    independence_prior = np.array(
        [-np.log((n_positive + 1) / (len(true_labels) - n_positive + 1)), 1, 1]
    )
    combined = add_intercept(*logits) @ fit_ridge_logistic(
        add_intercept(*logits)[calibration_indices],
        calibration_labels,
        prior=independence_prior,
    )
    return sigmoid(np.column_stack([*logits, combined])), {
        view: len(pseudo_labels[view]) for view in VIEWS
    }


def test_co_training_matches_numpy_reference(spark, medium):
    features_df = extract_document_features(
        read_table(spark, medium.folder, "documents")
    )
    labels_df = read_table(spark, medium.folder, "labels")
    # The per-round limit covers every confident prediction, so sampling order only affects the calibration split.
    trainer = CoTraining(exchanges=2, per_exchange=100_000)
    rows = features_df.orderBy(
        F.pmod(F.xxhash64(F.xxhash64("id", *VIEWS)), F.lit(2**52))
    ).collect()
    expected, pseudo_label_counts = reference_co_training(
        rows, dict(labels_df.select("doc_id", "quality").collect()), trainer
    )

    model = replace(trainer.fit(features_df, labels_df), legibility=None)
    scores = (
        model.score(features_df)
        .toPandas()
        .set_index("id")
        .loc[[row.id for row in rows]]
    )
    assert (
        model.pseudo_labels == pseudo_label_counts
        and max(pseudo_label_counts.values()) > 0
    )
    assert scores[
        ["content_score", "metadata_score", "score"]
    ].to_numpy() == pytest.approx(expected, abs=1e-3)
