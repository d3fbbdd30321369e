"""Score document quality by co-training (Blum and Mitchell, 1998).

One classifier uses content features, the other only page metadata. In each round, both score all unlabelled
documents and pass a sample of high-confidence pseudo-labels to the other. Both are then calibrated on held-out
labels, and their log odds are combined. A weak view can be confidently wrong, so a classifier rejects a batch
of pseudo-labels if training on it would increase the held-out loss by more than a tolerance.

Labelled data rarely includes gibberish formatted like prose. A separate legibility classifier therefore learns to
distinguish good documents from copies with most of their character trigrams shuffled, and caps the quality score.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabsift.functions.names import column
from tabsift.functions.values import typed_literal
from tabsift.llm.logistic import fit_logistic, sigmoid, with_intercept
from tabsift.llm.quality_views import (
    CATEGORY_BUCKETS,
    QUANTIZATION_SCALE,
    TRIGRAM_BUCKETS,
    WORD_BUCKETS,
    category_buckets,
    content_features,
    layout_features,
    ngram_features,
)
from tabsift.llm.rows import binary_labels, draw
from tabsift.llm.saving import JsonSerializable
from tabsift.llm.text import sanitize_text
from tabsift.operators.joins import lookup_join
from tabsift.runtime import stage

VIEWS = ("content", "metadata")
# Every Nth labelled document is held out for calibration.
CALIBRATION_INTERVAL = 4
# Allowed increase in total held-out log loss, since that set cannot show gains on kinds of junk it does not contain.
LOSS_TOLERANCE = 0.1
# Fraction of trigrams left unshuffled, since gibberish may still contain the most common words.
LEGIBLE_SHARE = 0.25
# Texts with fewer non-empty trigram buckets (about ten words) are too short for the legibility check.
MIN_TRIGRAM_BUCKETS = 48

_BUCKETS = {"content": TRIGRAM_BUCKETS + WORD_BUCKETS, "metadata": CATEGORY_BUCKETS}


def extract_document_features(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    categorical_cols: Sequence[str] = ("source", "lang"),
) -> DataFrame:
    """Return the ``id`` and both feature views of each row, materialized so that the texts are read only once.

    ``categorical_cols`` names the page metadata columns. Each view has ``numbers`` and hashed ``buckets``:
    quantized n-gram frequencies for the content view, and category bucket indices for the metadata view.
    Null text is treated as empty, long text is not truncated, and a null category is a distinct value. Duplicate
    rows and null ids are preserved, other columns are ignored regardless of name, and empty input gives empty output.
    """

    def build_view(numeric_features: Column, buckets: Column) -> Column:
        return F.struct(
            numeric_features.cast("array<float>").alias("numbers"),
            buckets.alias("buckets"),
        )

    content = build_view(
        content_features(sanitize_text(text)), ngram_features(sanitize_text(text))
    )
    metadata = build_view(
        layout_features(sanitize_text(text)),
        category_buckets([column(c) for c in categorical_cols]),
    )
    return stage(
        docs.select(
            column(key).alias("id"),
            content.alias("content"),
            metadata.alias("metadata"),
        )
    )


@dataclass(frozen=True)
class QualityModel(JsonSerializable):
    """Calibrated weights for each view (intercept, numeric features, buckets) and the weights that combine the views.

    ``legibility`` holds an intercept and one weight per trigram bucket, or None if it was not fitted.
    """

    views: dict[str, list[float]]
    combination: list[float]
    pseudo_labels: dict[str, int]
    legibility: list[float] | None = None

    def score(self, features_df: DataFrame) -> DataFrame:
        """Return each row's ``id`` and quality probabilities: ``score``, ``content_score`` and ``metadata_score``."""
        logit_cap = (
            F.lit(None)
            if self.legibility is None
            else _legibility_log_odds(self.legibility)
        )
        view_logits = (_log_odds(view, self.views[view]).alias(view) for view in VIEWS)
        logits_df = features_df.select("id", logit_cap.alias("ceiling"), *view_logits)
        intercept, *view_weights = self.combination
        combined = sum(
            (weight * F.col(view) for view, weight in zip(VIEWS, view_weights)),
            F.lit(intercept),
        )
        return logits_df.select(
            "id",
            sigmoid(F.least(combined, "ceiling")).alias("score"),
            sigmoid(F.least("content", "ceiling")).alias("content_score"),
            sigmoid(F.col("metadata")).alias("metadata_score"),
        )


@dataclass(frozen=True)
class CoTraining:
    """Trains on a deterministic sample of at most ``max_labelled`` labelled documents, plus pseudo-labels.

    Training runs for ``exchanges`` rounds. In each, a view pseudo-labels at most ``per_exchange`` documents
    predicted with probability at least ``confidence``, matching the class balance of the true labels. Their
    sample weight is ``pseudo_label_weight``, relative to 1 for a labelled document. The legibility classifier
    is trained on at most ``max_legible`` positive documents from the sample.
    """

    exchanges: int = 3
    per_exchange: int = 1000
    confidence: float = 0.95
    pseudo_label_weight: float = 0.2
    max_labelled: int = 20_000
    max_legible: int = 2000

    def fit(
        self,
        features_df: DataFrame,
        labels: DataFrame,
        key: str = "doc_id",
        label: str = "quality",
    ) -> QualityModel:
        """Fit a model on the output of :func:`extract_document_features` and binary labels (1 means good).

        Null and conflicting labels are ignored. Unless both classes are present, every document gets the same
        score: the smoothed positive rate, which is 0.5 when there are no labels.
        """
        corpus_df = lookup_join(
            features_df, binary_labels(labels, key, label), "id", "left"
        )
        corpus_df = stage(
            corpus_df.select(F.xxhash64("id", *VIEWS).alias("ticket"), *VIEWS, "label")
        )
        (labelled,) = draw(
            corpus_df.filter("label IS NOT NULL"), "ticket", [self.max_labelled]
        )
        num_positive = int(_labels(labelled).sum())
        prior_logit = float(
            np.log((num_positive + 1) / (len(labelled) - num_positive + 1))
        )
        if num_positive in (0, len(labelled)):
            constant_views = {
                view: [prior_logit, *[0.0] * _BUCKETS[view]] for view in VIEWS
            }
            return QualityModel(
                constant_views, [prior_logit, 0.0, 0.0], dict.fromkeys(VIEWS, 0)
            )

        by_label = labelled.sort_by("label")
        is_holdout = np.arange(1, len(labelled) + 1) % CALIBRATION_INTERVAL == 0
        train = by_label.filter(~is_holdout)
        calibration = by_label.filter(is_holdout)
        learners = {
            view: _Learner(
                view, features_df, train, calibration, self.pseudo_label_weight
            )
            for view in VIEWS
        }
        for iteration in range(self.exchanges):
            batches = self._confident(
                corpus_df.filter("label IS NULL"),
                learners,
                iteration,
                num_positive / len(labelled),
            )
            for teacher, student in zip(VIEWS, reversed(VIEWS)):
                learners[student].learn(batches[teacher])

        logits = with_intercept(
            *(learners[view].log_odds(calibration) for view in VIEWS)
        )
        # The prior assumes independent views; the fit deviates from it only as far as the labels support.
        combination = fit_logistic(
            logits, _labels(calibration), prior=np.array([-prior_logit, 1, 1])
        )
        weights = {view: learner.weights.tolist() for view, learner in learners.items()}
        pseudo_label_counts = {
            view: learner.pseudo_labels for view, learner in learners.items()
        }
        legibility = _fit_legibility(
            labelled.filter(_labels(labelled) == 1).slice(0, self.max_legible)
        )
        return QualityModel(
            weights, combination.tolist(), pseudo_label_counts, legibility
        )

    def _confident(
        self,
        unlabelled_df: DataFrame,
        learners: dict[str, "_Learner"],
        iteration: int,
        positive_rate: float,
    ) -> dict[str, pa.Table]:
        """Sample each view's high-confidence documents, with their pseudo-labels."""
        strata = []
        for i, view in enumerate(VIEWS):
            score = sigmoid(_log_odds(view, learners[view].weights.tolist()))
            strata.append(
                2 * i
                + F.when(score >= self.confidence, 1).when(
                    score <= 1 - self.confidence, 0
                )
            )
        pseudo_df = unlabelled_df.withColumn(
            "verdict", F.explode(F.array(*strata))
        ).filter("verdict IS NOT NULL")
        pseudo_df = pseudo_df.withColumns(
            {
                "label": F.col("verdict") % 2,
                "lot": F.xxhash64("ticket", F.lit(iteration)),
            }
        )
        num_positive = round(self.per_exchange * positive_rate)
        samples = draw(
            pseudo_df,
            "lot",
            [self.per_exchange - num_positive, num_positive] * len(VIEWS),
            "verdict",
        )
        return dict(zip(VIEWS, map(pa.concat_tables, batched(samples, 2))))


class _Learner:
    """Classifier for a single view. ``weights`` are calibrated and apply to the unstandardised features."""

    def __init__(
        self,
        view: str,
        corpus_df: DataFrame,
        train: pa.Table,
        calibration: pa.Table,
        pseudo_weight: float,
    ):
        self._view = view
        self._calibration = calibration
        self._pseudo_weight = pseudo_weight
        self._features = self._matrix(train)
        self._targets = _labels(train)
        self._importance = np.ones(len(train))
        self._tickets = np.empty(0, np.int64)
        self._standardise = self._standardising_matrix(corpus_df)
        self.weights = self._fit(self._features, self._targets, self._importance)

    @property
    def pseudo_labels(self) -> int:
        return len(self._tickets)

    def log_odds(self, table: pa.Table) -> np.ndarray:
        return self._matrix(table) @ self.weights

    def learn(self, pseudo_labelled: pa.Table) -> None:
        """Refit with the new pseudo-labels, rejecting them if calibration loss rises by over ``LOSS_TOLERANCE``."""
        new_rows = pseudo_labelled.filter(
            ~np.isin(pseudo_labelled["ticket"].to_numpy(), self._tickets)
        )
        features = np.vstack([self._features, self._matrix(new_rows)])
        targets = np.concatenate([self._targets, _labels(new_rows)])
        sample_weights = np.concatenate(
            [self._importance, np.full(len(new_rows), self._pseudo_weight)]
        )
        weights = self._fit(features, targets, sample_weights)
        if self._loss(weights) <= self._loss(self.weights) + LOSS_TOLERANCE:
            self._features, self._targets, self._importance, self.weights = (
                features,
                targets,
                sample_weights,
                weights,
            )
            self._tickets = np.concatenate(
                [self._tickets, new_rows["ticket"].to_numpy()]
            )

    def _loss(self, weights: np.ndarray) -> float:
        logits = self._matrix(self._calibration) @ weights
        return float(
            np.sum(np.logaddexp(0, logits) - _labels(self._calibration) * logits)
        )

    def _fit(
        self, features: np.ndarray, targets: np.ndarray, sample_weights: np.ndarray
    ) -> np.ndarray:
        raw_weights = self._standardise @ fit_logistic(
            features @ self._standardise, targets, sample_weights
        )
        margins = with_intercept(self._matrix(self._calibration) @ raw_weights)
        shift, scale = fit_logistic(
            margins, _labels(self._calibration), prior=np.array([0, 1])
        )
        weights = scale * raw_weights
        weights[0] += shift
        return weights

    def _matrix(self, table: pa.Table) -> np.ndarray:
        if len(table) == 0:
            return self._features[:0]
        fields = table[self._view].combine_chunks().flatten()
        numeric_features, buckets = (
            field.flatten().to_numpy().reshape(len(table), -1) for field in fields
        )
        if self._view == "content":
            return with_intercept(numeric_features, buckets / QUANTIZATION_SCALE)
        indicators = np.zeros((len(table), CATEGORY_BUCKETS))
        np.add.at(indicators, (np.arange(len(table))[:, None], buckets), 1)
        return with_intercept(numeric_features, indicators)

    def _standardising_matrix(self, corpus_df: DataFrame) -> np.ndarray:
        """Return the matrix that scales each numeric feature to zero mean and unit variance over the corpus."""
        matrix = np.eye(self._features.shape[1])
        indices = np.arange(1, len(matrix) - _BUCKETS[self._view])
        numeric_cols = [F.col(self._view)["numbers"][int(i) - 1] for i in indices]
        moments = corpus_df.agg(
            F.array(*map(F.avg, numeric_cols)),
            F.array(*map(F.stddev_pop, numeric_cols)),
        ).first()
        # Round because the last digits of a distributed sum depend on the partitioning.
        means, stddevs = np.round(moments, 6)
        stddevs[stddevs == 0] = 1
        matrix[indices, indices], matrix[0, indices] = 1 / stddevs, -means / stddevs
        return matrix


def _labels(table: pa.Table) -> np.ndarray:
    return table["label"].to_numpy().astype(float)


def _fit_legibility(positives: pa.Table) -> list[float]:
    buckets = (
        positives["content"].combine_chunks().field("buckets").flatten().to_numpy()
    )
    trigrams = (
        buckets.reshape(len(positives), -1)[:, :TRIGRAM_BUCKETS] / QUANTIZATION_SCALE
    )
    shuffled = np.random.default_rng(0).permuted(trigrams, axis=1)
    gibberish = np.sqrt(LEGIBLE_SHARE * trigrams**2 + (1 - LEGIBLE_SHARE) * shuffled**2)
    return fit_logistic(
        with_intercept(np.vstack([trigrams, gibberish])),
        np.repeat([1, 0], len(positives)),
    ).tolist()


def _legibility_log_odds(weights: list[float]) -> Column:
    trigrams = F.slice("content.buckets", 1, TRIGRAM_BUCKETS)
    has_enough_trigrams = (
        F.size(F.array_remove(trigrams, F.lit(0).cast("tinyint")))
        >= MIN_TRIGRAM_BUCKETS
    )
    return F.when(
        has_enough_trigrams, weights[0] + _weighted_bucket_sum(trigrams, weights[1:])
    )


def _log_odds(view: str, weights: list[float]) -> Column:
    (intercept, *coefs), bucket_weights = (
        weights[: -_BUCKETS[view]],
        weights[-_BUCKETS[view] :],
    )
    if view == "content":
        bucket_sum = _weighted_bucket_sum(F.col("content.buckets"), bucket_weights)
    else:
        category_weights = typed_literal(bucket_weights, "array<double>")
        bucket_sum = F.aggregate(
            "metadata.buckets",
            F.lit(0.0),
            lambda acc, bucket: acc + category_weights[bucket],
        )
    return sum(
        (F.col(view)["numbers"][i] * coef for i, coef in enumerate(coefs)),
        intercept + bucket_sum,
    )


def _weighted_bucket_sum(buckets: Column, weights: list[float]) -> Column:
    terms = F.zip_with(
        buckets,
        typed_literal(weights, "array<double>"),
        lambda value, weight: value * weight,
    )
    return (
        F.aggregate(terms, F.lit(0.0), lambda acc, term: acc + term)
        / QUANTIZATION_SCALE
    )
