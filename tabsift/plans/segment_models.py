"""Supervised learning jobs that use the saved segments as a feature, as the target, or to fit per-segment models."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabsift.operators.classification import (
    MAX_DEPTH,
    MIN_LEAF_SHARE,
    TreeClassifier,
    TreeShape,
    accuracy,
    fit_per_group,
    predict_per_group,
)
from tabsift.operators.clustering import training_tables
from tabsift.operators.columns import split_features_and_target
from tabsift.operators.splitting import (
    SMALL_HOLDOUT_SPLIT,
    SPLIT,
    assign_splits,
    is_train,
)
from tabsift.plans import catalog
from tabsift.plans.customer_preparation import KEY
from tabsift.plans.segment_reports import segmented_customers
from tabsift.plans.segmentation import load_segment_model
from tabsift.plans.workspace import Workspace
from tabsift.runtime import run_in_parallel
from tabsift.sources.parquet import write_table, write_tables

TRANSPORTATION = "transportation"
# Customer attributes that are not used as clustering features.
OTHER_ATTRIBUTES = ("gender", TRANSPORTATION, "group_size", "hair_color")
RAW_TRANSPORTATION_FEATURES = (
    "gender",
    "age",
    "annual_income",
    "spending_score",
    "group_size",
    "hair_color",
)
TRANSPORTATION_FEATURES_WITH_SEGMENT = ("gender", "segment", "group_size", "hair_color")
TRANSPORTATION_FEATURES_WITHIN_SEGMENT = ("gender", "group_size", "hair_color")


def cluster_as_feature(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    model_path: str | None = None,
) -> DataFrame:
    """Build a training table for predicting transportation, with the segment replacing the clustering features.

    Writes ``X``, ``y`` and a baseline ``X_raw`` that has the clustering features instead of the segment.
    """
    customers = segmented_customers(spark, data_dir, model_path).withColumnRenamed(
        "segment", "cluster"
    )
    x, y = split_features_and_target(
        customers,
        TRANSPORTATION,
        KEY,
        ["gender", "cluster", "group_size", "hair_color"],
    )
    x_raw, _ = split_features_and_target(
        customers, TRANSPORTATION, KEY, RAW_TRANSPORTATION_FEATURES
    )
    write_tables(
        {"X": x, "y": y, "X_raw": x_raw},
        Workspace.of(spark, "cluster_as_feature", out_dir).folder,
    )
    return customers.select(*x.columns, F.col(TRANSPORTATION).alias("target"))


def cluster_as_target(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    model_path: str | None = None,
    features: Sequence[str] = OTHER_ATTRIBUTES,
) -> DataFrame:
    """Build a training table to predict the segment and write ``X`` and ``y``. Clustering features are not allowed."""
    training_df = training_tables.cluster_as_target(
        catalog.customers(spark, data_dir),
        load_segment_model(spark, model_path),
        KEY,
        features,
        "target",
    )
    x, y = split_features_and_target(training_df, "target", KEY)
    write_tables(
        {"X": x, "y": y}, Workspace.of(spark, "cluster_as_target", out_dir).folder
    )
    return training_df


def cluster_segments(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    model_path: str | None = None,
) -> DataFrame:
    """Write one table per segment, excluding the clustering features, and read them back as one DataFrame."""
    model = load_segment_model(spark, model_path)
    customers = catalog.customers(spark, data_dir).select(
        KEY, *OTHER_ATTRIBUTES, *model.features
    )
    path = Workspace.of(spark, "cluster_segments", out_dir).path("segments")
    written_df = training_tables.write_cluster_tables(customers, model, path, "segment")
    return written_df.select(KEY, "segment", *OTHER_ATTRIBUTES)


def transportation_classifier(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    model_path: str | None = None,
    max_depth: int = MAX_DEPTH,
    min_leaf_share: float = MIN_LEAF_SHARE,
) -> DataFrame:
    """Predict transportation from the raw features, and again with the segment replacing three of them.

    Writes the ``predictions`` of both decision trees and their ``accuracy`` per split.
    """
    df = _split_transportation_data(spark, data_dir, model_path)
    feature_sets = {
        "predicted_raw": RAW_TRANSPORTATION_FEATURES,
        "predicted_with_segment": TRANSPORTATION_FEATURES_WITH_SEGMENT,
    }
    train_df = df.filter(is_train())
    tree_params = TreeShape(max_depth, min_leaf_share)
    fit_tasks = [
        partial(TreeClassifier.fit, train_df, features, TRANSPORTATION, tree_params)
        for features in feature_sets.values()
    ]
    for prediction_col, classifier in zip(
        feature_sets, run_in_parallel(spark, fit_tasks), strict=True
    ):
        df = classifier.predict(df, prediction_col)
    workspace = Workspace.of(spark, "transportation_classifier", out_dir)
    predictions = df.select(KEY, "segment", TRANSPORTATION, SPLIT, *feature_sets)
    return _write_predictions(
        predictions, workspace, TRANSPORTATION, list(feature_sets), [SPLIT]
    )


def segment_classifier(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    model_path: str | None = None,
    max_depth: int = MAX_DEPTH,
    min_leaf_share: float = MIN_LEAF_SHARE,
) -> DataFrame:
    """Train a classifier to predict a customer's segment from attributes not used for clustering.

    Saves ``classifier.json`` for scoring new customers and writes the ``predictions`` and their ``accuracy`` per split.
    """
    workspace = Workspace.of(spark, "segment_classifier", out_dir)
    labelled_df = training_tables.cluster_as_target(
        catalog.customers(spark, data_dir),
        load_segment_model(spark, model_path),
        KEY,
        OTHER_ATTRIBUTES,
        "segment",
    )
    df = assign_splits(labelled_df, KEY, SMALL_HOLDOUT_SPLIT)
    tree_params = TreeShape(max_depth, min_leaf_share)
    classifier = TreeClassifier.fit(
        df.filter(is_train()), OTHER_ATTRIBUTES, "segment", tree_params
    )
    predictions = classifier.predict(df, "predicted_segment").select(
        KEY, "segment", SPLIT, "predicted_segment"
    )
    classifier.save(spark, workspace.path("classifier.json"))
    return _write_predictions(
        predictions, workspace, "segment", ["predicted_segment"], [SPLIT]
    )


def per_segment_models(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    model_path: str | None = None,
    max_depth: int = MAX_DEPTH,
    min_leaf_share: float = MIN_LEAF_SHARE,
) -> DataFrame:
    """Train a transportation classifier per segment and score each customer with their segment's model.

    Writes the ``predictions`` and their ``accuracy`` per segment and split.
    """
    prediction_col = "predicted_transportation"
    df = _split_transportation_data(spark, data_dir, model_path)
    tree_params = TreeShape(max_depth, min_leaf_share)
    classifiers = fit_per_group(
        df.filter(is_train()),
        "segment",
        TRANSPORTATION_FEATURES_WITHIN_SEGMENT,
        TRANSPORTATION,
        tree_params,
    )
    predictions = predict_per_group(df, "segment", classifiers, prediction_col).select(
        KEY, "segment", TRANSPORTATION, SPLIT, prediction_col
    )
    workspace = Workspace.of(spark, "per_segment_models", out_dir)
    return _write_predictions(
        predictions, workspace, TRANSPORTATION, [prediction_col], ["segment", SPLIT]
    )


def _split_transportation_data(
    spark: SparkSession, data_dir: str, model_path: str | None
) -> DataFrame:
    labelled_df = segmented_customers(spark, data_dir, model_path).filter(
        F.isnotnull(TRANSPORTATION)
    )
    return assign_splits(labelled_df, KEY, SMALL_HOLDOUT_SPLIT)


def _write_predictions(
    predictions: DataFrame,
    workspace: Workspace,
    target: str,
    prediction_cols: list[str],
    group_cols: list[str],
) -> DataFrame:
    written_df = write_table(predictions, workspace.path("predictions"))
    write_table(
        accuracy(written_df, target, prediction_cols, group_cols),
        workspace.path("accuracy"),
    )
    return written_df
