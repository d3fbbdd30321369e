"""Test randomized and model-based customer jobs against brute-force reference results."""

import math
from itertools import combinations, product

import numpy as np
import pandas as pd
import pytest

from tabsift.operators.classification import TreeClassifier
from tabsift.operators.clustering import ClusterModel
from tabsift.operators.significance import chi_square_p_value
from tabsift.plans import (
    catalog,
    customer_preparation,
    segment_models,
    segment_reports,
    segmentation,
    streams,
)
from tabsift.plans.shared_sql import SEGMENTED_CUSTOMERS
from tests.checks import (
    assert_good_clustering,
    assert_same_rows,
    best_inertia,
    expected_holdout_sizes,
    run_lloyd_kmeans,
    min_max_scaled,
    expected_modelling_sizes,
    split_sizes,
    squared_distances,
)

FEATURES = ["age", "annual_income", "spending_score"]
CATEGORICAL_COLUMNS = ["gender", "transportation", "hair_color"]
SAVED_CENTRES = {
    "young_ballers": (32, 88, 80),
    "old_poor": (58, 44, 38),
    "young_spending_above": (25, 34, 68),
    "frugal": (46, 92, 18),
}
DOUBLE_AGE_WEIGHTS = np.array([2.0, 1.0, 1.0])


@pytest.fixture(scope="module")
def customers(awkward):
    return awkward.frame("FROM mall_customers ORDER BY customer_id").set_index(
        "customer_id"
    )


@pytest.fixture(scope="module")
def segmented(awkward):
    return awkward.frame(f"FROM {SEGMENTED_CUSTOMERS} ORDER BY customer_id").set_index(
        "customer_id"
    )


@pytest.fixture(scope="module")
def scaled_points(customers):
    return customers[FEATURES].dropna().apply(min_max_scaled).to_numpy()


def collect_by_customer(df, reference):
    rows = df.toPandas().set_index("customer_id").sort_index()
    assert rows.index.equals(reference.index)
    return rows


def expected_indicators(customers):
    dropped = {name: customers[name].dropna().min() for name in CATEGORICAL_COLUMNS}
    return [
        "|".join(
            f"{col}={level}"
            for col, level in zip(CATEGORICAL_COLUMNS, row)
            if level not in (None, dropped[col])
        )
        for row in customers[CATEGORICAL_COLUMNS].to_numpy()
    ]


def assert_converged_fit(row, points):
    sq_dists = squared_distances(points, row.centres)
    assert (row.point_count, row.inertia) == (
        len(points),
        pytest.approx(sq_dists.min(axis=1).sum()),
    )
    means = [
        points[sq_dists.argmin(axis=1) == cluster].mean(axis=0)
        for cluster in range(len(row.centres))
    ]
    np.testing.assert_allclose(row.centres, means, atol=0.004)


def assert_valid_predictions(
    rows, source, target, prediction_column, features, baseline_features
):
    """Assert that predictions depend only on the features and are about as accurate as a baseline, or better.

    The baseline predicts the most frequent training label in each group of `baseline_features`.
    """
    assert split_sizes(rows) == expected_holdout_sizes(len(rows), 0.05, 0.05)
    scored = source.assign(split=rows.split, guess=rows[prediction_column]).fillna(
        {"group_size": -1}
    )
    train = scored[scored.split == "train"]
    assert set(scored.guess) <= set(train[target])
    assert scored.groupby(list(features), dropna=False).guess.nunique().max() == 1
    baseline = (
        train.groupby(baseline_features)[target]
        .agg(lambda labels: labels.mode()[0])
        .rename("baseline")
    )
    scored = scored.join(baseline, on=baseline_features)
    for subset, tolerance in ((scored, 0.005), (scored[scored.split != "train"], 0.02)):
        assert (subset.guess == subset[target]).mean() >= (
            subset.baseline == subset[target]
        ).mean() - tolerance


def test_each_split_is_scaled_by_its_own_range(spark, awkward, customers, tmp_path):
    rows = collect_by_customer(
        customer_preparation.encode_split_scale(spark, awkward.folder, str(tmp_path)),
        customers,
    )
    assert split_sizes(rows) == expected_modelling_sizes(len(rows))
    assert list(rows.indicators) == expected_indicators(customers)
    np.testing.assert_array_equal(rows[FEATURES], customers[FEATURES])
    for name in ("age", "annual_income"):
        np.testing.assert_allclose(
            rows[f"{name}_scaled"],
            rows.groupby("split")[name].transform(min_max_scaled),
        )

    output_dir = tmp_path / "encode_split_scale"
    full, x, y = (
        pd.read_parquet(output_dir / name / "split=validate")
        for name in ("full", "X", "y")
    )
    assert list(y.columns) == ["customer_id", "spending_score"]
    assert list(x.columns) == [
        name for name in full.columns if name != "spending_score"
    ]
    assert len(full.columns) == 9 + sum(
        customers[name].nunique() - 1 for name in CATEGORICAL_COLUMNS
    )
    assert x.age.max() == 1 < full.age.max()
    shapes = pd.read_parquet(output_dir / "shapes").set_index("split")
    assert tuple(shapes.loc["validate"]) == full.shape


def test_only_train_is_scaled(spark, awkward, customers):
    rows = collect_by_customer(
        customer_preparation.encode_split_scale_train(spark, awkward.folder), customers
    )
    assert split_sizes(rows) == expected_modelling_sizes(len(rows))
    assert list(rows.indicators) == expected_indicators(customers)
    train_mask = rows.split == "train"
    for name in ("age", "annual_income"):
        expected = customers[name].mask(
            train_mask, min_max_scaled(customers[name], train_mask)
        )
        np.testing.assert_allclose(rows[name], expected)


def test_minmax_returns_both_train_fitted_and_per_split_scaling(
    spark, awkward, customers
):
    rows = collect_by_customer(
        customer_preparation.minmax_per_split(spark, awkward.folder), customers
    )
    for name in ("age", "annual_income"):
        np.testing.assert_allclose(
            rows[f"{name}_on_train"],
            min_max_scaled(customers[name], rows.split == "train"),
        )
        scaled_per_split = customers[name].groupby(rows.split).transform(min_max_scaled)
        np.testing.assert_allclose(rows[f"{name}_on_own_split"], scaled_per_split)


def test_split_shapes_for_each_scheme(spark, awkward, customers):
    shapes = customer_preparation.split_shapes(spark, awkward.folder).toPandas()
    row_counts = shapes.pivot(index="scheme", columns="split", values="row_count")[
        ["train", "validate", "test"]
    ]
    assert tuple(row_counts.loc["exploration"]) == expected_holdout_sizes(
        len(customers), 0.2, 0.25
    )
    assert tuple(row_counts.loc["modelling"]) == expected_modelling_sizes(
        len(customers)
    )
    assert tuple(row_counts.loc["small_holdout"]) == expected_holdout_sizes(
        len(customers), 0.05, 0.05
    )
    assert set(shapes.column_count) == {9}


def test_random_attributes_follow_their_distributions_and_are_independent(
    spark, awkward, customers
):
    rows = collect_by_customer(
        customer_preparation.random_attributes(spark, awkward.folder), customers
    )
    probs = {
        "drawn_transportation": {
            "personal_vehicle": 0.75,
            "walking": 0.05,
            "dropoff": 0.2,
        },
        "drawn_group_size": dict.fromkeys(range(1, 10), 1 / 9),
        "drawn_hair_color": dict.fromkeys(
            ["black", "brown", "blonde", "grey", "other"], 0.2
        ),
    }
    assert all(set(rows[name]) == set(probs[name]) for name in probs)
    for col_a, col_b in combinations(probs, 2):
        for a, b in product(probs[col_a], probs[col_b]):
            p = probs[col_a][a] * probs[col_b][b]
            observed = ((rows[col_a] == a) & (rows[col_b] == b)).sum()
            assert abs(observed - len(rows) * p) <= 4 * math.sqrt(
                len(rows) * p * (1 - p)
            )


def test_segments_are_fitted_on_train_named_and_saved(
    spark, awkward, customers, tmp_path
):
    rows = collect_by_customer(
        segmentation.segment_customers(spark, awkward.folder, str(tmp_path)), customers
    )
    train_mask = rows.split == "train"
    scaled_columns = [f"{name}_scaled" for name in FEATURES]
    assert split_sizes(rows) == expected_holdout_sizes(len(rows), 0.05, 0.05)
    np.testing.assert_allclose(
        rows[scaled_columns],
        customers[FEATURES].apply(min_max_scaled, fitted_on=train_mask),
    )
    assert_good_clustering(rows, scaled_columns, "cluster", 4, fitted=train_mask)

    clustered = rows.dropna(subset="cluster")
    assert (
        clustered.segment_size == clustered.groupby("segment").cluster.transform("size")
    ).all()
    _, income, spending = (
        means for _, means in clustered.groupby("segment")[FEATURES].mean().items()
    )
    assert min(spending.young_ballers, spending.young_spending_above) > max(
        spending.frugal, spending.old_poor
    )
    assert (
        income.young_ballers > income.young_spending_above
        and income.frugal > income.old_poor
    )

    model_path = str(tmp_path / "segment_customers/model.json")
    rescored = collect_by_customer(
        segment_reports.kmeans_assign(spark, awkward.folder, model_path), customers
    )
    assert rescored.segment[clustered.index].equals(clustered.segment)


def test_each_feature_pair_is_clustered_independently(spark, awkward, customers):
    rows = collect_by_customer(
        segmentation.customer_feature_clusters(spark, awkward.folder), customers
    )
    assert rows.is_train.sum() == expected_modelling_sizes(len(rows))[0]
    assert (rows.male == (customers.gender == "Male")).all()
    np.testing.assert_allclose(
        rows.age_scaled, min_max_scaled(customers.age.where(rows.is_train))
    )
    for pair, features in segmentation.FEATURE_PAIRS.items():
        assert_good_clustering(rows, list(features), f"cluster_{pair}", 3)


def test_kmeans_restarts_converge_and_best_is_flagged(spark, awkward, scaled_points):
    restarts = segmentation.kmeans_restarts(spark, awkward.folder).collect()
    assert [row.start_no for row in restarts] == list(range(10))
    for row in restarts:
        assert_converged_fit(row, scaled_points)
    (best,) = [row for row in restarts if row.is_best]
    assert best == min(restarts, key=lambda row: (row.inertia, row.start_no))
    assert best.inertia <= 1.001 * best_inertia(scaled_points, 4)


def test_elbow_curve_matches_independent_fits(spark, awkward, scaled_points):
    curve = segmentation.elbow_curve(spark, awkward.folder).collect()
    assert [(row.k, len(row.centres)) for row in curve] == [
        (k, k) for k in range(2, 12)
    ]
    for row in curve:
        assert_converged_fit(row, scaled_points)
        assert row.inertia <= 1.02 * best_inertia(scaled_points, row.k, fits=3)


def test_choose_cluster_count_selects_four_clusters(spark, small, tmp_path):
    metrics = (
        segmentation.choose_cluster_count(spark, small.folder, str(tmp_path))
        .toPandas()
        .set_index("k")
    )
    assert (
        list(metrics.index[metrics.is_chosen]) == [4] == [metrics.silhouette.idxmax()]
    )
    assert (
        ClusterModel.load(spark, str(tmp_path / "choose_cluster_count/model.json")).k
        == 4
    )
    assert set(pd.read_parquet(tmp_path / "choose_cluster_count/side_by_side").k) == {
        3,
        4,
        5,
    }


def test_kmeans_restarts_accepts_custom_features(spark, awkward, customers):
    features = ["annual_income", "age"]
    points = customers[features].dropna().apply(min_max_scaled).to_numpy()
    for row in segmentation.kmeans_restarts(
        spark, awkward.folder, features=features, k=3
    ).collect():
        assert_converged_fit(row, points)


def test_warm_start_matches_lloyds_algorithm(spark, awkward, customers):
    points = customers[FEATURES].dropna().to_numpy() * DOUBLE_AGE_WEIGHTS
    centres, labels = run_lloyd_kmeans(
        points, list(SAVED_CENTRES.values()) * DOUBLE_AGE_WEIGHTS
    )
    sizes = np.bincount(labels)
    inertias = np.bincount(labels, squared_distances(points, centres).min(axis=1))
    expected = zip(
        SAVED_CENTRES,
        *(centres / DOUBLE_AGE_WEIGHTS).T.tolist(),
        sizes.tolist(),
        inertias.tolist(),
    )
    assert_same_rows(segmentation.kmeans_warm_start(spark, awkward.folder), expected)


def test_streaming_kmeans_matches_monthly_batch_replay(spark, awkward, customers):
    complete_rows = customers.dropna(subset=FEATURES)
    centres = np.array(list(SAVED_CENTRES.values()), dtype=float)
    members, expected = [[] for _ in centres], []
    for month, batch in complete_rows.groupby(
        complete_rows.loaded_at.dt.to_period("M")
    ):
        points = batch[FEATURES].to_numpy()
        labels = squared_distances(
            points * DOUBLE_AGE_WEIGHTS, centres * DOUBLE_AGE_WEIGHTS
        ).argmin(axis=1)
        for cluster, name in enumerate(SAVED_CENTRES):
            members[cluster].extend(points[labels == cluster])
            centres[cluster] = np.mean(members[cluster], axis=0)
            counts = int((labels == cluster).sum()), len(members[cluster])
            expected.append(
                (month.start_time.date(), name, *counts, *centres[cluster].tolist())
            )
    assert_same_rows(streams.stream_kmeans(spark, awkward.folder), expected)


def test_hair_color_chi_square_matches_reference(spark, awkward, segmented):
    observed = pd.crosstab(segmented.segment, segmented.hair_color).to_numpy()
    expected = np.outer(observed.sum(axis=1), observed.sum(axis=0)) / observed.sum()
    statistic = float(((observed - expected) ** 2 / expected).sum())
    dof = 3 * (observed.shape[1] - 1)
    result = segment_reports.segment_hair_color_test(spark, awkward.folder)
    assert_same_rows(
        result,
        [(int(observed.sum()), statistic, dof, chi_square_p_value(statistic, dof))],
    )


def test_group_size_kruskal_wallis_matches_reference(spark, awkward, segmented):
    ranks = segmented.group_size.dropna().rank()
    groups = ranks.groupby(segmented.segment).agg(["size", "mean"])
    statistic = float(
        (groups["size"] * (groups["mean"] - ranks.mean()) ** 2).sum() / ranks.var()
    )
    expected = [
        (*group, statistic, chi_square_p_value(statistic, 3))
        for group in groups.itertuples()
    ]
    assert_same_rows(
        segment_reports.segment_group_size_test(spark, awkward.folder), expected
    )


def test_transportation_is_predicted_with_and_without_segment_feature(
    spark, awkward, segmented, tmp_path
):
    source = segmented.dropna(subset="transportation")
    rows = collect_by_customer(
        segment_models.transportation_classifier(spark, awkward.folder, str(tmp_path)),
        source,
    )
    accuracy = (
        pd.read_parquet(tmp_path / "transportation_classifier/accuracy")
        .set_index("split")
        .sort_index()
    )
    feature_sets = {
        "predicted_raw": segment_models.RAW_TRANSPORTATION_FEATURES,
        "predicted_with_segment": segment_models.TRANSPORTATION_FEATURES_WITH_SEGMENT,
    }
    for prediction_column, features in feature_sets.items():
        assert_valid_predictions(
            rows, source, "transportation", prediction_column, features, ["group_size"]
        )
        is_correct = rows[prediction_column] == rows.transportation
        np.testing.assert_allclose(
            accuracy[f"{prediction_column}_accuracy"],
            is_correct.groupby(rows.split).mean(),
        )


def test_segment_is_predicted_from_other_attributes_and_model_is_saved(
    spark, awkward, segmented, tmp_path
):
    rows = collect_by_customer(
        segment_models.segment_classifier(spark, awkward.folder, str(tmp_path)),
        segmented,
    )
    features = segment_models.OTHER_ATTRIBUTES
    assert_valid_predictions(
        rows, segmented, "segment", "predicted_segment", features, ["group_size"]
    )
    loaded_model = TreeClassifier.load(
        spark, str(tmp_path / "segment_classifier/classifier.json")
    )
    features_df = catalog.customers(spark, awkward.folder).select(
        "customer_id", *features
    )
    predictions = (
        loaded_model.predict(features_df, "guess")
        .toPandas()
        .set_index("customer_id")
        .guess
    )
    assert list(predictions[rows.index]) == list(rows.predicted_segment)


def test_transportation_model_is_fitted_per_segment(spark, awkward, segmented):
    source = segmented.dropna(subset="transportation")
    rows = collect_by_customer(
        segment_models.per_segment_models(spark, awkward.folder), source
    )
    features = segment_models.TRANSPORTATION_FEATURES_WITH_SEGMENT
    baseline_features = ["segment", "group_size"]
    assert_valid_predictions(
        rows,
        source,
        "transportation",
        "predicted_transportation",
        features,
        baseline_features,
    )


def test_cluster_as_target_rejects_clustering_features(spark, small):
    with pytest.raises(ValueError, match="made from"):
        segment_models.cluster_as_target(
            spark, small.folder, features=["gender", "age"]
        )
