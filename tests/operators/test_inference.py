"""Tests for the statistical significance and classification operators."""

import pytest

from tabsift.operators.classification import (
    TreeClassifier,
    TreeShape,
    fit_per_group,
    predict_per_group,
)
from tabsift.operators.significance import (
    SignificanceResult,
    chi_square_p_value,
    chi_square_test,
    contingency_table,
    kruskal_wallis_test,
)
from tabsift.runtime import create_small_dataframe
from tests.checks import rows_of


@pytest.mark.parametrize(
    ("statistic", "degrees", "tail"),
    [
        (3.841458820694124, 1, 0.05),
        (5.991464547107979, 2, 0.05),
        (11.344866730144373, 3, 0.01),
        (124.34211340400407, 100, 0.05),
        (0.0, 4, 1.0),
        (1e6, 7, 0.0),
    ],
)
def test_chi_square_p_value_matches_published_critical_values(statistic, degrees, tail):
    assert chi_square_p_value(statistic, degrees) == pytest.approx(tail, abs=1e-11)


def test_chi_square_includes_zero_count_cells(spark):
    df = create_small_dataframe(
        spark, [(1, "x"), (1, "x"), (2, "x"), (2, "y"), (2, None)], "g int, c string"
    )
    contingency_df = contingency_table(df, "g", "c")
    assert rows_of(contingency_df) == [
        (1, "x", 2, 1.5),
        (1, "y", 0, 0.5),
        (2, "x", 1, 1.5),
        (2, "y", 1, 0.5),
    ]
    assert chi_square_test(contingency_df) == SignificanceResult(
        4, pytest.approx(4 / 3), 1
    )
    assert chi_square_test(
        contingency_table(df.filter("g = 2"), "g", "c")
    ) == SignificanceResult(2)


def test_kruskal_wallis_requires_two_groups_and_two_distinct_values(spark):
    df = create_small_dataframe(
        spark, [("a", 1), ("a", 2), ("b", 2), ("b", 3)], "g string, v int"
    )
    result, mean_ranks = kruskal_wallis_test(df, "g", "v")
    assert result == SignificanceResult(4, pytest.approx(1.5), 1)
    assert mean_ranks == [("a", 2, 1.75), ("b", 2, 3.25)]
    assert kruskal_wallis_test(df.filter("v = 2"), "g", "v")[0].p_value is None
    assert kruskal_wallis_test(df.filter("g = 'a'"), "g", "v")[0].p_value is None


def test_tree_learns_from_nulls_and_scores_unseen_categories(spark):
    label_expr = "CASE WHEN n IS NULL THEN 'gap' WHEN t = 'red' THEN 'red' WHEN n < 5 THEN 'low' ELSE 'high' END AS answer"
    train_df = spark.range(900).selectExpr(
        "nullif(id % 10, 0) AS n", "IF(id % 7 = 0, 'red', 'blue') AS t", label_expr
    )
    tree = TreeClassifier.fit(train_df, ["n", "t"], "answer")
    rows = [
        (None, "blue"),
        (1, "red"),
        (2, "blue"),
        (99, "blue"),
        (2, "new"),
        (2, None),
    ]
    test_df = create_small_dataframe(spark, rows, "n int, t string")
    predictions = [row.guess for row in tree.predict(test_df, "guess").collect()]
    assert predictions[:4] == ["gap", "red", "low", "high"]
    assert set(predictions[4:]) <= {"red", "low"}


def test_tree_is_independent_of_partitioning(spark, monkeypatch):
    train_df = spark.range(40_000).selectExpr(
        "sin(id) AS n", "IF(sin(id) + cos(id * id) > 0, 'up', 'down') AS answer"
    )
    tree_params = TreeShape(max_depth=3)
    trees = [
        TreeClassifier.fit(df, "n", "answer", tree_params)
        for df in (train_df, train_df.repartition(3))
    ]
    assert trees[0] == trees[1] and isinstance(trees[0].rules, dict)
    monkeypatch.setattr("tabsift.runtime.ONE_TASK_BYTES", -1)
    assert TreeClassifier.fit(train_df, "n", "answer", tree_params) == trees[0]


def test_tree_accepts_high_cardinality_labels(spark):
    train_df = spark.range(2000).selectExpr(
        "id % 2 AS n", "IF(id % 10 = 9, STRING(id), STRING(id % 2)) AS answer"
    )
    predictions_df = (
        TreeClassifier.fit(train_df, "n", "answer")
        .predict(train_df, "guess")
        .select("n", "guess")
        .distinct()
    )
    assert rows_of(predictions_df) == [(0, "0"), (1, "1")]


def test_leaf_predicts_most_frequent_label_despite_long_tail(spark):
    label_expr = "CASE WHEN id % 2 = 0 THEN 'car' WHEN id % 20 < 6 THEN 'bus' ELSE concat('route', id) END AS answer"
    train_df = spark.range(4000).selectExpr("id % 2 AS n", label_expr)
    assert TreeClassifier.fit(train_df, "n", "answer").rules == {
        "feature": "n",
        "at_most": 0,
        "yes": "car",
        "no": "bus",
    }


def test_tree_predicts_rare_label_when_separable(spark):
    label_expr = "IF(id < 20, 'ferry', concat('route', id % 150)) AS answer"
    train_df = spark.range(6000).selectExpr(
        "IF(id < 20, 'island', 'town') AS t", label_expr
    )
    tree = TreeClassifier.fit(train_df, "t", "answer")
    assert {
        row.guess
        for row in tree.predict(train_df.filter("t = 'island'"), "guess").collect()
    } == {"ferry"}
    assert isinstance(
        TreeClassifier.fit(
            train_df, "t", "answer", TreeShape(min_leaf_share=0.01)
        ).rules,
        str,
    )


def test_group_limits_are_configurable(spark):
    df = spark.range(3000).selectExpr("id % 1500 AS g", "id % 7 AS v", "'x' AS answer")
    assert len(kruskal_wallis_test(df, "g", "v", max_groups=1500)[1]) == 1500
    with pytest.raises(ValueError, match="more than 2 groups"):
        fit_per_group(df, "v", "g", "answer", max_models=2)


def test_each_group_is_scored_by_its_own_tree(spark):
    rows = [
        ("a", 1, "x"),
        ("a", 2, "y"),
        ("b", 1, "z"),
        ("b", 2, "z"),
        ("unlabelled", 1, None),
    ]
    df = create_small_dataframe(spark, rows, "g string, n int, answer string")
    scored_df = predict_per_group(
        df, "g", fit_per_group(df, "g", "n", "answer"), "guess"
    )
    assert rows_of(scored_df) == [(*row, row[-1]) for row in rows]
