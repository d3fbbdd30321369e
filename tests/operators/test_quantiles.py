import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tabsift.operators.quantiles import (
    QUARTILES,
    OrderStatistics,
    rank_within_groups,
    ranked_quantile,
    summarize_numbers,
)
from tabsift.runtime import create_small_dataframe
from tests.checks import INF, NAN, assert_same_rows


def make_single_column_df(spark, values):
    return create_small_dataframe(spark, zip(values), "`a.b` double")


def test_quartiles_are_interpolated_over_finite_values(spark):
    summary = summarize_numbers(
        make_single_column_df(spark, [4.0, NAN, 1.0, INF, 3.0, None, 2.0]),
        probabilities=QUARTILES,
    )["a.b"]
    assert (summary.count, summary.mean, summary.minimum, summary.maximum) == (
        4,
        2.5,
        1.0,
        4.0,
    )
    assert summary.quantiles == {0.25: 1.75, 0.5: 2.5, 0.75: 3.25}


def test_undefined_statistics_are_none(spark):
    assert summarize_numbers(make_single_column_df(spark, [NAN]), probabilities=[0.5])[
        "a.b"
    ].quantiles == {0.5: None}
    summary = summarize_numbers(
        make_single_column_df(spark, [7.0]), probabilities=[0.5]
    )["a.b"]
    assert (summary.std, summary.quantiles) == (None, {0.5: 7.0})


@given(
    st.lists(
        st.floats(-1e12, 1e12) | st.integers(-2, 2).map(float), min_size=5, max_size=200
    ),
    st.floats(0, 1),
)
def test_quantiles_match_numpy(spark, values, probability):
    summary = summarize_numbers(
        make_single_column_df(spark, values), probabilities=[probability]
    )["a.b"]
    assert summary.quantiles[probability] == pytest.approx(
        np.quantile(values, probability)
    )


@pytest.mark.parametrize(
    "values",
    [
        np.random.default_rng(0).normal(3.4e7, size=3000).tolist(),
        np.random.default_rng(1).standard_cauchy(3000).tolist(),
        [0.0] * 1000 + np.random.default_rng(2).normal(size=2000).tolist(),
        [step * 5e-324 for step in range(300)],
        [step * 1e306 for step in range(-150, 150)],
    ],
    ids=[
        "narrow range",
        "heavy tails",
        "hot value",
        "subnormal range",
        "overflowing range",
    ],
)
def test_multi_pass_selection_is_exact(spark, values):
    df = make_single_column_df(spark, values)
    ranks = range(1, len(values), len(values) // 7)
    actual = OrderStatistics(df, ["a.b"], buckets=16).values_at(
        ("a.b", rank) for rank in ranks
    )
    assert [actual["a.b", rank] for rank in ranks] == [
        sorted(values)[rank] for rank in ranks
    ]


def test_moments_are_numerically_stable_with_large_mean(spark):
    values = np.random.default_rng(4).normal(2**30 + 2**22, size=500)
    summary = summarize_numbers(
        make_single_column_df(spark, values), probabilities=[0]
    )["a.b"]
    assert (summary.mean, summary.std) == pytest.approx(
        (values.mean(), values.std(ddof=1))
    )


def test_raises_when_source_changes_between_passes(spark, tmp_path):
    source = tmp_path / "values.csv"
    source.write_text("9000001\n9000002\n9000003\n")
    order_stats = OrderStatistics(spark.read.csv(str(source), "v double"), ["v"])
    source.write_text("9000001\n1000002\n1000003\n")
    with pytest.raises(RuntimeError, match="changed"):
        order_stats.values_at([("v", 1)])


def test_rejects_out_of_range_probabilities(spark):
    with pytest.raises(ValueError, match="Probabilities"):
        summarize_numbers(make_single_column_df(spark, [1.0]), probabilities=[25])


def test_grouped_quantiles_span_partitions(spark):
    df = spark.range(9000).selectExpr(
        "IF(id % 3 = 0, -1, id % 50) AS g", "sin(id) AS v"
    )
    expected = df.toPandas().groupby("g").v.quantile(0.3).items()
    assert_same_rows(
        rank_within_groups(df, "g", "v").groupBy("group").agg(ranked_quantile(0.3)),
        expected,
    )
