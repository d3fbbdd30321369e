import pandas as pd
import pytest

from tabsift.operators.splitting import (
    EXPLORATION_SPLIT,
    MODELLING_SPLIT,
    HoldOutScheme,
)
from tabsift.operators.stratified import assign_stratified_splits
from tabsift.plans.customer_preparation import stratified_split
from tabsift.runtime import create_small_dataframe
from tests.checks import NAN, get_executed_plan, rows_of, split_sizes


def make_labelled_df(spark, row_count):
    """Build a DataFrame where 50% of rows share a label, 10% have a null label and the rest form strata of 1 to ~30."""
    label_sql = "CASE WHEN id % 2 = 0 THEN -1 WHEN id % 10 = 3 THEN -id WHEN id % 10 > 3 THEN id div 97 END"
    return spark.range(row_count).selectExpr("id", f"STRING({label_sql}) AS label")


def assert_stratified(pdf, by, scheme=EXPLORATION_SPLIT):
    total = len(pdf)
    n_test, n_validate = scheme.sizes(total)
    assert split_sizes(pdf) == (total - n_test - n_validate, n_validate, n_test)
    for _, stratum in pdf.groupby(by, dropna=False):
        _, stratum_validate, stratum_test = split_sizes(stratum)
        assert set(stratum.stratum_size) == {len(stratum)}
        assert abs(stratum_test * total - len(stratum) * n_test) < total
        assert abs(
            stratum_validate * (total - n_test)
            - (len(stratum) - stratum_test) * n_validate
        ) < max(1, total - n_test)


@pytest.mark.parametrize(
    ("rows", "scheme"),
    [
        (1, EXPLORATION_SPLIT),
        (7, HoldOutScheme(0, 1)),
        (5003, EXPLORATION_SPLIT),
        (900, MODELLING_SPLIT),
    ],
)
def test_totals_are_exact_and_strata_are_proportional_within_one_row(
    spark, rows, scheme
):
    split_df = assign_stratified_splits(
        make_labelled_df(spark, rows), "label", "id", scheme
    )
    assert "hashpartitioning" not in get_executed_plan(split_df)
    assert_stratified(split_df.toPandas(), "label", scheme)


def test_split_assignment_is_random_and_depends_only_on_rows_and_seed(spark, request):
    def split(df, seed):
        return assign_stratified_splits(df, "label", "id", seed=seed)

    df = make_labelled_df(spark, 6000)
    baseline_df = split(df, 1)
    assert baseline_df.where("split = 'test'").agg({"id": "avg"}).first()[
        0
    ] == pytest.approx(3000, abs=150)
    assert baseline_df.where("stratum_size = 1").select("split").distinct().count() == 3
    expected = rows_of(baseline_df)
    assert expected != rows_of(split(df, 2))
    request.getfixturevalue("no_broadcast")
    assert expected == rows_of(split(df.orderBy("label").repartition(5), 1))


def test_stratifies_by_multiple_columns_with_duplicate_rows_and_no_key(spark):
    rows = [
        (None, 1.0),
        ("a", NAN),
        ("a", None),
        ("A", 0.0),
        ("A", -0.0),
        ("a ", 1.0),
    ] * 10
    pdf = assign_stratified_splits(
        create_small_dataframe(spark, rows, "`a.b` string, size double"),
        ["a.b", "size"],
    ).toPandas()
    assert_stratified(pdf, ["a.b", "size"])
    assert len(pdf) == 60 and set(pdf.stratum_size) == {10, 20}


def test_rejects_duplicate_keys_at_split_boundary(spark):
    with pytest.raises(ValueError, match="not unique"):
        assign_stratified_splits(make_labelled_df(spark, 100), "label", "label")


def test_job_writes_each_split_with_all_columns(spark, awkward, tmp_path):
    assignments = stratified_split(spark, awkward.folder, str(tmp_path)).toPandas()
    customers = awkward.frame("FROM mall_customers")
    assert_stratified(assignments, "transportation")
    test_split = pd.read_parquet(
        tmp_path / "stratified_split" / "splits" / "split=test"
    )
    assert len(assignments) == len(customers) and list(test_split.columns) == list(
        customers.columns
    )
    assert sorted(test_split.customer_id) == sorted(
        assignments.customer_id[assignments.split == "test"]
    )
