import pytest

from tabsift.operators.copies import with_duplicate_index
from tabsift.operators.splitting import (
    EXPLORATION_SPLIT,
    MODELLING_SPLIT,
    SMALL_HOLDOUT_SPLIT,
    HoldOutScheme,
    assign_splits,
    sample_rows,
    split_tables,
)
from tests.checks import get_executed_plan, rows_of


@pytest.mark.parametrize(
    ("scheme", "rows", "sizes"),
    [
        (EXPLORATION_SPLIT, 200, [120, 40, 40]),
        (MODELLING_SPLIT, 200, [112, 48, 40]),
        (SMALL_HOLDOUT_SPLIT, 200, [180, 10, 10]),
        (MODELLING_SPLIT, 113, [62, 28, 23]),
        (EXPLORATION_SPLIT, 300_001, [180_000, 60_000, 60_001]),
        (EXPLORATION_SPLIT, 2, [0, 1, 1]),
        (MODELLING_SPLIT, 1, [0, 0, 1]),
    ],
)
def test_split_sizes_are_exact(spark, scheme, rows, sizes):
    assert [
        split_df.count()
        for split_df in split_tables(assign_splits(spark.range(rows), "id", scheme))
    ] == sizes


@pytest.mark.parametrize(("values", "key"), [("id", "v"), ("nullif(id % 7, 0)", None)])
def test_split_assignment_depends_on_seed_but_not_partitioning(spark, values, key):
    df = spark.range(500).selectExpr(f"{values} AS v")
    assignments = rows_of(assign_splits(df, key))
    assert assignments == rows_of(assign_splits(df.repartition(5), key))
    assert assignments != rows_of(assign_splits(df, key, seed=1))


def test_keyed_split_avoids_shuffle(spark):
    assert "Exchange" not in get_executed_plan(assign_splits(spark.range(50), "id"))


def test_rejects_out_of_range_split_fractions(spark):
    with pytest.raises(ValueError, match="shares"):
        assign_splits(spark.range(5), "id", HoldOutScheme(test=20, validate=25))


def test_rejects_duplicate_keys_that_prevent_exact_sizes(spark):
    with pytest.raises(ValueError, match="not unique"):
        assign_splits(spark.range(50).selectExpr("1 AS k"), "k")


def test_duplicate_index_is_contiguous_across_blocks(spark):
    df = spark.range(27).selectExpr(
        "CASE WHEN id < 21 THEN 1 WHEN id < 26 THEN 2 END AS v"
    )
    expected = [*((1, n) for n in range(21)), *((2, n) for n in range(5)), (None, 0)]
    assert sorted(rows_of(with_duplicate_index(df, block_size=5)), key=str) == sorted(
        expected, key=str
    )


def test_samples_are_exact_deterministic_and_capped_at_row_count(spark):
    df = spark.range(1000)
    sample = rows_of(sample_rows(df, 4, "id"))
    assert [position for position, _ in sample] == [1, 2, 3, 4]
    assert (
        sample
        == rows_of(sample_rows(df.repartition(3), 4, "id"))
        != rows_of(sample_rows(df, 4, "id", seed=1))
    )
    assert sample_rows(spark.range(2), 4, "id").count() == 2
