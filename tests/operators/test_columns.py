import pytest

from tabsift.operators import columns
from tabsift.plans.exchange import normalize_table
from tabsift.runtime import create_small_dataframe
from tests.checks import NAN, rows_of


@pytest.fixture
def table(spark):
    schema = "`Row.ID` int, `Sepal.Length` double, Kind string, day date, ok boolean"
    return create_small_dataframe(spark, [(1, NAN, "a", None, True)], schema)


def test_selects_columns_by_name_or_position(table):
    selected_df = columns.select_columns(
        table, ["Sepal.Length", 0, -1], {"Row.ID": "id"}
    )
    assert selected_df.columns == ["Sepal.Length", "id", "ok"]


def test_remove_columns_rejects_unknown_column(table):
    assert columns.remove_columns(table, "Row.ID").columns == table.columns[1:]
    with pytest.raises(ValueError, match="nowhere"):
        columns.remove_columns(table, ["Kind", "nowhere"])


def test_rename_leading_accepts_partial_list_and_ignores_extra_names(table):
    assert columns.rename_leading(table, ["x"]).columns == ["x", *table.columns[1:]]
    assert columns.rename_leading(table, list("abcdefg")).columns == list("abcde")


def test_rejects_column_name_collisions(table):
    with pytest.raises(ValueError, match="clash"):
        columns.rename_leading(table, ["KIND"])
    with pytest.raises(ValueError, match="clash"):
        columns.normalize_names(table.withColumnRenamed("ok", "row_id"))


def test_classifies_columns_by_data_type(table):
    assert columns.text_columns(table) == ["Kind"]
    assert columns.numeric_columns(table) == ["Row.ID", "Sepal.Length"]
    assert columns.non_text_columns(table) == ["Row.ID", "Sepal.Length", "day", "ok"]


def test_features_and_target_both_include_key_column(table):
    features_df, target_df = columns.split_features_and_target(table, "Kind", "Row.ID")
    assert (features_df.columns, target_df.columns) == (
        ["Row.ID", "Sepal.Length", "day", "ok"],
        ["Row.ID", "Kind"],
    )
    with pytest.raises(ValueError, match="cannot be a feature"):
        columns.split_features_and_target(table, "Kind", "Row.ID", ["Kind"])


def test_normalizes_external_table(table):
    normalized_df = normalize_table(table, ["key"], ["day"])
    assert (normalized_df.columns, rows_of(normalized_df)) == (
        ["key", "sepal_length", "kind", "ok"],
        [(1, None, "a", True)],
    )
