import csv
import io

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tabsift.functions.csv_text import (
    field_value,
    parse_decimal,
    parse_integer,
    split_fields,
)
from tabsift.functions.draws import random_category, random_integer, seeded_hash
from tabsift.functions.labels import prefix_label, recode
from tabsift.functions.values import finite_or_null, count_non_missing
from tabsift.runtime import create_small_dataframe
from tests.checks import INF, NAN


def evaluate(spark, expression, values, dtype="string"):
    return [
        row[0]
        for row in create_small_dataframe(spark, zip(values), f"v {dtype}")
        .select(expression)
        .collect()
    ]


def test_non_finite_values_become_null(spark):
    assert evaluate(
        spark, finite_or_null("v"), [1.5, NAN, INF, -INF, None], "double"
    ) == [1.5, None, None, None, None]


def test_count_non_missing_handles_wide_rows(spark):
    wide_df = spark.range(1).selectExpr(
        *(f"IF({n} % 3 = 0, DOUBLE('NaN'), id) AS c{n}" for n in range(900))
    )
    assert wide_df.select(count_non_missing(wide_df.schema)).first()[0] == 600


def test_unmapped_codes_become_null(spark):
    assert evaluate(
        spark, recode(F.col("v"), {1: "a", 2: "b"}), [2, 3, None], "bigint"
    ) == ["b", None, None]
    assert evaluate(spark, recode(F.col("v"), {}), [2], "bigint") == [None]


def test_prefix_label_adds_prefix_and_preserves_nulls(spark):
    assert evaluate(spark, prefix_label(F.col("v"), "Cluster "), [0, None], "int") == [
        "Cluster 0",
        None,
    ]


def test_seeded_hash_distinguishes_null_positions(spark):
    keys_df = create_small_dataframe(
        spark, [(1, None), (None, 1), (None, None)], "a int, b int"
    )
    assert keys_df.select(seeded_hash(["a", "b"], 1, "test")).distinct().count() == 3


def test_random_values_stay_in_range_and_exclude_zero_weight_categories(spark):
    assert set(
        evaluate(
            spark, random_integer("v", -2, 1, seed=1, purpose="n"), range(200), "int"
        )
    ) == {-2, -1, 0}
    category_expr = random_category(
        "v", ["a", "b", "c", "d"], [0, 1, 1, 0], seed=1, purpose="c"
    )
    assert set(evaluate(spark, category_expr, range(200), "int")) == {"b", "c"}


@pytest.mark.parametrize("weights", [[1], [0, 0], [2, -1]])
def test_random_category_rejects_invalid_weights(spark, weights):
    with pytest.raises(ValueError, match="weight"):
        random_category("v", ["a", "b"], weights, seed=1, purpose="c")


@given(
    st.lists(
        st.lists(st.text('ab," é', max_size=6), min_size=1, max_size=4),
        min_size=10,
        max_size=30,
    )
)
def test_parses_fields_written_by_stdlib_csv(spark, records):
    buffer = io.StringIO()
    csv.writer(buffer).writerows(records)
    fields = evaluate(
        spark,
        F.transform(split_fields(F.col("v")), field_value),
        buffer.getvalue().splitlines(),
    )
    assert fields == [[value.strip() for value in record] for record in records]


def test_split_fields_keeps_long_quoted_field_intact(spark):
    note = 'a, ""b"" ' * 50_000
    assert evaluate(spark, split_fields(F.col("v")), [f'1,"{note}",2']) == [
        ["1", f'"{note}"', "2"]
    ]


def test_numeric_parsers_accept_only_in_range_decimal_literals(spark):
    assert evaluate(spark, parse_decimal(F.col("v")), ["+1", "-.5", "2.", "1e-2"]) == [
        1.0,
        -0.5,
        2.0,
        0.01,
    ]
    assert set(
        evaluate(
            spark,
            parse_decimal(F.col("v")),
            ["inf", "1e999", "2.5d", "0x1p3", ".", "1\n", "٣"],
        )
    ) == {None}
    integer_strings = ["+7", str(-(2**63)), str(2**63), "7.0"]
    assert evaluate(spark, parse_integer(F.col("v")), integer_strings) == [
        7,
        -(2**63),
        None,
        None,
    ]
