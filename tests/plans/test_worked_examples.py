"""Run jobs on small synthetic datasets and compare against hand-calculated results."""

from datetime import date

import pytest

from tabsift.plans import (
    catalog,
    points,
    property_quality,
    segment_reports,
    snapshot,
    streams,
    transactions,
)
from tabsift.plans.exchange import normalize_table
from tests.checks import assert_same_rows
from tests.datasets import write_tables_with_overrides

ROWS = {
    "propertylandusetype(propertylandusetypeid, propertylandusedesc)": """
        (1, 'Single Family Residential'), (2, 'single family residential'), (3, NULL), (4, 'Duplex')""",
    "properties_2017(id, parcelid, propertylandusetypeid, latitude, longitude, fips)": """
        (1, 10, 1, 1, 1, 6111), (2, 10, 1, 2, 1, 6037), (3, 20, 1, 3, 1, 6059), (4, 30, 1, NULL, 1, 1),
        (5, 30, 2, 4, 1, 1), (6, 40, 3, 9, 1, NULL), (7, 50, 9, NULL, NULL, NULL), (8, 50, NULL, NULL, NULL, NULL)""",
    "predictions_2017(parcelid, logerror, transactiondate, loaded_at)": """
        (10, 1, DATE '2017-01-10', TIMESTAMP '2017-03-01'), (10, -3, '2017-02-01', '2017-02-08 23:00'),
        (10, 2, '2017-02-01', '2017-02-09'), (20, NULL, '2017-01-05', '2017-01-05'),
        (20, 3, '2018-01-01', '2018-01-02'), (30, 7, '2017-01-31', '2017-02-01'), (40, NULL, NULL, '2017-01-01')""",
    "mall_customers(customer_id, age, annual_income, spending_score)": """
        (1, 30, 120, 90), (2, 34, 110, 82), (3, 58, 44, 38), (4, 46, 92, 10), (5, 25, 20, 68), (6, NULL, 999, 1)""",
    "point_lines(file_name, line_no, line_text)": """
        ('f', 1, ',x,Y,note,none'), ('f', 2, '0,1,1.5,"a,b",NA'), ('f', 3, ''), ('f', 4, '1, -2 ,1e3,7,'),
        ('f', 5, 'too,few'), ('f', 6, '2,NaN,2,inf,'), ('headless', 2, '1,2')""",
    "flowers(flower_id, sepal_length, sepal_width, petal_length, petal_width, species)": "(1, 5, 3, NULL, 2, 'a')",
}


@pytest.fixture(scope="module")
def folder(empty, tmp_path_factory):
    queries = {}
    for table_spec, rows in ROWS.items():
        table = table_spec.partition("(")[0]
        queries[table] = (
            f"FROM {table} UNION ALL BY NAME FROM (VALUES {rows}) AS given_{table_spec}"
        )
    return write_tables_with_overrides(
        empty, tmp_path_factory.mktemp("worked"), **queries
    ).folder


def test_snapshot_funnel(spark, folder):
    expected = [
        ("no_transaction", 3, 2, 0),
        ("other_land_use", 1, 1, 1),
        ("after_cutoff", 1, 1, 1),
        ("no_coordinates", 1, 1, 1),
        ("kept", 2, 1, 4),
    ]
    assert_same_rows(snapshot.snapshot_funnel(spark, folder), expected)


def test_lookup_coverage(spark, folder):
    land_use_rows = [
        (1, "Single Family Residential", "decoded", 4),
        (2, "single family residential", "decoded", 1),
        (3, None, "undescribed", 1),
        (4, "Duplex", "unused", 0),
        (9, None, "unknown", 1),
        (None, None, "no_code", 1),
    ]
    other_rows = [
        (name, None, None, "no_code", 8)
        for name in catalog.CODE_TABLES
        if name != catalog.LAND_USE
    ]
    assert_same_rows(
        snapshot.lookup_coverage(spark, folder),
        [(catalog.LAND_USE, *row) for row in land_use_rows] + other_rows,
    )


def test_csv_infer_types(spark, folder):
    expected = [
        ("f", 0, "Unnamed: 0", "bigint", 3, 0),
        ("f", 1, "x", "bigint", 2, 1),
        ("f", 2, "Y", "double", 3, 0),
        ("f", 3, "note", "string", 3, 0),
        ("f", 4, "none", "double", 0, 3),
    ]
    assert_same_rows(points.csv_infer_types(spark, folder), expected)


def test_cluster_facets(spark, folder):
    expected = [
        ("young_ballers", 9, 9, 2, 32.0),
        ("old_poor", 2, 3, 1, 58.0),
        ("frugal", 7, 0, 1, 46.0),
        ("young_spending_above", 0, 7, 1, 25.0),
    ]
    assert_same_rows(segment_reports.cluster_facets(spark, folder), expected)


def test_stream_county_errors(spark, folder):
    expected = [
        ("LA", date(2017, 1, 1), 1, 1, 1.0, 1.0),
        ("LA", date(2017, 2, 1), 2, 1, -0.5, 2.5),
        ("Orange", date(2017, 1, 1), 1, 0, None, None),
        ("Orange", date(2018, 1, 1), 1, 0, 3.0, 3.0),
        ("unknown", date(2017, 1, 1), 1, 0, 7.0, 7.0),
    ]
    assert_same_rows(streams.stream_county_errors(spark, folder), expected)


def test_normalize_table_cleans_flower_column_names(spark, folder):
    raw_names = [
        "Flower.ID",
        "Sepal.Length",
        "Sepal.Width",
        "Petal.Length",
        "Petal.Width",
        "Species",
    ]
    raw_df = catalog.read_flowers(spark, folder).toDF(*raw_names)
    normalized_df = normalize_table(
        raw_df, leading_names=["specimen_id"], unwanted=["petal_width"]
    )
    expected = {
        "specimen_id": 1,
        "sepal_length": 5,
        "sepal_width": 3,
        "petal_length": None,
        "species": "a",
    }
    assert [row.asDict() for row in normalized_df.collect()] == [expected]


def test_iqr_multiplier_is_configurable(spark, folder):
    # The errors -3, 1, 2, 3, 7 have Q1 = 1 and Q3 = 3; the latitudes 1, 2, 3, 4, 9 have Q1 = 2 and Q3 = 4.
    assert [
        transactions.iqr_filter(spark, folder, multiplier).count()
        for multiplier in (0, 2, 2.1)
    ] == [1, 3, 5]
    assert (
        property_quality.iqr_bounds(spark, folder, 2)
        .filter("column_name = 'latitude'")
        .first()
        .upper_bound
        == 8
    )
    assert (
        property_quality.upper_outlier_columns(spark, folder, 2)
        .filter("id = 6")
        .first()
        .latitude_outliers
        == 1
    )


def test_completeness_thresholds_are_configurable(spark, folder):
    assert (
        property_quality.drop_sparse_columns(spark, folder, column_share=0.8)
        .filter("kept")
        .count()
        == 4
    )
    assert sorted(
        row.id
        for row in property_quality.drop_sparse_rows(spark, folder, 0.2).collect()
    ) == [1, 2, 3, 5]
