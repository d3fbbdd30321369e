import random
from datetime import date, datetime

import pytest

from tabsift.operators.running_distinct import RunningDistinct
from tabsift.plans.transactions import running_distinct_counts
from tabsift.plans.transactions_sql import RUNNING_DISTINCT_COUNTS
from tabsift.runtime import create_small_dataframe
from tabsift.sources.versioned import ManifestLog
from tests.checks import assert_matches_sql, rows_of
from tests.datasets import write_tables_with_overrides
from tests.event_log import logged_work

BOUNDARY_VALUES = [
    None,
    0,
    1,
    -1,
    2**15 - 1,
    2**15,
    -(2**15),
    -(2**15) - 1,
    2**63 - 1,
    -(2**63),
]


def make_monthly_batch(spark, month, values):
    return create_small_dataframe(
        spark,
        [(datetime(2017, month, 28), value) for value in values],
        "at timestamp_ntz, id bigint",
    )


def reference_distinct_counts(values_by_month):
    seen = set()
    for month, values in sorted(values_by_month.items()):
        new_values = set(values) - seen
        seen |= new_values
        yield date(2017, month, 1), "id", len(set(values)), len(new_values), len(seen)


@pytest.mark.parametrize("pages", ["small", "large"])
def test_counts_are_exact_for_any_values_and_load_order(spark, tmp_path, pages):
    rng = random.Random(0)
    pool = [
        *BOUNDARY_VALUES * 30,
        *range(-100, 100),
        *(rng.randrange(-(2**63), 2**63) for _ in range(200)),
    ]
    batches = {month: rng.choices(pool, k=300) for month in (5, 1, 9, 2)}
    if pages == "large":
        batches[5] = list(range(500))
    store = RunningDistinct(spark, str(tmp_path))
    assert store.read().collect() == [] and store.last_month() is None
    for month, values in batches.items():
        store.load(make_monthly_batch(spark, month, values), "at", "id")
    assert sorted(store.read().collect()) == list(
        reference_distinct_counts(batches)
    ) and store.last_month() == date(2017, 9, 1)
    assert rows_of(store.between(date(2017, 2, 1), date(2017, 5, 1))) == [
        ("id", len({*batches[2], *batches[5]}))
    ]
    assert ManifestLog(spark, str(tmp_path)).latest()["pages"] == pages

    store.load(make_monthly_batch(spark, 2, [7, None]), "at", "id")
    assert sorted(store.read().collect()) == list(
        reference_distinct_counts(batches | {2: [7, None]})
    )


def test_incremental_load_reads_only_new_rows_and_a_few_bitmaps(spark, tmp_path):
    store = RunningDistinct(spark, str(tmp_path))
    store.load(
        spark.range(1_000_000).selectExpr("id", "DATE '2017-01-05' AS at"), "at", "id"
    )
    with logged_work(spark) as metrics:
        store.load(
            spark.range(999_500, 1_000_500).selectExpr("id", "DATE '2017-02-05' AS at"),
            "at",
            "id",
        )
        assert max(store.read().collect())[2:] == (1000, 500, 1_000_500)
    assert metrics.records_read < 1100


def test_failed_load_leaves_counts_unchanged(spark, tmp_path, monkeypatch):
    store = RunningDistinct(spark, str(tmp_path))
    store.load(make_monthly_batch(spark, 1, [1, 2]), "at", "id")
    monkeypatch.setattr(ManifestLog, "publish", lambda *_: 1 / 0)
    with pytest.raises(ZeroDivisionError):
        store.load(make_monthly_batch(spark, 1, [3]), "at", "id")
    assert store.read().collect() == list(reference_distinct_counts({1: [1, 2]}))


def test_rejects_column_types_unsupported_by_bitmaps(spark, tmp_path):
    with pytest.raises(TypeError, match="x is array"):
        RunningDistinct(spark, str(tmp_path)).load(
            create_small_dataframe(spark, [], "at date, x array<int>"), "at", "x"
        )


def test_job_rerun_does_not_require_earlier_months(spark, small, tmp_path_factory):
    out_dir = str(tmp_path_factory.mktemp("out"))
    for load_filter in ("loaded_at < '2017-06-15'", "loaded_at >= '2017-06-01'"):
        data_dir = tmp_path_factory.mktemp("tables")
        query = f"FROM predictions_2017 WHERE {load_filter}"
        tables = write_tables_with_overrides(small, data_dir, predictions_2017=query)
        counts = running_distinct_counts(spark, tables.folder, out_dir)
    assert_matches_sql(counts, small, RUNNING_DISTINCT_COUNTS)


def test_counts_are_exact_for_string_numeric_and_timestamp_columns(spark, tmp_path):
    strings_sql = (
        "array('a', 'A', 'a ', '', NULL, 'null', '\u00e9', 'e\u0301', STRING(id % 50))"
    )
    doubles_sql = "array(0D, -0D, DOUBLE('NaN'), NULL, DOUBLE('inf'), 0.3D, 0.1D + 0.2D, id % 70 / 7)"
    df = spark.range(600).selectExpr(
        "id",
        f"{strings_sql}[INT(id % 9)] AS text",
        f"{doubles_sql}[INT(id % 8)] AS value",
        "CAST(id % 250 / 100 AS decimal(9, 2)) AS price",
        "timestamp_micros(id % 310 - 5) AS moment",
        "make_date(2017, INT(1 + id div 200), 1) AS arrived",
    )
    store = RunningDistinct(spark, str(tmp_path))
    columns = df.columns[:-1]
    for month_filter in ("= 3", "< 3"):
        store.load(df.filter(f"month(arrived) {month_filter}"), "arrived", columns)

    input_rows = df.collect()

    def count_distinct(name, first_month, last_month):
        values = (
            row[name]
            for row in input_rows
            if first_month <= row.arrived.month <= last_month
        )
        return len({value if value == value else None for value in values})

    counts = (
        store.read()
        .selectExpr(
            "column_name", "month(load_month)", "month_distinct", "total_distinct"
        )
        .collect()
    )
    assert set(counts) == {
        (name, m, count_distinct(name, m, m), count_distinct(name, 1, m))
        for name in columns
        for m in (1, 2, 3)
    }
    range_counts = store.between(date(2017, 2, 1), date(2017, 3, 1))
    assert dict(range_counts.collect()) == {
        name: count_distinct(name, 2, 3) for name in columns
    }
