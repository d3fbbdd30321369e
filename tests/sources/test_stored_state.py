"""Tests for incrementally updated tables and profiles."""

import random
from datetime import date, datetime

import pytest

from tabsift.operators.latest_store import LatestRowStore
from tabsift.operators.running_profile import RunningProfile
from tabsift.runtime import create_small_dataframe
from tabsift.sources.versioned import ManifestLog, ReportTable
from tests.checks import assert_same_rows, rows_of

JAN, FEB = date(2017, 1, 1), date(2017, 2, 1)


def make_sales_df(spark, rows):
    return create_small_dataframe(spark, rows, "k int, day date")


def test_returns_latest_manifest_after_each_publish(spark, tmp_path):
    log = ManifestLog(spark, str(tmp_path))
    assert log.latest() is None
    for step in range(19):
        log.publish({"step": step}, log.latest())
        assert log.latest() == {"step": step, "version": step}


def test_rejects_conflicting_publish_from_second_writer(spark, tmp_path):
    log = ManifestLog(spark, str(tmp_path))
    log.publish({"writer": 1}, None)
    with pytest.raises(FileExistsError):
        log.publish({"writer": 2}, None)
    assert log.latest() == {"writer": 1, "version": 0}


def test_report_upsert_replaces_rows_and_add_is_idempotent_per_batch(spark, tmp_path):
    schema = "k string, n bigint"
    report = ReportTable(spark, str(tmp_path), schema, "k")
    report.upsert(create_small_dataframe(spark, [("a", 1), (None, 1)], schema))
    report.upsert(create_small_dataframe(spark, [("a", 5)], schema))
    for _ in range(2):
        report.add(create_small_dataframe(spark, [(None, 2), ("b", 3)], schema), 2)
    assert rows_of(report.read()) == [("a", 5), ("b", 3), (None, 3)]


def test_incremental_merges_match_full_recomputation_across_compactions(
    spark, tmp_path
):
    store = LatestRowStore(spark, str(tmp_path), "k", "day", max_parts=2)
    rng, valid_rows, expected_snapshots = random.Random(7), [], []
    for batch_id in range(5):
        days = [None, *(date(2017, 1, day) for day in range(1, 4 + batch_id))]
        batch_rows = [
            (rng.choice([None, *range(12)]), rng.choice(days)) for _ in range(25)
        ]
        store.merge(make_sales_df(spark, batch_rows), str(batch_id))
        valid_rows += [row for row in batch_rows if None not in row]
        expected_snapshots.append(
            [
                (k, day)
                for k, day in valid_rows
                if day == max(d for other_key, d in valid_rows if other_key == k)
            ]
        )
        assert_same_rows(store.read(), expected_snapshots[-1])
    assert_same_rows(store.read(after_delivery="1"), expected_snapshots[1])


def test_merge_is_atomic_and_idempotent(spark, tmp_path, monkeypatch):
    store = LatestRowStore(spark, str(tmp_path), "k", "day")
    store.merge(make_sales_df(spark, [(1, JAN), (2, JAN)]), "first")
    updates_df = make_sales_df(spark, [(1, FEB), (2, JAN)])
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(ManifestLog, "publish", lambda *_: 1 / 0)
        store.merge(updates_df, "second")
    assert rows_of(store.read()) == [(1, JAN), (2, JAN)]
    for _ in range(2):
        store.merge(updates_df, "second")
    assert rows_of(store.read()) == [(1, FEB), (2, JAN), (2, JAN)]


def test_profile_replaces_reloaded_month_and_preserves_precision_for_large_means(
    spark, tmp_path
):
    profile = RunningProfile(spark, str(tmp_path))
    for month, values in (
        (1, [0.0]),
        (2, [None]),
        (3, [1e9 + 3]),
        (1, [1e9 + 1, 1e9 + 2]),
    ):
        rows = [(datetime(2017, month, 9), value) for value in values]
        profile.load(
            create_small_dataframe(spark, rows, "at timestamp_ntz, v double"), "at", "v"
        )
    expected = [
        (2, 0, 1e9 + 1.5, 0.5**0.5),
        (3, 1, 1e9 + 1.5, 0.5**0.5),
        (4, 1, 1e9 + 2, 1.0),
    ]
    assert_same_rows(
        profile.read().select("total_rows", "missing", "mean", "std"), expected
    )
