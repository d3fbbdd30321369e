import pytest

from tabsift.plans.transactions import parcel_feature_store
from tabsift.plans.transactions_sql import PARCEL_FEATURE_STORE
from tabsift.runtime import create_small_dataframe
from tabsift.sources.bucketed import BucketedTables
from tabsift.sources.versioned import ManifestLog
from tests.checks import (
    assert_matches_sql,
    largest_partition_fraction,
    get_executed_plan,
    rows_of,
)
from tests.datasets import write_tables_with_overrides
from tests.event_log import logged_work


@pytest.fixture(scope="module")
def tables(spark):
    """Build skewed join inputs: 1/3 of the base rows have key 7, 1/6 a null key, and 1/6 are duplicates with key 9."""
    key_expr = "CASE WHEN id % 3 = 0 THEN 7 WHEN id % 6 = 1 THEN NULL WHEN id % 6 = 4 THEN 9 ELSE id END"
    return {
        "rows": spark.range(60_000).selectExpr(
            f"{key_expr} AS k", "IF(id % 6 = 4, 0, id) AS id"
        ),
        "names": spark.range(1, 70_000, 2).selectExpr(
            "INT(id) AS k", "STRING(id) AS name"
        ),
        "sizes": spark.range(0, 70_000, 7).selectExpr("id AS k", "-id AS size"),
    }


@pytest.fixture(scope="module")
def store(spark, tables, tmp_path_factory):
    store_dir = f"{tmp_path_factory.mktemp('store')}/it's here"
    writer = BucketedTables(spark, store_dir)
    writer.store_rows(tables["rows"], "k", buckets=16)
    for name in ("names", "sizes"):
        writer.store_attachment(name, tables[name])
    return BucketedTables(spark, store_dir)


@pytest.mark.parametrize("how", ["left", "inner", "full"])
@pytest.mark.parametrize("names", [["names"], ["names", "sizes"]])
def test_attach_matches_regular_joins_without_shuffle_or_sort(
    store, tables, names, how
):
    joined_df = store.attach(names, how)
    expected_df = tables["rows"]
    for name in names:
        expected_df = expected_df.join(tables[name], "k", how)
    assert joined_df.columns == expected_df.columns and rows_of(joined_df) == rows_of(
        expected_df
    )
    if how != "full" or len(names) == 1:
        assert "Exchange" not in get_executed_plan(
            joined_df
        ) and "Sort [" not in get_executed_plan(joined_df)


def test_hot_and_null_keys_are_spread_across_partitions(spark, store):
    assert largest_partition_fraction(store.attach("names", "full")) < 0.15
    assert spark.catalog.listTables(pattern="tabsift_*") == []


def test_supports_string_keys_and_table_overwrites(spark, tmp_path):
    store = BucketedTables(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        store.attach([])
    df = spark.range(3000).selectExpr(
        "IF(id = 0, 'rare', 'it\\'s \"hot\"') AS `the key`"
    )
    store.store_rows(df, "the key")
    for version in (1, 2):
        notes = [('it\'s "hot"', version), (None, version)]
        store.store_attachment(
            "notes", create_small_dataframe(spark, notes, "`the key` string, note int")
        )
    assert rows_of(store.attach("notes", "full").groupBy("note").count()) == [
        (2, 2999),
        (None, 1),
    ]
    with pytest.raises(ValueError, match="clash"):
        store.attach(["notes", "notes"])
    store.store_rows(df.limit(0), "the key")
    assert store.attachments() == [] and store.attach([]).collect() == []


def test_feature_store_reuses_tables_and_refreshes_only_on_request(
    spark, small, tmp_path_factory
):
    out_dir = str(tmp_path_factory.mktemp("out"))
    subset_query = "FROM properties_2017 WHERE id % 2 = 0"
    updated_dataset = write_tables_with_overrides(
        small, tmp_path_factory.mktemp("tables"), properties_2017=subset_query
    )
    parcel_feature_store(spark, small.folder, out_dir)
    with logged_work(spark) as metrics:
        assert_matches_sql(
            parcel_feature_store(spark, updated_dataset.folder, out_dir),
            small,
            PARCEL_FEATURE_STORE,
        )
    assert metrics.shuffled_bytes == 0
    refreshed_df = parcel_feature_store(
        spark, updated_dataset.folder, out_dir, renew=["properties"]
    )
    assert_matches_sql(refreshed_df, updated_dataset, PARCEL_FEATURE_STORE)


def test_appended_batches_join_as_one_table_without_skew_from_new_hot_key(
    spark, tables, tmp_path
):
    store = BucketedTables(spark, str(tmp_path))
    log = ManifestLog(spark, str(tmp_path))
    store.store_rows(tables["rows"], "k", buckets=16)
    store.store_attachment("names", tables["names"])
    initial_manifest = log.latest()
    regular_df = spark.range(60_000, 61_000).selectExpr(
        "id", "IF(id % 5 = 0, 7, id) AS k"
    )
    store.append_rows("calm", regular_df)
    assert log.latest()["attachments"] == initial_manifest["attachments"]
    skewed_df = spark.range(25_000).selectExpr("65001L AS k", "id")
    for _ in range(2):
        store.append_rows("rush", skewed_df)
    assert log.latest()["rows"][0] == initial_manifest["rows"][0]

    combined_df = tables["rows"].unionByName(regular_df).union(skewed_df)
    for how in ("inner", "full"):
        joined_df = store.attach("names", how)
        assert rows_of(joined_df) == rows_of(
            combined_df.join(tables["names"], "k", how)
        )
        assert "Exchange" not in get_executed_plan(
            joined_df
        ) and "Sort [" not in get_executed_plan(joined_df)
    assert largest_partition_fraction(joined_df) < 0.15


def test_compacts_similar_sized_parts_and_leaves_state_unchanged_on_invalid_input(
    spark, tmp_path
):
    store = BucketedTables(spark, str(tmp_path))
    log = ManifestLog(spark, str(tmp_path))
    store.store_rows(spark.range(0), "id", buckets=2)
    part_sizes = []
    for batch_id, row_count in enumerate([100, 10, 0, 10, 5, 30]):
        store.append_rows(f"day {batch_id}", spark.range(row_count))
        part_sizes.append([part["count"] for part in log.latest()["rows"]])
    assert part_sizes == [[100], [100, 10], [100, 10], [100, 20], [100, 20, 5], [155]]

    manifest_before = log.latest()
    with pytest.raises(ValueError, match="columns"):
        store.append_rows("texts", spark.range(1).selectExpr("STRING(id) AS id"))
    with pytest.raises(ValueError, match="2 rows with the key 1"):
        store.store_attachment(
            "twice",
            create_small_dataframe(
                spark, [(1, 5), (1, 6), (2, 7)], "id bigint, count int"
            ),
        )
    assert log.latest() == manifest_before and store.attach([]).count() == 155


def test_feature_store_append_is_idempotent(spark, small, tmp_path):
    predictions_df = spark.read.parquet(f"{small.folder}/predictions_2017.parquet")
    predictions_df.limit(10).write.parquet(batch_path := f"{tmp_path}/late")
    for _ in range(2):
        joined_df = parcel_feature_store(
            spark, small.folder, f"{tmp_path}/out", deliveries=[batch_path]
        )
        assert joined_df.count() == predictions_df.count() + 10
