"""Test the randomized, model-based, approximate and persisted outputs of property and transaction jobs."""

from datetime import date

import numpy as np
import pandas as pd
import pytest

from tabsift.plans import (
    catalog,
    property_clusters,
    property_profile,
    snapshot,
    snapshot_analysis,
    transactions,
)
from tabsift.plans.property_profile_sql import COLUMN_ROLES
from tabsift.plans.shared_sql import PROPERTY_FINITE_VALUES, TRANSACTIONS
from tabsift.plans.snapshot_analysis_sql import PROPERTY_CLEAN
from tabsift.plans.snapshot_sql import PROPERTY_SNAPSHOT, SNAPSHOT_MERGE
from tabsift.plans.transactions_sql import PROFILE_MERGE
from tests.checks import (
    assert_good_clustering,
    assert_matches_sql,
    best_inertia,
    clustering_quality,
    expected_holdout_sizes,
    min_max_scaled,
    get_executed_plan,
    split_sizes,
    squared_distances,
)


def assert_quartiles_within(row, values, rank_error):
    tolerance = rank_error + 1 / len(values)
    for name, p in (("q1", 0.25), ("median", 0.5), ("q3", 0.75)):
        if hasattr(row, name):
            low, high = np.quantile(
                values, np.clip([p - tolerance, p + tolerance], 0, 1)
            )
            assert low <= getattr(row, name) <= high


def test_snapshot_is_read_from_cache_without_source_tables(spark, medium, tmp_path):
    original = snapshot.property_snapshot(spark, medium.folder, str(tmp_path), "homes")
    cached = snapshot.property_snapshot(
        spark, str(tmp_path / "no_tables_here"), str(tmp_path), "homes"
    )
    assert cached.schema == original.schema
    assert_matches_sql(cached, medium, PROPERTY_SNAPSHOT)


def test_cleaning_accepts_snapshot_csv_with_index_column(spark, small, tmp_path):
    small.frame(PROPERTY_SNAPSHOT).replace("", " ").to_csv(
        tmp_path / snapshot.SNAPSHOT_FILE
    )
    result = snapshot_analysis.property_clean(
        spark, str(tmp_path / "no_tables_here"), str(tmp_path)
    )
    assert_matches_sql(result, small, PROPERTY_CLEAN)
    cleaned = pd.read_parquet(tmp_path / "property_clean/cleaned")
    assert len(cleaned) == result.count()
    assert set(cleaned.columns) == {
        *result.first().kept_columns.split(","),
        "fips_orange",
        "fips_ventura",
    }


def test_exploration_splits_cleaned_rows_and_infers_column_roles_from_train(
    spark, medium, tmp_path
):
    result = snapshot_analysis.property_explore(spark, medium.folder, str(tmp_path))
    passthrough_df = result.select("id", "logerror", "transactiondate")
    assert_matches_sql(
        passthrough_df,
        medium,
        f"SELECT id, logerror, transactiondate FROM ({PROPERTY_CLEAN})",
    )
    rows = result.toPandas()
    assert split_sizes(rows) == expected_holdout_sizes(len(rows), 0.2, 0.25)

    train = pd.read_parquet(tmp_path / "property_explore/splits/split=train")
    columns = set(medium.frame(PROPERTY_CLEAN).kept_columns[0].split(",")) - {
        "property_type"
    }
    numeric = {
        name
        for name in columns & set(train.select_dtypes("number"))
        if train[name].nunique(dropna=False) >= 4
    }
    assert set(rows.numeric_columns) == {",".join(sorted(numeric))}
    assert set(rows.categorical_columns) == {",".join(sorted(columns - numeric))}
    grid = pd.read_parquet(tmp_path / "property_explore/pair_grid")
    assert (
        grid.query("column_y == 'logerror'").frequency.sum()
        == len(train)
        == split_sizes(rows)[0]
    )


def test_snapshot_merge_is_incremental(spark, small, tmp_path):
    for table in (catalog.PROPERTIES, *catalog.CODE_TABLES):
        small.execute(f"COPY {table} TO '{tmp_path}/{table}.parquet'")

    def run_merge(predicate):
        small.execute(
            f"COPY (FROM predictions_2017 WHERE {predicate}) TO '{tmp_path}/predictions_2017.parquet'"
        )
        return snapshot.snapshot_merge(spark, str(tmp_path), str(tmp_path / "out"))

    run_merge("loaded_at < '2017-12-01'")
    result = (
        run_merge("loaded_at >= '2017-11-01'")
        .where("rows_after > 0")
        .select("id", "rows_after", "date_after")
    )
    assert_matches_sql(
        result,
        small,
        f"SELECT id, rows_after, date_after FROM ({SNAPSHOT_MERGE}) WHERE rows_after > 0",
    )
    assert {row.change_kind for row in run_merge("true").collect()} == {"unchanged"}


def test_snapshot_uses_predicate_pushdown_and_column_pruning(spark, small):
    plan = get_executed_plan(
        snapshot.compute_snapshot(spark, small.folder).select("id", "logerror")
    )
    assert (
        "IsNotNull(latitude)" in plan
        and "EqualTo(propertylandusedesc,Single Family Residential)" in plan
    )
    assert "loaded_at" not in plan and "propertyzoningdesc" not in plan


def test_incremental_profile_does_not_reread_closed_months(spark, small, tmp_path):
    def run_merge(predicate):
        table_path = tmp_path / "predictions_2017.parquet"
        small.execute(
            f"COPY (FROM predictions_2017 WHERE {predicate}) TO '{table_path}'"
        )
        return transactions.profile_merge(spark, str(tmp_path), str(tmp_path / "out"))

    assert max(
        row.load_month for row in run_merge("loaded_at < '2017-06-15'").collect()
    ) == date(2017, 6, 1)
    assert_matches_sql(run_merge("loaded_at >= '2017-06-01'"), small, PROFILE_MERGE)


def test_location_clusters(spark, awkward):
    features = ["latitude", "longitude", "yearbuilt"]
    result = snapshot_analysis.property_location_clusters(spark, awkward.folder)
    expected_sql = f"""SELECT id, latitude, longitude, yearbuilt, logerror FROM ({PROPERTY_SNAPSHOT})
                 WHERE isfinite(latitude + longitude + yearbuilt)"""
    assert_matches_sql(
        result.select("id", *features, "logerror"), awkward, expected_sql
    )
    rows = result.toPandas()
    assert_good_clustering(
        rows.assign(**rows[features].apply(min_max_scaled)), features, "cluster", 4
    )
    assert (rows.cluster_size == rows.groupby("cluster").id.transform("size")).all()
    means = rows.logerror.where(np.isfinite).groupby(rows.cluster).transform("mean")
    np.testing.assert_allclose(rows.cluster_mean_logerror, means)


def test_each_zip_code_is_clustered_independently(spark, awkward):
    rows = property_clusters.clusters_per_zip(spark, awkward.folder).toPandas()
    source = awkward.frame(
        """SELECT id, calculatedfinishedsquarefeet AS area, yearbuilt FROM properties_2017
           WHERE regionidzip IS NOT NULL AND isfinite(area + yearbuilt)"""
    )
    assert sorted(rows.id) == sorted(source.id)
    n_nearest = inertia = baseline = 0
    for _, zip_rows in rows.merge(source).groupby("regionidzip"):
        points = zip_rows[["area_scaled", "year_scaled"]].to_numpy()
        np.testing.assert_allclose(
            points, zip_rows[["area", "yearbuilt"]].apply(min_max_scaled)
        )
        k = min(3, len(np.unique(points, axis=0)))
        assert set(zip_rows.k) == {k} and set(zip_rows.cluster) == set(range(k))
        quality = clustering_quality(points, zip_rows.cluster.to_numpy())
        n_nearest = n_nearest + quality[0]
        inertia = inertia + quality[1]
        baseline = baseline + best_inertia(points, k)
    assert n_nearest >= 0.995 * len(rows)
    assert inertia <= 1.01 * baseline


def test_approximate_kmeans_reports_exact_sizes_and_inertia(spark, awkward):
    result = property_clusters.approx_kmeans(spark, awkward.folder).toPandas()
    points = awkward.frame(
        "SELECT latitude, longitude FROM properties_2017 WHERE isfinite(latitude + longitude)"
    )
    sq_dists = squared_distances(
        points.to_numpy(), result[["centre_latitude", "centre_longitude"]]
    )
    assert list(result.cluster) == list(range(8)) and set(result.total_points) == {
        len(points)
    }
    assert list(result.cluster_size) == list(np.bincount(sq_dists.argmin(axis=1)))
    np.testing.assert_allclose(
        result.inertia, np.bincount(sq_dists.argmin(axis=1), sq_dists.min(axis=1))
    )
    assert result.inertia.sum() <= 1.05 * best_inertia(points.to_numpy(), 8)


def test_split_preserves_rows_and_distributes_duplicates_proportionally(spark, awkward):
    result = transactions.split_three_way(spark, awkward.folder)
    assert_matches_sql(result.drop("split"), awkward, f"FROM {TRANSACTIONS}")
    rows = result.toPandas()
    assert split_sizes(rows) == expected_holdout_sizes(len(rows), 0.2, 0.25)
    assert split_sizes(rows[rows.parcelid == 2]) == pytest.approx(
        (5400, 1800, 1800), abs=200
    )


def test_approximate_quartiles_per_column(spark, awkward):
    values = dict(
        list(awkward.frame(f"FROM {PROPERTY_FINITE_VALUES}").groupby("column_name").v)
    )
    result = {
        row.column_name: row
        for row in property_profile.approx_quartile_fences(
            spark, awkward.folder
        ).collect()
    }
    assert tuple(result.pop("garagecarcnt"))[1:] == (0, *[None] * 7)
    assert result.keys() == values.keys()
    for name, row in result.items():
        assert [row.value_count, row.min_value, row.max_value] == list(
            values[name].agg(["size", "min", "max"])
        )
        assert_quartiles_within(row, values[name], 0.001)
        iqr_margin = 1.5 * (row.q3 - row.q1)
        assert (row.lower_bound, row.upper_bound) == (
            row.q1 - iqr_margin,
            row.q3 + iqr_margin,
        )


def test_approximate_iqr_filter_flags_rows_within_bounds(spark, awkward):
    result = transactions.approx_iqr_filter(spark, awkward.folder)
    (quartiles,) = result.select("q1", "q3").distinct().collect()
    errors = awkward.frame(
        "SELECT logerror FROM predictions_2017 WHERE isfinite(logerror)"
    ).logerror
    assert_quartiles_within(quartiles, errors, 0.001)
    q1, q3 = quartiles
    in_bounds = (
        f"logerror > {q1 - 1.5 * (q3 - q1)} AND logerror < {q3 + 1.5 * (q3 - q1)}"
    )
    assert_matches_sql(
        result.drop("q1", "q3"),
        awkward,
        f"SELECT *, ({in_bounds}) IS TRUE AS kept FROM {TRANSACTIONS}",
    )


def test_approximate_quartiles_per_zip_code(spark, awkward):
    errors = awkward.frame("""SELECT regionidzip, logerror FROM predictions_2017
           JOIN (FROM properties_2017 QUALIFY id = max(id) OVER (PARTITION BY parcelid)) USING (parcelid)
           WHERE isfinite(logerror) AND regionidzip IS NOT NULL""")
    errors_by_zip = dict(list(errors.groupby("regionidzip").logerror))
    result = transactions.approx_error_by_zip(spark, awkward.folder).collect()
    assert sorted(row.regionidzip for row in result) == sorted(errors_by_zip)
    for row in result:
        values = errors_by_zip[row.regionidzip]
        assert (row.value_count, row.min_logerror, row.max_logerror) == (
            len(values),
            values.min(),
            values.max(),
        )
        assert_quartiles_within(row, values, 0.01)


def test_distinct_estimates_are_within_tolerance_and_column_roles_match(spark, awkward):
    estimates = property_profile.approx_distinct_counts(
        spark, awkward.folder
    ).toPandas()
    joined = estimates[estimates.table_name == catalog.PROPERTIES].merge(
        awkward.frame(COLUMN_ROLES), on="column_name"
    )
    assert (len(estimates), len(joined)) == (34, 30)
    assert (joined.column_role_x == joined.column_role_y).all()
    np.testing.assert_allclose(
        joined.distinct_estimate, joined.distinct_count, rtol=0.03
    )
