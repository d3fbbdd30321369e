"""Test that every job handles empty input tables."""

import pytest

from tabsift.cli import find_jobs

# Reports on columns, rules or saved segments still return rows for empty input; all other jobs return none.
EMPTY_INPUT_ROW_COUNTS = {
    "approx_distinct_counts": 34,
    "approx_quartile_fences": 27,
    "cleaning_threshold_audit": 5,
    "column_info": 43,
    "column_roles": 30,
    "csv_copy_audit": 4,
    "customer_summary": 2 + 9 * 3 + 5 * 8,
    "describe_numeric": 27,
    "drop_sparse_columns": 30,
    "exact_quantiles": 7,
    "iqr_bounds": 27,
    "kmeans_restarts": 10,
    "kmeans_warm_start": 4,
    "nulls_by_column": 30,
    "property_correlations": 66,
    "property_summary": 2 + 39 * 3 + 28 * 8,
    "property_wrangle": 39 + 28,
    "segment_hair_color_test": 1,
    "segment_profile": 4,
    "snapshot_funnel": 5,
    "zero_counts": 4,
}


@pytest.fixture(scope="module")
def outcomes(spark, empty, run_selected, tmp_path_factory):
    input_dirs = dict.fromkeys(
        ["csv_folder_clusters", "csv_foreign_import"],
        str(tmp_path_factory.mktemp("no_files")),
    )
    return run_selected(
        lambda name: find_jobs()[name](
            spark, input_dirs.get(name, empty.folder)
        ).collect()
    )


@pytest.mark.parametrize("name", find_jobs())
def test_job_runs_on_empty_tables(outcomes, name):
    assert len(outcomes[name].result()) == EMPTY_INPUT_ROW_COUNTS.get(name, 0)
