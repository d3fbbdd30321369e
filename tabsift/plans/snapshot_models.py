"""Jobs that model the price estimate error (``logerror``) and measure sensitivity to the cleaning thresholds."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabsift.functions.values import all_finite
from tabsift.operators.cleaning_audit import (
    CleaningOutcome,
    CleaningThresholds,
    audit_cleaning,
)
from tabsift.operators.clustering import KMeans
from tabsift.operators.correlation import correlations
from tabsift.operators.learning_curve import FOLDS, learning_curve, mean_over_folds
from tabsift.operators.level_contrasts import contrast_levels
from tabsift.operators.recipes import clean_table
from tabsift.operators.regression import fit_linear_models, root_mean_squared_errors
from tabsift.operators.scaling import MinMaxScaler
from tabsift.operators.splitting import (
    EXPLORATION_SPLIT,
    SPLIT,
    assign_splits,
    is_train,
)
from tabsift.plans import catalog
from tabsift.plans.snapshot import property_snapshot
from tabsift.plans.snapshot_analysis import (
    NUM_LOCATION_CLUSTERS,
    LOCATION_FEATURES,
    clean_snapshot,
)
from tabsift.plans.workspace import Workspace
from tabsift.runtime import cached, run_in_parallel, create_small_dataframe, stage
from tabsift.sources.parquet import write_table

ERROR = "logerror"
HOME_FEATURES = (
    "bathroomcnt",
    "bedroomcnt",
    "calculatedfinishedsquarefeet",
    "taxvaluedollarcnt",
)
CORRELATED_MEASURES = (ERROR, *catalog.MAIN_MEASURES)
CONTRASTED_COLUMNS = (
    "fips",
    "regionidzip",
    "buildingqualitytypeid",
    "propertycountylandusecode",
    "heating",
    "ac_type",
)
# Default settings to compare, as (IQR multiplier, minimum column completeness, minimum row completeness).
AUDIT_THRESHOLDS = (
    (1.5, 0.5, 0.75),
    (1.5, 0.6, 0.8),
    (1.5, 0.75, 0.75),
    (3, 0.5, 0.75),
    (3, 0.6, 0.8),
)


def property_error_model(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Predict ``logerror`` with a mean baseline, with raw features, and with clusters replacing location and age.

    Models are fitted on the training split only. Writes ``predictions`` and the ``rmse`` per split.
    """
    workspace = Workspace.of(spark, "property_error_model", out_dir)
    raw_features = [*HOME_FEATURES, *LOCATION_FEATURES]
    with cached(property_snapshot(spark, data_dir, workspace.root)) as snapshot_df:
        valid_df = (
            clean_snapshot(snapshot_df)
            .rows.filter(all_finite(raw_features))
            .select("id", ERROR, *raw_features)
        )
        df = assign_splits(valid_df, scheme=EXPLORATION_SPLIT)
    locations_df = stage(df.filter(is_train()).select(*LOCATION_FEATURES))
    cluster_model = (
        KMeans(LOCATION_FEATURES, MinMaxScaler.fit(locations_df).factors)
        .fit(locations_df, NUM_LOCATION_CLUSTERS)
        .model
    )
    indicators = {
        f"cluster_{i}": (F.col("cluster") == i).cast("int")
        for i in range(1, cluster_model.k)
    }
    # Materialise the assignments, or the finite-value filter would recompute all distances for each indicator.
    df = stage(cluster_model.assign(df)).withColumns(indicators)
    feature_sets = {
        "predicted_baseline": [],
        "predicted_raw": raw_features,
        "predicted_with_cluster": [*HOME_FEATURES, *indicators],
    }
    models = fit_linear_models(
        df.filter(is_train()), ERROR, list(feature_sets.values())
    )
    prediction_columns = [
        model.prediction().alias(name)
        for name, model in zip(feature_sets, models, strict=True)
    ]
    predictions_df = write_table(
        df.select("id", ERROR, SPLIT, "cluster", *prediction_columns),
        workspace.path("predictions"),
    )
    write_table(
        root_mean_squared_errors(predictions_df, ERROR, feature_sets, SPLIT),
        workspace.path("rmse"),
    )
    return predictions_df


def property_learning_curve(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, folds: int = FOLDS
) -> DataFrame:
    """Compute a cross-validated learning curve for the linear model of ``logerror``.

    The cleaned properties are split into contiguous folds by ID. Writes the means across folds to ``curve``.
    """
    workspace = Workspace.of(spark, "property_learning_curve", out_dir)
    with cached(property_snapshot(spark, data_dir, workspace.root)) as snapshot_df:
        cleaned_df = clean_snapshot(snapshot_df).rows
        fold_results_df = learning_curve(
            cleaned_df,
            ERROR,
            [*HOME_FEATURES, *LOCATION_FEATURES],
            ["id", ERROR],
            folds,
        )
    write_table(mean_over_folds(fold_results_df), workspace.path("curve"))
    return fold_results_df


def property_error_drivers(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    columns: Sequence[str] = CONTRASTED_COLUMNS,
) -> DataFrame:
    """Compare mean ``logerror`` for each county, ZIP code and property category with the rest of the cleaned data.

    Runs Welch's t-test for each level and adjusts the p-values for multiple comparisons.
    """
    root = Workspace.of(spark, "property_error_drivers", out_dir).root
    with cached(property_snapshot(spark, data_dir, root)) as snapshot_df:
        contrasts_df = contrast_levels(
            clean_table(snapshot_df, ERROR).rows, columns, ERROR
        )
    return contrasts_df.withColumnsRenamed(
        {"mean": "mean_logerror", "rest_mean": "rest_mean_logerror"}
    )


def property_correlations(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    measures: Sequence[str] = CORRELATED_MEASURES,
) -> DataFrame:
    """Compute pairwise Pearson and Spearman correlations between ``measures`` in the cleaned snapshot."""
    root = Workspace.of(spark, "property_correlations", out_dir).root
    with cached(property_snapshot(spark, data_dir, root)) as snapshot_df:
        return correlations(clean_snapshot(snapshot_df).rows, measures)


def cleaning_threshold_audit(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Sequence[Sequence[float]] = AUDIT_THRESHOLDS,
) -> DataFrame:
    """Clean the snapshot with each threshold setting and report the dropped row counts and columns.

    A setting is (IQR multiplier, column completeness, row completeness). Its output is written to ``setting_<number>``.
    """
    workspace = Workspace.of(spark, "cleaning_threshold_audit", out_dir)

    def write_and_summarise(
        setting_no: int, outcome: CleaningOutcome, all_columns: list[str]
    ) -> tuple:
        num_retained = write_table(
            outcome.kept, workspace.path(f"setting_{setting_no}")
        ).count()
        num_missing, num_low, num_high, num_inliers = (
            outcome.verdicts[status] for status in ("missing", "low", "high", "kept")
        )
        dropped_columns = ",".join(sorted(set(all_columns) - set(outcome.kept.columns)))
        return (
            setting_no,
            outcome.fences.lower,
            outcome.fences.upper,
            num_missing,
            num_low,
            num_high,
            num_inliers - num_retained,
            num_retained,
            dropped_columns,
        )

    with cached(property_snapshot(spark, data_dir, workspace.root)) as snapshot_df:
        outcomes = audit_cleaning(
            snapshot_df, ERROR, [CleaningThresholds(*setting) for setting in settings]
        )
        rows = run_in_parallel(
            spark,
            [
                partial(write_and_summarise, *args, snapshot_df.columns)
                for args in enumerate(outcomes, 1)
            ],
        )
    schema = """setting_no int, lower_bound double, upper_bound double, rows_no_error bigint, rows_low bigint,
                rows_high bigint, rows_sparse bigint, rows_kept bigint, dropped_columns string"""
    return create_small_dataframe(spark, rows, schema)
