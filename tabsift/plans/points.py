"""Jobs that parse CSV files of 2-D points and cluster the points.

Input lines are read from the ``point_lines`` table, or from the files in ``csv_dir`` if it is provided.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabsift.operators.clustering import KMeans
from tabsift.operators.clustering.diagnostics import ELBOW_COUNTS, elbow_table
from tabsift.operators.csv_lines import OK, infer_column_types, parse_numbers
from tabsift.operators.splitting import (
    EXPLORATION_SPLIT,
    SPLIT,
    assign_splits,
    is_train,
)
from tabsift.plans import catalog
from tabsift.plans.workspace import Workspace
from tabsift.runtime import stage
from tabsift.sources.lines import base_name, read_lines
from tabsift.sources.parquet import write_tables

KEY = "line_id"
AXES = ("x", "y")
TRAIN_CLUSTERS = 4
TRAIN_SEED = 123
FULL_DATA_CLUSTERS = 8


def csv_scan(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    csv_dir: str | None = None,
) -> DataFrame:
    """Parse each point file using its own header and validate every line.

    Writes valid rows to ``points`` and the remaining lines, with their status, to ``quarantine``.
    """
    workspace = Workspace.of(spark, "csv_scan", out_dir)
    lines = _parse_lines(_lines(spark, data_dir, csv_dir))
    write_tables(
        {
            "points": _select_valid_points(lines).drop(KEY),
            "quarantine": _select_quarantined_lines(lines),
        },
        workspace.folder,
    )
    return lines.select(KEY, "file_name", "status", *AXES)


def csv_infer_types(
    spark: SparkSession, data_dir: str, csv_dir: str | None = None
) -> DataFrame:
    """Infer the schema of each point file from a full scan."""
    return infer_column_types(_lines(spark, data_dir, csv_dir))


def point_clusters(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    csv_dir: str | None = None,
) -> DataFrame:
    """Read the point files, assign train/validate/test splits, and fit k-means (k=4) on the training set.

    Writes labelled training points to ``train``, centroids to ``centres`` and rejected lines to ``quarantine``.
    """
    lines = _parse_lines(_lines(spark, data_dir, csv_dir))
    points = assign_splits(_select_valid_points(lines), KEY, EXPLORATION_SPLIT)
    train_df = points.filter(is_train()).drop(SPLIT)
    fit_result = KMeans(AXES, seed=TRAIN_SEED).fit(train_df, TRAIN_CLUSTERS)
    tables = {
        "train": fit_result.model.assign(train_df),
        "centres": fit_result.recentred().table(spark),
        "quarantine": _select_quarantined_lines(lines),
    }
    write_tables(tables, Workspace.of(spark, "point_clusters", out_dir).folder)
    labelled_df = fit_result.model.assign(points).withColumn(
        "cluster", F.when(is_train(), F.col("cluster"))
    )
    centroid = fit_result.mean_of(F.col("cluster"))
    return labelled_df.withColumns(
        {f"centre_{name}": centroid[axis] for axis, name in enumerate(AXES)}
    )


def point_clusters_whole(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    csv_dir: str | None = None,
) -> DataFrame:
    """Fit k-means (k=8) on all valid points and return the centroids, cluster sizes and inertia.

    Writes labelled points to ``points`` and rejected lines to ``quarantine``.
    """
    lines = _parse_lines(_lines(spark, data_dir, csv_dir))
    fit_result = KMeans(AXES).fit(_select_valid_points(lines), FULL_DATA_CLUSTERS)
    tables = {
        "points": fit_result.model.assign(_select_valid_points(lines)),
        "quarantine": _select_quarantined_lines(lines),
    }
    write_tables(tables, Workspace.of(spark, "point_clusters_whole", out_dir).folder)
    return fit_result.table(spark, prefix="centre_").withColumn(
        "total_points", F.lit(fit_result.rows).cast("bigint")
    )


def point_elbow_curve(
    spark: SparkSession, data_dir: str, csv_dir: str | None = None
) -> DataFrame:
    """Return the best inertia on the training set and its elbow score for each k from 2 to 11."""
    points = assign_splits(
        _select_valid_points(_parse_lines(_lines(spark, data_dir, csv_dir))),
        KEY,
        EXPLORATION_SPLIT,
    )
    return elbow_table(
        spark,
        KMeans(AXES, seed=TRAIN_SEED).sweep(points.filter(is_train()), ELBOW_COUNTS),
    )


def csv_folder_clusters(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    k: int = FULL_DATA_CLUSTERS,
) -> DataFrame:
    """Parse each CSV file in ``data_dir`` using its own header and fit k-means with ``k`` clusters.

    File extensions are optional. Writes labelled points to ``points``, centroids to ``centres`` and rejected
    lines to ``quarantine``.
    """
    lines = _parse_lines(_read_csv_lines(spark, data_dir))
    fit_result = KMeans(AXES).fit(_select_valid_points(lines), k)
    labelled_df = fit_result.model.assign(lines).selectExpr(
        "file_name", "line_no AS line_position", "status", *AXES, "cluster"
    )
    tables = {
        "points": labelled_df.filter(F.col("status") == OK).drop("status"),
        "centres": fit_result.recentred().table(spark),
        "quarantine": _select_quarantined_lines(lines).withColumnRenamed(
            "line_no", "line_position"
        ),
    }
    write_tables(tables, Workspace.of(spark, "csv_folder_clusters", out_dir).folder)
    return labelled_df


def _lines(spark: SparkSession, data_dir: str, csv_dir: str | None) -> DataFrame:
    return (
        catalog.point_lines(spark, data_dir)
        if csv_dir is None
        else _read_csv_lines(spark, csv_dir)
    )


def _read_csv_lines(spark: SparkSession, folder: str) -> DataFrame:
    lines = read_lines(spark, folder).withColumn(
        "file_name", base_name(F.col("file_name"))
    )
    return lines.select(F.xxhash64("file_name", "line_no").alias(KEY), "*")


def _parse_lines(lines: DataFrame) -> DataFrame:
    """Parse the lines and materialize the result to avoid reparsing. Raw text is kept only for quarantined lines."""
    parsed_df = parse_numbers(lines, AXES)
    return stage(
        parsed_df.withColumn(
            "line_text", F.when(F.col("status") != OK, F.col("line_text"))
        )
    )


def _select_valid_points(lines: DataFrame) -> DataFrame:
    return lines.filter(F.col("status") == OK).select(KEY, *AXES)


def _select_quarantined_lines(lines: DataFrame) -> DataFrame:
    return lines.filter(F.col("status") != OK).select(
        "file_name", "line_no", "line_text", "status"
    )
