"""Training tables that use the cluster label as a feature, target or partition column."""

from pyspark.sql import DataFrame

from tabsift.functions.names import ColumnNames, as_list
from tabsift.operators.clustering.model import ClusterModel
from tabsift.operators.columns import select_columns
from tabsift.sources.parquet import write_table


def replace_features_by_cluster(
    df: DataFrame, model: ClusterModel, label: str = "cluster"
) -> DataFrame:
    """Replace the model's feature columns with the cluster label, dropping rows that cannot be assigned."""
    return model.members(df, cluster=None, label=label).drop(*model.features)


def cluster_as_target(
    df: DataFrame,
    model: ClusterModel,
    key: ColumnNames,
    features: ColumnNames,
    target: str = "cluster",
) -> DataFrame:
    """Return ``key``, ``features`` and the cluster label as ``target``.

    Columns used for clustering are rejected as features to prevent target leakage.
    """
    if leaking_features := [
        name for name in as_list(features) if name in model.features
    ]:
        raise ValueError(
            f"The clusters were made from {leaking_features}, so these cannot be features"
        )
    return select_columns(
        replace_features_by_cluster(df, model, target),
        [*as_list(key), *as_list(features), target],
    )


def write_cluster_tables(
    df: DataFrame, model: ClusterModel, path: str, label: str = "cluster"
) -> DataFrame:
    """Write each cluster to ``<path>/<label>=<name>``, overwriting all existing partitions, and return the table.

    The data files contain neither the label nor the model's feature columns. Rows are not
    shuffled, so a large cluster is written by many tasks.
    """
    return write_table(
        replace_features_by_cluster(df, model, label), path, partition_by=label
    )
