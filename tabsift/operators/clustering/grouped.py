"""Fit a separate k-means model per group, for any number of groups of any size.

No task loads a whole group. Initial centres are computed from each group's bounded grid summary. All distinct
initializations are then updated by joins and aggregations over all rows, and their centres stay in a DataFrame.
"""

from collections.abc import Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabsift.functions.names import column, require_columns
from tabsift.functions.values import all_finite
from tabsift.operators.clustering import seeding
from tabsift.operators.clustering.kmeans import DEFAULT_SEED, MAX_ITERATIONS, NUM_STARTS
from tabsift.operators.clustering.nearest import (
    CENTRES,
    DISTANCE,
    NEAREST,
    WORKING_COLUMNS,
    with_nearest,
)
from tabsift.operators.columns import select_columns
from tabsift.operators.joins import lookup_join
from tabsift.operators.scaling import SCALED, scale_within_groups
from tabsift.runtime import cached, stage, get_target_parallelism

MAX_CELLS_PER_GROUP = 65_536
# A group has converged when no centre would move by more than this fraction of the RMS point-to-centre distance.
TOLERANCE = 0.02

# Serialize the seeding module by value so the package need not be installed on executors.
cloudpickle.register_pickle_by_value(seeding)


def cluster_within_groups(
    df: DataFrame,
    group_col: str,
    features: Sequence[str],
    k: int,
    num_starts: int = NUM_STARTS,
    seed: int = DEFAULT_SEED,
    max_updates: int = MAX_ITERATIONS,
) -> DataFrame:
    """Cluster the rows of each group on their features, min-max scaled within the group.

    Adds ``<feature>_scaled``, ``cluster`` and ``k``, which is lower than requested for a group with too few
    distinct points. Rows with a null group key or a non-finite feature are dropped.
    """
    valid_df = df.filter(
        column(group_col).isNotNull() & all_finite(require_columns(df, features))
    )
    scaled_df = scale_within_groups(valid_df, group_col, features, SCALED)
    scaled_cols = [name + SCALED for name in features]
    coord_cols = [f"x{axis}" for axis in range(len(features))]
    with cached(
        select_columns(scaled_df, [group_col, *scaled_cols]).toDF("group", *coord_cols)
    ) as points:
        active_df = stage(_init_centres(points, coord_cols, k, num_starts, seed))
        finished_dfs = []
        for iteration in range(max_updates + 1):
            fits_df = stage(_run_lloyd_iteration(points, active_df, coord_cols, k))
            is_finished = F.col("settled") | F.lit(iteration == max_updates)
            finished_dfs.append(fits_df.filter(is_finished))
            active_df = fits_df.filter(~is_finished).select(
                "group", "start", F.col("updated").alias(CENTRES)
            )
            if active_df.isEmpty():
                break
    # Single precision masks summation-order noise, so equal fits tie and the lowest start index is chosen.
    best_centres = F.min(F.struct(F.log("inertia").cast("float"), "start", CENTRES))[
        CENTRES
    ].alias(CENTRES)
    models_df = (
        reduce(DataFrame.union, finished_dfs)
        .groupBy(F.col("group").alias(group_col))
        .agg(best_centres)
    )
    assigned_df = with_nearest(
        lookup_join(scaled_df, models_df, group_col),
        scaled_cols,
        [1.0] * len(coord_cols),
        k,
    )
    output_exprs = {
        "k": (F.size(CENTRES) / len(coord_cols)).cast("int"),
        "cluster": F.col(NEAREST),
    }
    return assigned_df.withColumns(output_exprs).drop(*WORKING_COLUMNS)


def _centroid_expr(coord_cols: Sequence[str], precision: str = "DOUBLE") -> Column:
    # Clamp to [min, max] so the mean of identical points is exactly that point.
    return F.expr(
        f"array({', '.join(f'greatest(min({x}), least(max({x}), {precision}(avg({x}))))' for x in coord_cols)})"
    )


def _init_centres(
    points: DataFrame, coord_cols: list[str], k: int, num_starts: int, seed: int
) -> DataFrame:
    bins_per_axis = int(MAX_CELLS_PER_GROUP ** (1 / len(coord_cols)))
    bin_exprs = [
        F.expr(f"least(floor({x} * {bins_per_axis}), {bins_per_axis - 1})")
        for x in coord_cols
    ]
    # Single precision drops the digits that depend on row order, keeping initialization reproducible.
    cells_df = points.groupBy("group", *bin_exprs).agg(
        F.count("*").alias("weight"), _centroid_expr(coord_cols, "FLOAT").alias("mean")
    )

    def draw_distinct_starts(table: pa.Table) -> pa.Table:
        means = (
            table["mean"].combine_chunks().flatten().to_numpy().reshape(len(table), -1)
        )
        order = np.lexsort(means.T)
        weights = table["weight"].to_numpy()[order]
        initial_centres = seeding.draw_starts(
            means[order], weights, np.ones(len(coord_cols)), k, num_starts, seed
        )
        centres = np.unique(initial_centres.reshape(num_starts, -1), axis=0)
        group_keys = table["group"].take([0] * len(centres))
        return pa.table(
            {
                "group": group_keys,
                "start": np.arange(len(centres)),
                CENTRES: list(centres),
            }
        )

    schema = f"group {points.schema['group'].dataType.simpleString()}, start bigint, {CENTRES} array<double>"
    repartitioned_df = cells_df.select("group", "weight", "mean").repartition(
        get_target_parallelism(points.sparkSession), "group"
    )
    return repartitioned_df.groupBy("group").applyInArrow(draw_distinct_starts, schema)


def _run_lloyd_iteration(
    points: DataFrame, models_df: DataFrame, coord_cols: list[str], k: int
) -> DataFrame:
    """Run one Lloyd iteration for every group and start.

    Returns the current centres, their ``inertia``, the convergence flag ``settled`` and the ``updated`` centres.
    """
    num_dims = len(coord_cols)
    starts_df = models_df.groupBy("group").agg(
        F.collect_list(F.struct("start", CENTRES)).alias("starts")
    )
    exploded_df = lookup_join(points, starts_df, "group").select(
        "group", *coord_cols, F.inline("starts")
    )
    cluster_stats_df = (
        with_nearest(exploded_df, coord_cols, [1.0] * num_dims, k)
        .groupBy("group", "start", NEAREST)
        .agg(
            F.count("*").alias("size"),
            F.sum(DISTANCE).alias("inertia"),
            _centroid_expr(coord_cols).alias("mean"),
            F.expr(" OR ".join(f"min({x}) < max({x})" for x in coord_cols)).alias(
                "can_split"
            ),
            F.expr(
                f"array({', '.join(f'max({x}) - min({x})' for x in coord_cols)})"
            ).alias("extent"),
        )
        .join(models_df, ["group", "start"])
    )
    squared_shift_sql = " + ".join(
        f"pow(mean[{axis}] - {CENTRES}[{NEAREST} * {num_dims} + {axis}], 2)"
        for axis in range(num_dims)
    )
    fits_df = cluster_stats_df.groupBy("group", "start", CENTRES).agg(
        F.sum("inertia").alias("inertia"),
        F.expr("sort_array(collect_list(mean)) AS means"),
        F.expr(
            f"max({squared_shift_sql}) <= {TOLERANCE**2} * sum(inertia) / sum(size) AS at_rest"
        ),
        F.expr("max(IF(can_split, struct(inertia, mean, extent), NULL)) AS loosest"),
    )
    # If a group has fewer than k clusters, split the splittable cluster with the highest inertia. The new
    # centre is offset slightly from the mean along the widest axis, so it takes the points on that side.
    needs_split = F.expr(f"size(means) < {k} AND loosest IS NOT NULL")
    widest_axis_sql = "array_position(loosest.extent, array_max(loosest.extent)) - 1"
    new_centre = F.expr(
        f"transform(loosest.mean, (x, axis) -> x + IF(axis = {widest_axis_sql}, loosest.extent[axis] * 1e-6, 0))"
    )
    no_empty_clusters = F.size("means") * num_dims == F.size(CENTRES)
    converged = F.col("at_rest") & no_empty_clusters & ~needs_split
    updated_centres = F.flatten(
        F.when(needs_split, F.array_append("means", new_centre)).otherwise(
            F.col("means")
        )
    )
    return fits_df.select(
        "group",
        "start",
        CENTRES,
        "inertia",
        converged.alias("settled"),
        updated_centres.alias("updated"),
    )
