"""Nearest-centre assignment for an arbitrarily large table of centres.

Brute-force distance expressions suit a few dozen centres. This module uses the triangle inequality to prune
nearly all centres without computing their distances; see :mod:`tabsift.operators.clustering.centre_walk`.
"""

import math
from collections.abc import Callable, Sequence
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, IntegerType, StructType

from tabsift.functions.names import column, unique_column_name, require_columns
from tabsift.functions.values import all_finite
from tabsift.operators.clustering.centre_walk import NearestCentreSearch
from tabsift.operators.ordering import running_total
from tabsift.runtime import stage

# At this block size, the pairwise distance matrix of the centres takes 64 MB per task.
BLOCK_CENTRES = 2048


def with_nearest_centre(
    df: DataFrame,
    centres: DataFrame,
    features: Sequence[str],
    label_col: str,
    output_col: str = "nearest",
    block_centres: int = BLOCK_CENTRES,
) -> DataFrame:
    """Add ``output_col``, a struct of the nearest centre's ``squared_distance`` and ``label``, and ``measured``.

    ``measured`` counts the distances computed. The result matches a brute-force search, with ties broken by
    the lowest label. Centres with a null label or a non-finite feature are ignored. The struct is null if no
    valid centre remains, or if the row has a non-finite feature.

    Rows are not shuffled. Centres are sent to tasks in blocks of at most ``block_centres``, and each block
    after the first requires another pass over a materialized copy of the rows.
    """
    coordinates = [
        column(name).cast("double") for name in require_columns(df, features)
    ]
    valid_centres_df = centres.filter(
        column(label_col).isNotNull() & all_finite(require_columns(centres, features))
    )
    coord_cols = [f"axis{axis}" for axis in range(len(features))]
    unique_centres_df = stage(
        valid_centres_df.select(column(label_col), *coordinates)
        .toDF("label", *coord_cols)
        .distinct()
    )
    label_type = unique_centres_df.schema["label"].dataType

    best_col = unique_column_name("_best", df)
    candidate_col = unique_column_name("_found", df)
    result_df = df.withColumn(best_col, F.lit(None).cast(_result_type(label_type)))
    for block_index, block_df in enumerate(
        _split_into_blocks(unique_centres_df, block_centres)
    ):
        labels, *centre_coords = (
            block_df.toArrow()
            .sort_by([(name, "ascending") for name in block_df.columns])
            .columns
        )
        search_udf = _search(
            NearestCentreSearch(np.array(centre_coords)),
            labels.combine_chunks(),
            label_type,
        )
        result_df = (stage(result_df) if block_index else result_df).withColumn(
            candidate_col, search_udf(*coordinates)
        )
        distance_count = F.col(candidate_col)["measured"] + F.coalesce(
            F.col(best_col)["measured"], F.lit(0)
        )
        result_df = result_df.withColumn(
            best_col,
            F.least(best_col, candidate_col).withField("measured", distance_count),
        ).drop(candidate_col)
    return result_df.withColumn(output_col, F.col(best_col)).drop(best_col)


def nearest_centre_expr(
    centres: Sequence[Sequence[float]], features: Sequence[str], scales: Sequence[float]
) -> Column:
    """Return the :func:`with_nearest_centre` struct for a list of centres, labelled by index. Supports streaming."""
    coordinates = [column(name).cast("double") for name in features]
    candidates = []
    for indices in batched(range(len(centres)), BLOCK_CENTRES):
        searcher = NearestCentreSearch(
            np.array([centres[i] for i in indices], float).T, scales
        )
        candidates.append(
            _search(searcher, pa.array(indices, pa.int32()), IntegerType())(
                *coordinates
            )
        )
    return F.array_min(F.array(*candidates))


def _split_into_blocks(centres: DataFrame, block_size: int) -> list[DataFrame]:
    """Split the centres into pseudo-random blocks of at most ``block_size``.

    Each block spans the whole feature space, so every row finds a nearby centre and its search stops early.
    """
    num_blocks = math.ceil(centres.count() / block_size)
    if num_blocks <= 1:
        return [centres] * num_blocks
    hashed_df = centres.withColumns(
        {"ticket": F.xxhash64(*centres.columns), "one": F.lit(1)}
    )
    numbered_df = stage(
        running_total(hashed_df, ["ticket", *centres.columns], "one", "place")
    )
    block_bounds = (
        (i * block_size + 1, (i + 1) * block_size) for i in range(num_blocks)
    )
    return [
        numbered_df.filter(F.col("place").between(*bounds)).select(centres.columns)
        for bounds in block_bounds
    ]


def _result_type(label_type: DataType) -> StructType:
    return (
        StructType()
        .add("squared_distance", "double")
        .add("label", label_type)
        .add("measured", "long")
    )


def _search(
    searcher: NearestCentreSearch, labels: pa.Array, label_type: DataType
) -> Callable[..., Column]:
    result_type = _result_type(label_type)

    def search_batch(*arrays: pa.Array) -> pa.Array:
        points = np.array([array.to_numpy(zero_copy_only=False) for array in arrays])
        is_finite = np.isfinite(points).all(axis=0)
        nearest_indices, distances, distance_counts = searcher.search(
            points[:, is_finite]
        )
        results = pa.StructArray.from_arrays(
            [distances, labels.take(nearest_indices), distance_counts],
            result_type.names,
        )
        return results.take(pa.array(is_finite.cumsum() - 1, mask=~is_finite))

    return F.arrow_udf(search_batch, result_type)
