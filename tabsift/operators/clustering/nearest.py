"""Nearest-centre assignment as generated SQL expressions, shared by fitting, scoring and streaming."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tabsift.functions.values import double_literal_sql, finite_sql

# Temporary columns: a row's flattened centres, the index of the nearest centre,
# the squared distance to it, and the squared distances to all centres.
CENTRES = "_centres"
NEAREST = "_nearest"
DISTANCE = "_distance"
DISTANCES = "_distances"
WORKING_COLUMNS = (CENTRES, NEAREST, DISTANCE, DISTANCES)


def flatten(centres: Sequence[Sequence[float]]) -> list[float]:
    """Flatten centres into the row-major layout used by the ``CENTRES`` column."""
    return [float(coordinate) for centre in centres for coordinate in centre]


def with_nearest(
    df: DataFrame,
    features: Sequence[str],
    scales: Sequence[float],
    max_clusters: int,
    centres: str = CENTRES,
) -> DataFrame:
    """Add ``NEAREST``, ``DISTANCE`` and ``DISTANCES``, given a column holding up to ``max_clusters`` centres per row.

    Ties go to the first centre. Distances are null unless all of a row's features are finite.
    """
    feature_aliases = [f"_x{axis}" for axis in range(len(features))]

    def build_distance_sql(cluster_id: int) -> str:
        offset = cluster_id * len(feature_aliases)
        diffs = [
            f"({x} - get({centres}, {offset + axis})) * {double_literal_sql(scales[axis])}"
            for axis, x in enumerate(feature_aliases)
        ]
        return " + ".join(f"pow({diff}, 2)" for diff in diffs)

    distances_sql = ", ".join(map(build_distance_sql, range(max(max_clusters, 2))))
    # Repeat the distances so that Spark's subexpression elimination compiles each into its own method. Otherwise,
    # with ten or more centres, the single generated method is too long for the JIT compiler and runs ten times slower.
    struct_sql = f"named_struct('each', array({distances_sql}), 'least', least({distances_sql})) AS _to"
    return (
        df.selectExpr(
            "*",
            *(
                f"{finite_sql(name)} AS {x}"
                for name, x in zip(features, feature_aliases, strict=True)
            ),
        )
        .selectExpr("*", struct_sql)
        .selectExpr(
            "*",
            f"INT(array_position(_to.each, _to.least) - 1) AS {NEAREST}",
            f"_to.least AS {DISTANCE}",
            f"_to.each AS {DISTANCES}",
        )
        .drop("_to", *feature_aliases)
    )
