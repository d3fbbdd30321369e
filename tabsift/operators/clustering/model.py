"""The cluster model and its fit statistics."""

import math
from collections.abc import Sequence
from dataclasses import asdict, dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabsift.functions.names import quoted, require_columns
from tabsift.functions.values import all_finite, typed_literal
from tabsift.operators.clustering.many_centres import nearest_centre_expr
from tabsift.operators.clustering.nearest import (
    CENTRES,
    DISTANCE,
    NEAREST,
    WORKING_COLUMNS,
    flatten,
    with_nearest,
)
from tabsift.runtime import create_small_dataframe
from tabsift.sources import filesystem

# Above this many centres, assignment prunes them using the triangle inequality. Results are bitwise identical.
MAX_SPELLED_OUT = 64


@dataclass(frozen=True)
class ClusterModel:
    """Cluster centres in unscaled units, numbered from 0 and optionally named.

    Distance is Euclidean, with the difference in each feature multiplied by its entry in ``scales``.
    """

    features: Sequence[str]
    scales: Sequence[float]
    centres: Sequence[Sequence[float]]
    names: Sequence[str] | None = None

    def __post_init__(self):
        if any(
            len(values) != len(self.features) for values in (self.scales, *self.centres)
        ):
            raise ValueError(
                f"The scales and every centre need one value for each of {list(self.features)}"
            )
        if (
            self.names is not None
            and not len(self.names) == len(set(self.names)) == self.k
        ):
            raise ValueError(
                f"{self.k} centres need {self.k} different names, not {list(self.names)}"
            )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "ClusterModel":
        """Load a model written by :meth:`save`."""
        return cls(**filesystem.read_json(spark, path))

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model as JSON."""
        filesystem.write_json(spark, path, asdict(self))

    @property
    def k(self) -> int:
        """The number of clusters."""
        return len(self.centres)

    @property
    def labels(self) -> list[str]:
        """The cluster names, defaulting to ``cluster_0``, ``cluster_1``, and so on."""
        return (
            [f"cluster_{cluster_id}" for cluster_id in range(self.k)]
            if self.names is None
            else list(self.names)
        )

    def named(self, names: Sequence[str]) -> "ClusterModel":
        """Return a copy of the model with the given cluster names."""
        return replace(self, names=list(names))

    def label_of(self, cluster: Column) -> Column:
        """Return the label for a cluster ID."""
        return typed_literal(self.labels, "array<string>")[cluster]

    def squared_distance(self, a: Sequence[float], b: Sequence[float]) -> float:
        """Return the scaled squared distance between two points."""
        return math.fsum(
            ((x - y) * scale) ** 2
            for x, y, scale in zip(a, b, self.scales, strict=True)
        )

    def assign(
        self,
        df: DataFrame,
        cluster: str | None = "cluster",
        label: str | None = None,
        distance: str | None = None,
    ) -> DataFrame:
        """Add the ID, label and squared distance of each row's nearest centre, omitting outputs with no column name.

        The outputs are null unless all of a row's features are finite. Streaming DataFrames are supported.
        """
        cluster_id = F.col(NEAREST)
        return self._score(
            df,
            {
                cluster: cluster_id,
                label: self.label_of(cluster_id),
                distance: F.col(DISTANCE),
            },
        )

    def members(
        self,
        df: DataFrame,
        cluster: str | None = "cluster",
        label: str | None = None,
        distance: str | None = None,
    ) -> DataFrame:
        """Assign clusters as in :meth:`assign`, dropping rows that cannot be assigned."""
        valid_df = df.filter(
            all_finite(require_columns(df, self.features)) & F.lit(self.k > 0)
        )
        # Neither value can be null here, and coalesce marks them as non-nullable. Otherwise, a downstream
        # null check or join on them makes Spark recompute all distances in a filter.
        cluster_id = F.coalesce(F.col(NEAREST), F.lit(0))
        cluster_label = F.coalesce(self.label_of(cluster_id), F.lit(""))
        return self._score(
            valid_df,
            {cluster: cluster_id, label: cluster_label, distance: F.col(DISTANCE)},
        )

    def _score(self, df: DataFrame, outputs: dict[str | None, Column]) -> DataFrame:
        require_columns(df, self.features)
        if self.k > MAX_SPELLED_OUT:
            nearest = nearest_centre_expr(self.centres, self.features, self.scales)
            scored_df = df.withColumns(
                {NEAREST: nearest["label"], DISTANCE: nearest["squared_distance"]}
            )
        else:
            with_centres_df = df.withColumn(
                CENTRES, typed_literal(flatten(self.centres), "array<double>")
            )
            scored_df = with_nearest(
                with_centres_df, self.features, self.scales, self.k
            )
        return scored_df.withColumns(
            {name: value for name, value in outputs.items() if name}
        ).drop(*WORKING_COLUMNS)


@dataclass(frozen=True)
class ClusterFit:
    """A model with the exact size, mean and inertia of each cluster over all rows of a table.

    Inertia is the sum of squared distances to the centre. An empty cluster's mean is its centre.
    """

    model: ClusterModel
    sizes: Sequence[int]
    means: Sequence[Sequence[float]]
    inertias: Sequence[float]

    @property
    def rows(self) -> int:
        """The total row count across all clusters."""
        return sum(self.sizes)

    @property
    def inertia(self) -> float:
        """The total inertia across all clusters."""
        return math.fsum(self.inertias)

    def recentred(self) -> "ClusterFit":
        """Return a copy with each centre moved to its cluster's mean, without reassigning rows."""
        shifts = map(self.model.squared_distance, self.model.centres, self.means)
        inertias = [
            max(0.0, total - size * shift)
            for total, size, shift in zip(self.inertias, self.sizes, shifts)
        ]
        return replace(
            self, model=replace(self.model, centres=self.means), inertias=inertias
        )

    def size_of(self, cluster: Column) -> Column:
        """Return the cluster size for a cluster ID."""
        return typed_literal(self.sizes, "array<bigint>")[cluster]

    def mean_of(self, cluster: Column) -> Column:
        """Return the cluster mean for a cluster ID, as an array in feature order."""
        return typed_literal(self.means, "array<array<double>>")[cluster]

    def table(self, spark: SparkSession, prefix: str = "") -> DataFrame:
        """Return one row per ``cluster`` with its centre as ``<prefix><feature>``, ``cluster_size`` and ``inertia``."""
        features_ddl = ", ".join(
            f"{quoted(prefix + name)} double" for name in self.model.features
        )
        stats = zip(self.model.centres, self.sizes, self.inertias, strict=True)
        rows = [
            (cluster_id, *centre, size, inertia)
            for cluster_id, (centre, size, inertia) in enumerate(stats)
        ]
        return create_small_dataframe(
            spark,
            rows,
            f"cluster int, {features_ddl}, cluster_size bigint, inertia double",
        )
