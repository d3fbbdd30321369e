"""Preprocessing state fitted on training data and saved as a single JSON document."""

from collections.abc import Mapping
from dataclasses import asdict, dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tabsift.functions.names import ColumnNames
from tabsift.operators.encoding import MAX_LEVELS, OneHotEncoder
from tabsift.operators.outliers import Fences, fit_fences
from tabsift.operators.scaling import SCALED, MinMaxScaler
from tabsift.runtime import run_in_parallel
from tabsift.sources import filesystem


@dataclass(frozen=True)
class Preparation:
    """Outlier fences, min-max ranges and one-hot levels, fitted once and applied to new data."""

    fences: Mapping[str, Fences]
    scaler: MinMaxScaler
    encoder: OneHotEncoder

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        outlier_cols: ColumnNames,
        scale_cols: ColumnNames,
        encode_cols: ColumnNames = (),
        max_levels: int = MAX_LEVELS,
    ) -> "Preparation":
        """Fit the outlier fences, min-max scaler and one-hot encoder (up to ``max_levels`` levels) in parallel."""
        fit_tasks = [
            partial(fit_fences, df, outlier_cols),
            partial(MinMaxScaler.fit, df, scale_cols),
            partial(OneHotEncoder.fit, df, encode_cols, max_levels=max_levels),
        ]
        return cls(*run_in_parallel(df.sparkSession, fit_tasks))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Preparation":
        """Load the fitted state written by :meth:`save`."""
        state = filesystem.read_json(spark, path)
        fences = {name: Fences(**params) for name, params in state["fences"].items()}
        return cls(
            fences, MinMaxScaler(**state["scaler"]), OneHotEncoder(**state["encoder"])
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the fitted state as JSON."""
        filesystem.write_json(spark, path, asdict(self))

    def transform(self, df: DataFrame) -> DataFrame:
        """Append ``<name>_outlier``, ``<name>_scaled`` and prefixed one-hot columns. Supports streaming DataFrames."""
        flagged = df.withColumns(
            {
                f"{name}_outlier": ~fences.contain(name)
                for name, fences in self.fences.items()
            }
        )
        return self.encoder.append(
            self.scaler.transform(flagged, SCALED), prefixed=True
        )
