"""One-hot encoding of string columns into 0/1 indicator columns."""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from itertools import chain, count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabsift.functions.labels import prefix_label
from tabsift.functions.names import ColumnNames, column, require_columns
from tabsift.functions.values import typed_literal
from tabsift.operators.columns import text_columns
from tabsift.operators.joins import lookup_join
from tabsift.operators.profile import frequencies
from tabsift.runtime import collect_bounded, stage
from tabsift.sources.parquet import write_table

# Each level becomes a column. For higher cardinality, raise ``max_levels`` or use a LevelTable.
MAX_LEVELS = 10_000


@dataclass(frozen=True)
class OneHotEncoder:
    """One-hot encoder holding each column's levels. With ``drop_first``, the first level has no indicator.

    Missing values and levels not seen during fitting are encoded as all zeros.
    """

    levels: Mapping[str, Sequence[str]]
    drop_first: bool = True

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        columns: ColumnNames | None = None,
        drop_first: bool = True,
        max_levels: int = MAX_LEVELS,
    ) -> "OneHotEncoder":
        """Fit on the distinct values of ``columns`` (all string columns by default), sorted by code point.

        Raises an error if the total number of levels exceeds ``max_levels``.
        """
        names = text_columns(df) if columns is None else require_columns(df, columns)
        if not names:
            return cls({}, drop_first)
        level_rows = collect_bounded(
            frequencies(df, names).drop("frequency"), max_levels, f"levels in {names}"
        )
        return cls(
            {
                name: sorted(
                    level for source_col, level in level_rows if source_col == name
                )
                for name in names
            },
            drop_first,
        )

    @property
    def indicators(self) -> list[tuple[str, str]]:
        """The (column, level) pair for each indicator, in output order."""
        return [(name, level) for name in self.levels for level in self._encoded(name)]

    def indicator_values(self) -> list[Column]:
        """Return a 0/1 expression for each indicator, in output order."""
        return [
            _cast_to_string(name).eqNullSafe(level).cast("int")
            for name, level in self.indicators
        ]

    def append(
        self, df: DataFrame, prefixed: bool = False, reserved: Sequence[str] = ()
    ) -> DataFrame:
        """Append indicator columns named ``<level>``, or ``<column>_<level>`` if ``prefixed``.

        Spark column names are case-insensitive. A name that collides with an existing or ``reserved`` name
        is prefixed, then given a numeric suffix if it still collides: ``Male``, ``gender_male``, ``gender_male_2``.
        Levels that are empty or start with an underscore (like temporary columns) are always prefixed.
        """
        require_columns(df, self.levels)
        names = self._column_names([*df.columns, *reserved], prefixed)
        return df.select(
            "*",
            *(
                value.alias(name)
                for value, name in zip(self.indicator_values(), names, strict=True)
            ),
        )

    def replace(self, df: DataFrame) -> DataFrame:
        """Append prefixed indicator columns and drop the source columns."""
        return self.append(df, prefixed=True).drop(*self.levels)

    def set_ordinals(self) -> Column:
        """Return the sparse encoding: the indices in :attr:`indicators` of each row's active indicators."""
        indices, offset = [], 0
        for name in self.levels:
            encoded_levels = self._encoded(name)
            position = F.array_position(
                typed_literal(encoded_levels, "array<string>"), _cast_to_string(name)
            )
            indices.append(F.when(position > 0, position + (offset - 1)).otherwise(-1))
            offset += len(encoded_levels)
        return F.array_remove(F.array(*indices).cast("array<int>"), -1)

    def set_labels(self, separator: str) -> list[Column]:
        """Return ``<column><separator><level>`` for each column's active indicator, or null if there is none."""
        return [
            F.when(
                _cast_to_string(name).isin(self._encoded(name)),
                _prefixed_label(name, separator),
            )
            for name in self.levels
        ]

    def unseen_labels(self, separator: str) -> list[Column]:
        """For each column, return ``<column><separator><value>`` if the value is an unseen level, otherwise null."""
        return [
            F.when(
                ~_cast_to_string(name).isin(list(self.levels[name])),
                _prefixed_label(name, separator),
            )
            for name in self.levels
        ]

    def _encoded(self, name: str) -> list[str]:
        return list(self.levels[name][int(self.drop_first) :])

    def _column_names(self, existing_names: Iterable[str], prefixed: bool) -> list[str]:
        used_names = {name.lower() for name in existing_names}
        names = []
        for source_col, level in self.indicators:
            prefixed_name = f"{source_col}_{level}"
            unprefixed = (
                [] if prefixed or not level or level.startswith("_") else [level]
            )
            candidates = chain(
                unprefixed,
                [prefixed_name],
                (f"{prefixed_name}_{suffix}" for suffix in count(2)),
            )
            names.append(
                next(name for name in candidates if name.lower() not in used_names)
            )
            used_names.add(names[-1].lower())
        return names


@dataclass(frozen=True)
class LevelTable:
    """Levels of any cardinality, stored in a DataFrame with ``column_name``, ``level`` and ``has_indicator``.

    Produces a sparse one-hot encoding in which each column's first level has no indicator.
    """

    table: DataFrame

    @classmethod
    def fit(cls, df: DataFrame, columns: ColumnNames | None = None) -> "LevelTable":
        """Fit on the distinct values of ``columns`` (all string columns by default)."""
        levels = stage(
            frequencies(df, columns).select(
                "column_name", F.col("value_text").alias("level")
            )
        )
        first_levels = levels.groupBy("column_name").agg(F.min("level").alias("first"))
        joined = lookup_join(levels, first_levels, "column_name")
        return cls(
            joined.selectExpr("column_name", "level", "level != first AS has_indicator")
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "LevelTable":
        """Load a level table written by :meth:`save`."""
        return cls(spark.read.parquet(path))

    def save(self, path: str) -> None:
        """Write the levels as Parquet."""
        write_table(self.table, path)

    def transform(
        self, df: DataFrame, columns: ColumnNames, separator: str = "="
    ) -> DataFrame:
        """Add the active ``indicators`` and the ``unseen_levels`` as arrays of ``<column><separator><value>``."""
        flag_cols = {
            name: f"_has_indicator{i}"
            for i, name in enumerate(require_columns(df, columns))
        }
        for name, flag in flag_cols.items():
            levels_df = self.table.filter(F.col("column_name") == name).select(
                "level", "has_indicator"
            )
            df = lookup_join(
                df.withColumn("_level", _cast_to_string(name)),
                levels_df.toDF("_level", flag),
                "_level",
                "left",
            )
        indicators = [
            F.when(F.col(flag), _prefixed_label(name, separator))
            for name, flag in flag_cols.items()
        ]
        unseen = [
            F.when(F.isnull(flag), _prefixed_label(name, separator))
            for name, flag in flag_cols.items()
        ]
        df = df.withColumn("indicators", F.array_compact(F.array(*indicators)))
        return df.withColumn("unseen_levels", F.array_compact(F.array(*unseen))).drop(
            "_level", *flag_cols.values()
        )


def _cast_to_string(name: str) -> Column:
    return column(name).cast("string")


def _prefixed_label(name: str, separator: str) -> Column:
    return prefix_label(column(name), name + separator)
