"""Select, rename and classify columns. These operators read only the schema."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import NumericType, StringType

from tabsift.functions.names import (
    ColumnNames,
    as_list,
    quoted,
    require_columns,
    require_distinct_names,
)


def select_columns(
    df: DataFrame,
    columns: Sequence[str | int],
    aliases: Mapping[str, str] | None = None,
) -> DataFrame:
    """Select columns by exact name or by position, renaming those listed in ``aliases``."""
    names = require_columns(
        df, [df.columns[item] if isinstance(item, int) else item for item in columns]
    )
    selected_df = df.selectExpr(*map(quoted, names))
    return selected_df.withColumnsRenamed(dict(aliases)) if aliases else selected_df


def remove_columns(df: DataFrame, names: ColumnNames) -> DataFrame:
    """Drop columns. Unlike ``DataFrame.drop``, raise an error if a column does not exist."""
    return df.drop(*require_columns(df, names))


def rename_leading(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Rename the leading columns by position. Remaining columns are unchanged; extra names are ignored."""
    new_names = [*names[: len(df.columns)], *df.columns[len(names) :]]
    require_distinct_names(new_names)
    return df.toDF(*new_names)


def normalize_names(df: DataFrame) -> DataFrame:
    """Lower-case every column name and replace dots with underscores."""
    return rename_leading(df, [name.lower().replace(".", "_") for name in df.columns])


def text_columns(df: DataFrame) -> list[str]:
    """Return the names of string columns in schema order."""
    return [field.name for field in df.schema if isinstance(field.dataType, StringType)]


def non_text_columns(df: DataFrame) -> list[str]:
    """Return the names of all non-string columns, including booleans, dates and timestamps."""
    return [
        field.name for field in df.schema if not isinstance(field.dataType, StringType)
    ]


def numeric_columns(df: DataFrame) -> list[str]:
    """Return the names of numeric columns, including numeric IDs and codes, in schema order."""
    return [
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    ]


def resolve_columns_or_numeric(df: DataFrame, names: ColumnNames | None) -> list[str]:
    """Return ``names`` validated against the schema, or all numeric columns if ``names`` is None."""
    return numeric_columns(df) if names is None else require_columns(df, names)


def split_features_and_target(
    df: DataFrame, target: str, key: ColumnNames, features: ColumnNames | None = None
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into a feature table X and a target table y, both including the join key ``key``.

    X contains ``features``, which defaults to all columns except the key and target.
    """
    key = as_list(key)
    features = (
        [name for name in df.columns if name not in (*key, target)]
        if features is None
        else as_list(features)
    )
    if target in features:
        raise ValueError(f"The target {target!r} cannot be a feature")
    return select_columns(df, [*key, *features]), select_columns(df, [*key, target])
