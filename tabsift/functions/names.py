"""Helpers for column names that may contain dots, spaces or backticks."""

from collections import Counter
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ColumnNames = str | Iterable[str]


def as_list(names: ColumnNames) -> list[str]:
    """Normalize one or more column names to a list."""
    return [names] if isinstance(names, str) else list(names)


def quoted(name: str) -> str:
    """Quote ``name`` as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def column(name: str) -> Column:
    """Reference a column by its literal name, without treating dots as nested field access."""
    return F.col(quoted(name))


def unique_column_name(name: str, *dfs: DataFrame) -> str:
    """Derive a temporary column name from ``name`` that does not collide with any column in ``dfs``."""
    existing_names = {col_name.lower() for df in dfs for col_name in df.columns}
    while name.lower() in existing_names:
        name += "_"
    return name


def require_columns(df: DataFrame, names: ColumnNames) -> list[str]:
    """Return ``names`` as a list, or raise if any are missing from ``df``."""
    required = as_list(names)
    available = set(df.columns)
    if missing := [name for name in required if name not in available]:
        raise ValueError(f"The table lacks the columns {missing}; it has {df.columns}")
    return required


def require_distinct_names(names: Iterable[str]) -> None:
    """Raise on case-insensitive duplicate names, which would be ambiguous in Spark."""
    name_counts = Counter(name.lower() for name in names)
    if duplicates := sorted(name for name, count in name_counts.items() if count > 1):
        raise ValueError(f"Column names clash: {duplicates}")
