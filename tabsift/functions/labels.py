"""Map codes and cluster IDs to readable labels."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def recode(value: Column, mapping: Mapping) -> Column:
    """Look up ``value`` in a small mapping; unmapped values become null."""
    if not mapping:
        return F.lit(None).cast("string")
    (first_code, first_label), *remaining = mapping.items()
    result = F.when(value == F.lit(first_code), F.lit(first_label))
    for code, label in remaining:
        result = result.when(value == F.lit(code), F.lit(label))
    return result


def prefix_label(value: Column, prefix: str) -> Column:
    """Cast ``value`` to a string and prepend ``prefix``, e.g. ``cluster_0``. Nulls are preserved."""
    return F.concat(F.lit(prefix), value.cast("string"))
