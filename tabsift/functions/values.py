"""Missing-value handling: null and NaN both count as missing, and statistics also exclude infinities.

The ``*_sql`` helpers return SQL strings. Operators that process every column of a wide table use them
because parsing one expression takes a single JVM call, whereas the Column API takes dozens.
"""

import json
from collections.abc import Iterable
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, StructField

from tabsift.functions.names import column, quoted


def is_floating(field: StructField) -> bool:
    """Check whether the field has a floating-point type and can therefore contain NaN."""
    return isinstance(field.dataType, (DoubleType, FloatType))


def nan_to_null_sql(field: StructField) -> str:
    """Return SQL for the field's value, with NaN replaced by null."""
    name = quoted(field.name)
    return f"nanvl({name}, NULL)" if is_floating(field) else name


def nan_to_null_select_list(fields: Iterable[StructField]) -> list[str]:
    """Build a select list that replaces NaN with null in ``fields``, preserving column names."""
    return [
        (
            f"{nan_to_null_sql(f)} AS {quoted(f.name)}"
            if is_floating(f)
            else quoted(f.name)
        )
        for f in fields
    ]


def finite_sql(name: str) -> str:
    """Return SQL that casts the column to double and replaces non-finite values with null."""
    value = f"DOUBLE({quoted(name)})"
    return f"IF(abs({value}) < DOUBLE('inf'), {value}, NULL)"


def double_literal_sql(value: float | None) -> str:
    """Format ``value`` as a SQL double literal without loss of precision."""
    return "DOUBLE(NULL)" if value is None else f"DOUBLE('{float(value)!r}')"


def finite_or_null(name: str) -> Column:
    """Cast the column to double and replace non-finite values with null."""
    return F.expr(finite_sql(name))


def all_finite(names: Iterable[str]) -> Column:
    """Build a filter requiring finite values in all ``names``, in a form that supports predicate pushdown."""
    predicates = [
        f"{name} > DOUBLE('-inf') AND {name} < DOUBLE('inf')"
        for name in map(quoted, names)
    ]
    return F.expr(" AND ".join(predicates))


def count_non_missing(fields: Iterable[StructField]) -> Column:
    """Count the non-missing values across ``fields`` in each row."""
    terms = [f"DOUBLE({nan_to_null_sql(field)} IS NOT NULL)" for field in fields] or [
        "0"
    ]
    # Pairwise summation keeps the expression tree shallow on wide tables. The terms are doubles
    # because the optimizer may rewrite an integer sum as one long chain, causing a stack overflow.
    while len(terms) > 1:
        terms = [
            f"({' + '.join(terms[start : start + 2])})"
            for start in range(0, len(terms), 2)
        ]
    return F.expr(terms[0]).cast("int")


def typed_literal(value: Any, data_type: str) -> Column:
    """Convert nested lists and dictionaries to a single literal of ``data_type``.

    Spark passes such literals to generated code by reference, so a loop that changes only the value
    reuses the compiled code.
    """
    return F.from_json(F.lit(json.dumps(value)), data_type)


def truncate_to_month(name: str) -> Column:
    """Truncate a date or timestamp column to the first day of the month."""
    return F.trunc(column(name).cast("date"), "month")
