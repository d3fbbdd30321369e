"""Parse fields and numbers from individual CSV lines."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Field values that are treated as missing.
MISSING_MARKERS = ("", "NA", "NaN")

# Possessive quantifiers keep matching linear-time and avoid stack overflows on long lines.
_FIELD_AND_COMMA = r'((?:[^,"]++|"[^"]*+"|")*+),'
_QUOTED_FIELD = r'(?s)\A"(.*)"\z'
_INTEGER = r"\A[+-]?[0-9]++\z"
_DECIMAL = r"\A[+-]?(?:[0-9]++(?:\.[0-9]*+)?|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"


def split_fields(line: Column) -> Column:
    """Split a line into raw fields, ignoring commas inside double quotes."""
    return F.regexp_extract_all(F.concat(line, F.lit(",")), F.lit(_FIELD_AND_COMMA), 1)


def field_value(field: Column) -> Column:
    """Unquote a raw field and trim surrounding spaces."""
    trimmed = F.trim(field)
    unquoted = F.replace(
        F.regexp_replace(trimmed, _QUOTED_FIELD, "$1"), F.lit('""'), F.lit('"')
    )
    return F.when(trimmed.startswith('"'), F.trim(unquoted)).otherwise(trimmed)


def is_missing_marker(value: Column) -> Column:
    """Check whether a string represents a missing value."""
    return value.isin(*MISSING_MARKERS)


def parse_integer(value: Column) -> Column:
    """Parse a string as a 64-bit integer, or return null if it is invalid."""
    return F.when(value.rlike(_INTEGER), value.try_cast("bigint"))


def parse_decimal(value: Column) -> Column:
    """Parse a string as a finite double, or return null. A plain cast would accept 'inf', '1e999' and '2.5d'."""
    number = value.try_cast("double")
    return F.when(value.rlike(_DECIMAL) & (F.abs(number) < float("inf")), number)
