"""Parse CSV records and fields using the rules shared by spreadsheets, pandas and Python's ``csv`` module.

A double quote opens a quoted field only as the field's first character. Within a quoted field, quotes are
escaped by doubling, and delimiters and line breaks are literal. All other quotes and all backslashes are literal.
Outside quotes, CR, LF and CRLF each terminate a record.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Possessive quantifiers keep matching linear-time and avoid stack overflows on long inputs.
_QUOTED_CONTENT = r'(?:[^"]++|"")*+'


def ends_inside_quotes(text: Column, delimiter: str = ",") -> Column:
    """Check whether text that starts at a record boundary ends in an unterminated quoted field."""
    field_pattern, separator = _patterns(delimiter)
    return text.rlike(rf'\A(?:{field_pattern}[{separator}\r\n])*+"{_QUOTED_CONTENT}\z')


def split_records(text: Column, delimiter: str = ",") -> Column:
    """Split text that starts and ends outside quotes into records. Empty strings in the result should be ignored."""
    trimmed = F.btrim(text, F.lit("\r\n"))
    has_line_breaks = trimmed.contains("\r") | trimmed.contains("\n")
    field_pattern, separator = _patterns(delimiter)
    records = F.regexp_extract_all(
        trimmed, F.lit(rf"(?:{field_pattern}{separator})*+{field_pattern}"), 0
    )
    return F.when(has_line_breaks, records).otherwise(F.array(trimmed))


def record_fields(record: Column, delimiter: str = ",") -> Column:
    """Split a record into unquoted field values, preserving whitespace."""

    def unquote(field: Column) -> Column:
        quoted_content, suffix = (
            F.regexp_extract(field, rf'(?s)"({_QUOTED_CONTENT})"(.*)', group)
            for group in (1, 2)
        )
        content = F.concat(F.replace(quoted_content, F.lit('""'), F.lit('"')), suffix)
        return F.when(field.startswith('"'), content).otherwise(field)

    field_pattern, separator = _patterns(delimiter)
    fields = F.regexp_extract_all(
        F.concat(record, F.lit(delimiter)), F.lit(f"({field_pattern}){separator}"), 1
    )
    has_quoted_field = record.startswith('"') | record.contains(f'{delimiter}"')
    return F.when(has_quoted_field, F.transform(fields, unquote)).otherwise(
        F.split(record, separator)
    )


def _patterns(delimiter: str) -> tuple[str, str]:
    """Return the regex patterns for a field and for the delimiter."""
    if len(delimiter) != 1 or delimiter.isalnum() or delimiter in '"\r\n':
        raise ValueError(
            f"A delimiter is one character, and no letter, digit, quote or line break: {delimiter!r}"
        )
    separator = f"\\{delimiter}"
    return rf'(?:"{_QUOTED_CONTENT}"|(?!"))[^{separator}\r\n]*+', separator
