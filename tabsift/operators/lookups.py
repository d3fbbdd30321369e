"""Decode code columns using lookup tables, and report how well the tables cover the data."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabsift.functions.names import column
from tabsift.operators.columns import select_columns
from tabsift.operators.joins import lookup_join


@dataclass(frozen=True)
class CodeTable:
    """A lookup table with one row per code. ``code`` names the join key in both this table and the data."""

    name: str
    rows: DataFrame
    code: str
    description: str
    decoded_as: str


def decode(df: DataFrame, code_tables: Sequence[CodeTable]) -> DataFrame:
    """Left join the description of each code, preserving all rows. Null or unknown codes decode to null."""
    for table in code_tables:
        lookup = select_columns(
            table.rows,
            [table.code, table.description],
            {table.description: table.decoded_as},
        )
        df = lookup_join(df, lookup, table.code, "left")
    return df


def code_coverage(df: DataFrame, code_tables: Sequence[CodeTable]) -> DataFrame:
    """Count records per code table and code, for every code found in the table or in ``df``.

    ``status`` is 'no_code' for null, 'unknown' for a code missing from the table, 'unused' for a code
    with no records, 'undescribed' for a code with no description, and 'decoded' otherwise.
    """
    code_structs = [
        F.struct(F.lit(t.name).alias("lookup_name"), column(t.code).alias("code"))
        for t in code_tables
    ]
    code_counts = (
        df.select(F.inline(F.array(*code_structs)))
        .groupBy("lookup_name", "code")
        .count()
    )
    lookups = [
        table.rows.select(
            F.lit(table.name).alias("lookup_name"),
            column(table.code).alias("code"),
            column(table.description).alias("description"),
            F.lit(True).alias("listed"),
        )
        for table in code_tables
    ]
    per_code = code_counts.join(
        reduce(DataFrame.unionByName, lookups), ["lookup_name", "code"], "full"
    )
    status = (
        F.when(F.isnull("code"), "no_code")
        .when(F.isnull("listed"), "unknown")
        .when(F.isnull("count"), "unused")
        .when(F.isnull("description"), "undescribed")
        .otherwise("decoded")
    )
    record_count = F.coalesce("count", F.lit(0)).alias("record_count")
    return per_code.select(
        "lookup_name", "code", "description", status.alias("status"), record_count
    )
