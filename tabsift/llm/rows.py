"""Row keys, deduplication and sampling for data whose ids may be null or duplicated."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tabsift.functions.names import column, unique_column_name
from tabsift.functions.values import typed_literal
from tabsift.llm.text import sanitize_text

_TIE_BREAK_RANGE = 2**52


def row_key(df: DataFrame, key: str, text: str) -> Column:
    """Build a null-safe join key from a row's id and the hash of its text."""
    # Match the nullable fields of materialized keys. Otherwise, joining to them adds a cast and another shuffle.
    key_schema = (
        StructType()
        .add("id", df.select(column(key)).schema[0].dataType)
        .add("text_hash", "long")
    )
    return F.struct(column(key), F.xxhash64(sanitize_text(text))).cast(key_schema)


def deduplicate_by_key(
    df: DataFrame, key: str, tie_break_cols: Sequence[str] = ()
) -> DataFrame:
    """Return one row per value of ``key``. Each task drops its local duplicates before the shuffle."""
    sort_key = (
        F.to_json(F.struct(*map(column, tie_break_cols)))
        if tie_break_cols
        else column(key)
    )
    rank_col = unique_column_name("place", df)
    ranked_df = df.withColumn(
        rank_col, F.row_number().over(Window.partitionBy(column(key)).orderBy(sort_key))
    )
    return ranked_df.filter(F.col(rank_col) == 1).drop(rank_col)


def binary_labels(labels: DataFrame, key: str, label: str) -> DataFrame:
    """Return one 0/1 ``label`` per ``id``, dropping null ids, non-binary values and ids with conflicting labels."""
    value = column(label).try_cast("double")
    valid_df = labels.filter(column(key).isNotNull() & value.isin(0.0, 1.0))
    averaged_df = valid_df.groupBy(column(key).alias("id")).agg(
        F.avg(value).alias("label")
    )
    return averaged_df.filter(F.col("label").isin(0.0, 1.0)).withColumn(
        "label", F.col("label").cast("int")
    )


def draw(
    df: DataFrame, key: str, quotas: Sequence[int], stratum_col: str | None = None
) -> list[pa.Table]:
    """Collect a deterministic sample of at most ``quotas[s]`` rows, distinct by ``key``, from each stratum s.

    Without ``stratum_col``, all rows form one stratum. Strata are counted first so that the scan emits
    few surplus rows, regardless of the number of partitions.
    """
    stratum = F.lit(0) if stratum_col is None else column(stratum_col)
    hashed_df = df.withColumns(
        {
            "_stratum": stratum,
            "_ticket": F.pmod(F.xxhash64(column(key)), F.lit(_TIE_BREAK_RANGE)),
        }
    )
    stratum_sizes = dict(
        hashed_df.groupBy("_stratum").agg(F.approx_count_distinct("_ticket")).collect()
    )
    padded_quotas = [3 * quota // 2 + 50 for quota in quotas]
    thresholds = [
        _TIE_BREAK_RANGE * quota / max(1, stratum_sizes.get(i, 0))
        for i, quota in enumerate(padded_quotas)
    ]
    scaled_hash = (
        F.col("_ticket") / typed_literal(thresholds, "array<double>")[F.col("_stratum")]
    )
    candidates_df = hashed_df.filter(scaled_hash < 1).dropDuplicates(
        ["_stratum", "_ticket"]
    )
    sample = candidates_df.orderBy(scaled_hash).limit(2 * sum(padded_quotas)).toArrow()
    strata, sample = sample["_stratum"].to_numpy(), sample.select(df.columns)
    return [
        sample.filter(strata == i).slice(0, quota) for i, quota in enumerate(quotas)
    ]
