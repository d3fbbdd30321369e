"""Deduplicate identical rows into weighted rows, or index them to make each one unique."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabsift.functions.names import quoted
from tabsift.runtime import stage, get_target_parallelism

DUPLICATE_COUNT = "_copies"
DUPLICATE_INDEX = "_copy_number"

# Rows that occur more often than this are split into blocks and repartitioned before being exploded.
SMALL_DUPLICATE_COUNT = 16
BLOCK_SIZE = 32_768


def deduplicate_with_counts(df: DataFrame) -> DataFrame:
    """Return the distinct rows of ``df`` with their occurrence counts in the ``DUPLICATE_COUNT`` column."""
    return df.groupBy(*map(quoted, df.columns)).agg(F.count("*").alias(DUPLICATE_COUNT))


def with_duplicate_index(df: DataFrame, block_size: int = BLOCK_SIZE) -> DataFrame:
    """Add ``DUPLICATE_INDEX``, which numbers identical rows from 0 to give any table a deterministic composite key.

    Duplicates are aggregated before the shuffle and exploded after it, so frequent rows do not cause task skew.
    """
    skew_threshold = min(SMALL_DUPLICATE_COUNT, block_size)
    deduplicated_df = stage(deduplicate_with_counts(df))
    count = F.col(DUPLICATE_COUNT)
    block_start = F.col("_block_start")
    blocks_df = deduplicated_df.filter(count <= skew_threshold).withColumn(
        "_block_start", F.lit(0).cast("bigint")
    )
    skewed_df = deduplicated_df.filter(count > skew_threshold)
    if not skewed_df.isEmpty():
        split_df = skewed_df.withColumn(
            "_block_start",
            F.explode(F.sequence(F.lit(0), count - 1, F.lit(block_size))),
        )
        blocks_df = blocks_df.union(
            split_df.repartition(
                get_target_parallelism(df.sparkSession),
                block_start,
                *map(quoted, df.columns),
            )
        )
    duplicate_index = F.explode(
        F.sequence(block_start, F.least(block_start + block_size, count) - 1)
    )
    return blocks_df.withColumn(DUPLICATE_INDEX, duplicate_index).drop(
        DUPLICATE_COUNT, "_block_start"
    )
