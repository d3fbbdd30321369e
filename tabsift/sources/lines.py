"""Read text files as a DataFrame of numbered lines."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabsift.runtime import stage


def scan_lines(
    spark: SparkSession, path: str, line_sep: str | None = None
) -> DataFrame:
    """Return ``file_name`` and ``line_text``, with ``block`` and ``serial`` as sort keys valid within one scan."""
    return spark.read.text(path, lineSep=line_sep).select(
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("serial"),
        F.col("value").alias("line_text"),
    )


def read_lines(
    spark: SparkSession, path: str, line_sep: str | None = None
) -> DataFrame:
    """Return ``file_name`` (the full path), 1-based ``line_no`` and ``line_text`` for the files at ``path``.

    Large files are read in parallel blocks. Each block's line numbers are offset by the number of lines
    in the file's preceding blocks. If ``line_sep`` is omitted, any line break style ends a line.
    """
    # Materialize the nondeterministic serial numbers so that both uses below see the same values.
    lines = stage(scan_lines(spark, path, line_sep))
    blocks = lines.groupBy("file_name", "block").agg(
        F.max("serial").alias("last_serial"), F.count("*").alias("size")
    )
    last_line_no = F.sum("size").over(Window.partitionBy("file_name").orderBy("block"))
    offsets = stage(
        blocks.select(
            "file_name", "block", (last_line_no - F.col("last_serial")).alias("shift")
        )
    )
    joined_df = lines.join(offsets, ["file_name", "block"])
    return joined_df.select(
        "file_name", (F.col("serial") + F.col("shift")).alias("line_no"), "line_text"
    )


def base_name(file_path: Column) -> Column:
    """Extract the decoded file name from the URL-encoded path that Spark reports."""
    return F.url_decode(
        F.replace(F.substring_index(file_path, "/", -1), F.lit("+"), F.lit("%2B"))
    )
