"""Build a training mix from raw documents: toxicity filtering, deduplication, decontamination, PII redaction, mixing.

Each stage takes the Spark session, the previous stage's output and the source table directory. Stages accept
empty DataFrames and nulls in any column, treat null text as empty, and never truncate text. All stages except
the last preserve the input columns, regardless of their names.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabsift.functions.names import unique_column_name
from tabsift.llm.decontamination import drop_contaminated
from tabsift.llm.jobs import NEAR_DUPLICATES, SOURCE_WEIGHTS, toxicity_model
from tabsift.llm.mixing import mix_sources
from tabsift.llm.pii import SpanClassifier, with_evidence
from tabsift.runtime import scratch_group, stage
from tabsift.sources.parquet import read_table


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with toxicity probability above 0.5. Empty texts are kept; duplicates get the same result."""
    return toxicity_model(spark, sf_dir).drop_toxic(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest-ID document per near-duplicate group. Duplicate rows form a group, as do all empty texts.

    Ties on ID are broken by a text hash and then the other columns, so the result is independent of row order.
    """
    return NEAR_DUPLICATES.deduplicate(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item. Empty texts are kept; duplicates get the same result."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholders and update ``n_chars``, if present, for changed texts. No rows are dropped."""
    original_col = unique_column_name("original", docs)
    evidence_col = unique_column_name("evidence", docs)
    scanned = stage(with_evidence(docs, output=evidence_col)).withColumn(
        original_col, F.col("text")
    )
    redacted = (
        SpanClassifier.fit(scanned, evidence=evidence_col)
        .redact(scanned, evidence=evidence_col)
        .drop(evidence_col)
    )
    n_chars = F.when(F.col("text") != F.col(original_col), F.length("text")).otherwise(
        F.col("n_chars")
    )
    return (
        redacted.withColumn("n_chars", n_chars)
        if "n_chars" in docs.columns
        else redacted
    ).drop(original_col)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the text chunks in the training mix; ``slot`` and ``position`` define the training order.

    Unselected documents, such as empty ones, produce no rows. Duplicate rows are counted separately.
    """
    return mix_sources(docs, SOURCE_WEIGHTS).texts()


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("personal_data", redact_personal_data),
    ("mixing", mix_to_weights),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents, materializing each result as Parquet in the scratch space."""
    docs = read_table(spark, sf_dir, "documents")
    for name, transform in STAGES:
        with scratch_group(name):
            docs = stage(transform(spark, docs, sf_dir))
    return docs
