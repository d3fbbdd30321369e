"""Predefined jobs for the documents, labels, benchmark, pages, conversations and files tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabsift.llm.chat import ChatFormatter
from tabsift.llm.collocations import CollocationMiner
from tabsift.llm.decontamination import (
    MIN_ITEM_WORDS,
    is_contaminated,
    with_benchmark_matches,
)
from tabsift.llm.fingerprints import BottomKSketcher
from tabsift.llm.licenses import scan_licenses
from tabsift.llm.mixing import mix_sources
from tabsift.llm.periodic_runs import RunFinder, with_runs
from tabsift.llm.pii import CERTAIN_KINDS, SpanClassifier, with_evidence
from tabsift.llm.quality import CoTraining, extract_document_features
from tabsift.llm.simhash import SimHashDedup, as_hex
from tabsift.llm.tokens import COUNT_COLUMNS, Vocabulary, with_token_counts
from tabsift.llm.toxicity import ToxicityModel
from tabsift.llm.urls import (
    ALLOW,
    BLOCK,
    BLOCKLIST_RULES,
    Rule,
    sort_by_specificity,
    with_url_verdicts,
)
from tabsift.runtime import stage
from tabsift.sources.parquet import read_table

# Assigned round-robin to the sources, sorted by name.
SOURCE_WEIGHTS = (5, 2, 1)
SITE_RULES = (
    Rule.site(BLOCK, "net", "/"),
    Rule.site(ALLOW, "example.net", "/en/"),
    Rule.site(BLOCK, "example.com", "/de/"),
    Rule.site(ALLOW, "org", "/fr/"),
)
NEAR_DUPLICATES = SimHashDedup(shingle_words=4, radius=4)
FOLDS = 5
MATCH_SORT_KEYS = ("is_excerpt", "distance", "item_id")


def benchmark_contamination(
    spark: SparkSession, data_dir: str, min_item_words: int = MIN_ITEM_WORDS
) -> DataFrame:
    """Flag documents that contain a benchmark item or a long excerpt of one, allowing for word edits and typos.

    ``n_items`` counts items of any length, but only those with at least ``min_item_words`` words set ``contaminated``.
    ``item_id``, ``distance`` and ``is_excerpt`` describe the closest match, ranking full items before excerpts.
    """
    documents = read_table(spark, data_dir, "documents")
    benchmark = read_table(spark, data_dir, "benchmark")
    best_match = F.array_min(
        F.transform(
            "matches",
            lambda match: F.struct(*(match[name] for name in MATCH_SORT_KEYS)),
        )
    )
    return with_benchmark_matches(documents, benchmark).select(
        "doc_id",
        is_contaminated(F.col("matches"), min_item_words).alias("contaminated"),
        F.size("matches").alias("n_items"),
        *(best_match[name].alias(name) for name in reversed(MATCH_SORT_KEYS)),
    )


def file_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the declared or inherited license for each row of ``files`` (file_id, repository, path, text)."""
    return scan_licenses(read_table(spark, data_dir, "files"))


def document_fingerprints(
    spark: SparkSession, data_dir: str, k: int = BottomKSketcher.k
) -> DataFrame:
    """Compute each document's bottom-k ``sketch`` and estimated ``distinct_shingles`` count."""
    sketcher = BottomKSketcher(k)
    sketches = sketcher.with_sketches(read_table(spark, data_dir, "documents"))
    return sketches.select(
        "doc_id",
        "sketch",
        sketcher.distinct_shingles(F.col("sketch")).alias("distinct_shingles"),
    )


def source_mix(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Return the word count each document contributes to a corpus-sized mixture, using each at most three times."""
    return mix_sources(
        read_table(spark, data_dir, "documents"), SOURCE_WEIGHTS, seed=seed
    ).usage()


def token_counts(
    spark: SparkSession, data_dir: str, vocabulary_path: str | None = None
) -> DataFrame:
    """Count the words, WordPiece tokens and out-of-vocabulary words in each document."""
    counts = with_token_counts(
        read_table(spark, data_dir, "documents"), Vocabulary.read(vocabulary_path)
    )
    return counts.select("doc_id", *COUNT_COLUMNS)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page using the most specific matching site rule, falling back to the blocklist patterns.

    ``rule`` holds the site rule applied and ``pattern`` the blocklist rule applied. Hosts are matched as written.
    """
    rules = [*sort_by_specificity(SITE_RULES), *BLOCKLIST_RULES]
    verdicts = with_url_verdicts(
        read_table(spark, data_dir, "pages"), rules, bare_host=False
    )
    is_site_rule = F.col("rule").isin(*(rule.name for rule in SITE_RULES))
    site_rule = F.when(is_site_rule, F.col("rule"))
    pattern = F.when(~is_site_rule, F.col("rule"))
    return verdicts.select(
        "page_id",
        "host",
        "path",
        site_rule.alias("rule"),
        "verdict",
        pattern.alias("pattern"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each document is high quality. ``held_out`` labels are excluded from training."""
    features = extract_document_features(read_table(spark, data_dir, "documents"))
    model = CoTraining().fit(features, _training_labels(spark, data_dir))
    scored = model.score(features).withColumnRenamed("id", "doc_id")
    predictions = scored.select(
        *_prediction_columns(), "content_score", "metadata_score"
    )
    return predictions.withColumn("keep", F.col("predicted") == 1)


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the minimum ID in its near-duplicate group."""
    groups = NEAR_DUPLICATES.groups(read_table(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", as_hex(F.col("fingerprint")))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the PII spans in each document, formatted as ``kind:start:end``.

    The per-kind counts and ``base_sha256`` cover ``certain`` spans; ``spans`` also includes classifier detections.
    """

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def count_spans(kind: str) -> Column:
        return (
            F.size(F.filter("spans", lambda span: span.kind == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    evidence_df = stage(
        with_evidence(read_table(spark, data_dir, "documents")).select(
            "doc_id", "evidence"
        )
    )
    spans_df = SpanClassifier.fit(evidence_df, evidence="evidence").with_spans(
        evidence_df, evidence="evidence"
    )
    return spans_df.select(
        "doc_id",
        *(count_spans(kind.name) for kind in CERTAIN_KINDS),
        F.sha2(format_spans(F.filter("spans", lambda span: span.certain)), 256).alias(
            "base_sha256"
        ),
        format_spans(F.col("spans")).alias("spans"),
        F.size("spans").cast("long").alias("n_spans"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each document is toxic. ``held_out`` labels are excluded from training."""
    return (
        toxicity_model(spark, data_dir)
        .score(read_table(spark, data_dir, "documents"))
        .select(*_prediction_columns())
    )


def formatted_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each conversation as training text, with spans for its turns and for the assistant content."""
    return ChatFormatter().format(read_table(spark, data_dir, "conversations"))


def collapsed_repetitions(
    spark: SparkSession,
    data_dir: str,
    min_words: int = RunFinder.min_words,
    min_repeats: int = RunFinder.min_repeats,
) -> DataFrame:
    """Return each document's runs of consecutive repeats and its text with those runs collapsed."""
    runs_df = with_runs(
        read_table(spark, data_dir, "documents"), RunFinder(min_words, min_repeats)
    )
    return runs_df.select("doc_id", "runs", "collapsed")


def phrase_collocations(
    spark: SparkSession, data_dir: str, top: int = CollocationMiner.top
) -> DataFrame:
    """Return the top-scoring bigram and trigram collocations for each language."""
    return CollocationMiner(top=top).mine(read_table(spark, data_dir, "documents"))


def toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Fit the toxicity lexicon on the labelled documents, excluding the held-out set."""
    return ToxicityModel().fit(
        read_table(spark, data_dir, "documents"), _training_labels(spark, data_dir)
    )


def _is_held_out() -> Column:
    return F.coalesce(
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % FOLDS == 0,
        F.lit(False),
    )


def _training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "labels").filter(~_is_held_out())


def _prediction_columns() -> list[Column]:
    predicted = (F.col("score") >= 0.5).cast("int")
    return [
        F.col("doc_id"),
        _is_held_out().alias("held_out"),
        F.col("score"),
        predicted.alias("predicted"),
    ]
