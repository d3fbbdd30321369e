"""Two disjoint feature views of a document: text content and page metadata."""

import zlib
from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

from tabsift.llm.text import scalar_text_udf, let, split_words

# The most common English, German, French and Spanish function words. Frequent in prose, rare in lists and junk.
FUNCTION_WORDS = (
    *("the", "of", "and", "to", "in", "is", "that", "with"),
    *("der", "die", "das", "und", "mit", "nicht"),
    *("le", "la", "les", "et", "des", "est"),
    *("el", "de", "que", "y", "los", "en"),
)
SHORT_LINE_CHARS = 30
# Number of hash buckets shared by all categorical columns.
CATEGORY_BUCKETS = 128
# Number of hash buckets for character trigrams and for words, respectively.
TRIGRAM_BUCKETS = 191
WORD_BUCKETS = 64
# Quantized value of a bucket when a text's n-grams are uniformly distributed.
QUANTIZATION_SCALE = 16


def content_features(text: Column) -> Column:
    """Compute numeric features for a text's character classes, word usage, lexical diversity and repetition."""

    def build_features(parsed: Column) -> Column:
        full_text = parsed["whole"]
        words = parsed["words"]
        non_letters = parsed["others"]
        lines = parsed["lines"]
        function_words = F.filter(words, lambda word: word.isin(*FUNCTION_WORDS))
        duplicate_line_chars = F.length(full_text) - F.length(
            F.array_join(F.array_distinct(lines), "\n")
        )
        ratios = F.array(
            _safe_ratio(
                F.regexp_count(full_text, F.lit(r"\p{Lu}")), F.length(full_text)
            ),
            _safe_ratio(
                F.regexp_count(non_letters, F.lit(r"\p{N}")), F.length(full_text)
            ),
            _safe_ratio(
                F.regexp_count(non_letters, F.lit(r"[.,;:]")), F.length(full_text)
            ),
            _safe_ratio(
                F.regexp_count(non_letters, F.lit(r"[!?]")), F.length(full_text)
            ),
            _safe_ratio(
                F.regexp_count(non_letters, F.lit(r"""[^\s\p{N}.,;:!?'"()-]""")),
                F.length(full_text),
            ),
            _safe_ratio(F.length(non_letters), F.length(full_text)),
            _safe_ratio(F.size(words), F.length(full_text)),
            _safe_ratio(F.size(function_words), F.size(words)),
            _safe_ratio(F.size(F.array_distinct(words)), F.size(words)),
            _safe_ratio(duplicate_line_chars, F.length(full_text)),
        )
        # Append the square roots so that a linear model can capture non-linear effects.
        return let(
            ratios,
            lambda values: F.concat(
                values, F.transform(values, lambda value: F.sqrt(value))
            ),
        )

    def parse_text(full_text: Column) -> Column:
        return F.struct(
            full_text.alias("whole"),
            split_words(F.lower(full_text)).alias("words"),
            F.regexp_replace(full_text, r"[\p{L}\p{M}]+", "").alias("others"),
            F.split(full_text, "\n").alias("lines"),
        )

    return let(let(text, parse_text), build_features)


def ngram_features(text: Column) -> Column:
    """Hash character trigrams and words into buckets, quantizing the square root of each frequency to a byte."""
    return scalar_text_udf(_ngram_profile, "array<tinyint>")(text)


def layout_features(text: Column) -> Column:
    """Compute numeric features for page size and layout, using only line lengths."""

    def build_features(lengths: Column) -> Column:
        total_chars = F.aggregate(lengths, F.lit(0), lambda acc, length: acc + length)
        short_lines = F.filter(lengths, lambda length: length < SHORT_LINE_CHARS)
        return F.array(
            F.log1p(total_chars),
            F.log(F.size(lengths)),
            F.log1p(F.array_max(lengths)),
            F.log1p(F.array_min(lengths)),
            F.sqrt(total_chars / F.size(lengths)),
            _safe_ratio(F.size(short_lines), F.size(lengths)),
            _safe_ratio(F.size(F.array_distinct(lengths)), F.size(lengths)),
        )

    return let(
        F.transform(F.split(text, "\n"), lambda line: F.length(line)), build_features
    )


def category_buckets(categorical_cols: Sequence[Column]) -> Column:
    """Hash each categorical column, such as source or language, to a bucket index. Null is its own category."""
    hashes = [
        F.xxhash64(F.lit(position), col.cast("string"))
        for position, col in enumerate(categorical_cols)
    ]
    return F.array(*(F.pmod(value, F.lit(CATEGORY_BUCKETS)) for value in hashes)).cast(
        "array<int>"
    )


def _safe_ratio(numerator: Column, denominator: Column) -> Column:
    return numerator / F.greatest(denominator, F.lit(1))


def _ngram_profile(text: str) -> np.ndarray:
    code_points = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    trigram_hashes = (
        (code_points[:-2] * 65_599 + code_points[1:-1]) * 65_599 + code_points[2:]
    ) * 2_654_435_761
    word_hashes = np.fromiter(map(zlib.crc32, text.lower().encode().split()), np.uint32)
    histograms = [
        np.bincount(hashes % num_buckets, minlength=num_buckets)
        * num_buckets
        / max(1, len(hashes))
        for hashes, num_buckets in (
            (trigram_hashes, TRIGRAM_BUCKETS),
            (word_hashes, WORD_BUCKETS),
        )
    ]
    return np.minimum(
        np.rint(QUANTIZATION_SCALE * np.sqrt(np.concatenate(histograms))), 127
    ).astype(np.int8)
