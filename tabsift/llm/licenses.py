"""Detect the licence of every file in a set of repositories, using only DataFrame functions.

Licence files and the legal notices inside other files are matched to templates by cosine similarity of
sparse unigram and bigram TF-IDF vectors. A file that declares no licence inherits one from the licence
file in its nearest ancestor directory.
"""

import re
from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabsift.functions.names import column
from tabsift.functions.values import typed_literal
from tabsift.llm.license_templates import ALL_RIGHTS_RESERVED, TEMPLATES, Template
from tabsift.llm.text import let, sanitize_text
from tabsift.operators.joins import lookup_join, shuffled_lookup_join
from tabsift.runtime import create_small_dataframe, stage, get_target_parallelism

UNRECOGNISED = "NOASSERTION"

# Suffixes allowed in a licence filename, in addition to licence names and versions.
FILE_SUFFIXES = ("txt", "md", "markdown", "rst", "adoc", "html", "lesser", "lib")
# Keywords that mark a line as part of a legal notice. Templates they do not cover contribute extra keywords.
LEGAL_KEYWORDS = (
    *(
        "licen",
        "copyright",
        "rights",
        "permi",
        "warrant",
        "liab",
        "distribut",
        "later version",
    ),
    *("public domain", "creative commons", "cc by", "cc-by", "cc0 ", "gpl"),
)
# Maximum distance between consecutive keyword lines in the same notice.
NOTICE_GAP_LINES = 6
# Minimum similarity for a high-confidence match.
CONFIDENT_SIMILARITY = 0.7

# Copyright years and holders vary between files and do not help identify the licence.
_COPYRIGHT_HOLDER = r"(?i)copyright *(?:\(c\)|©|[0-9]{4})[^\n.;]{0,200}?(?=[\n.;]|all rights|licen|under|\z)"
_PARAGRAPH_BREAK = r"\n[^\p{L}\p{N}\n]*+\n"
_SENTENCE_BREAK = r"(?<=[.!?])\s+(?=[^\p{N}])|\n(?=[^\p{L}\n]*+(?:Copyright|SPDX))"
_SPDX_OPERAND = r"[A-Za-z0-9](?:[A-Za-z0-9.+-]{0,100}[A-Za-z0-9+])?"
_SPDX_TAG = rf"(?i)SPDX-License-Identifier: *(\(*{_SPDX_OPERAND}\)*(?: +(?:AND|OR|WITH) +\(*{_SPDX_OPERAND}\)*)*+)"
# Phrases indicating that a file declares its own terms, whether or not they match a template.
_CUSTOM_TERMS = r"(?i)licen[cs]ed under|under the terms of|(copying|distribut)[^.]{0,80}(prohibited|not permitted)"
_VERSION_LINE = r"(?i)^\W*+(version|v)\W*+[0-9]"
_TOKEN = r"\p{L}+|[0-9]+(?:\.[0-9]+)?"


def scan_licenses(
    files: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    *,
    min_similarity: float = 0.6,
    key: str = "file_id",
    repository: str = "repository",
    path: str = "path",
    text: str = "text",
) -> DataFrame:
    """Return ``key``, repository, path, license, origin, similarity and license_path for each row of ``files``.

    ``origin`` is 'license_file', 'header' (a notice anywhere in the file), 'inherited' or 'none', and
    ``license_path`` is the file that declares the licence. A licence file that matches no template gets
    'NOASSERTION', which is inherited like any licence. A header with unrecognised terms also gets 'NOASSERTION'.
    An SPDX tag takes precedence over other text; its AND and OR operators are kept and its exceptions dropped.
    A licence grant always takes precedence over a bare 'all rights reserved'.
    Within a file the first high-confidence match is used, since notices for bundled works come later. Otherwise,
    and among licence files in the same directory, the highest similarity is used, with ties broken by name.

    Null repositories are treated as one repository. Files with a null path are excluded from inheritance, and
    null or empty text declares no licence. Texts are never truncated. Duplicate rows and null keys are
    preserved, other columns are ignored regardless of name, and empty input returns an empty result.
    """
    path_parts = F.filter(
        F.split(column(path).cast("string"), "/"), lambda part: ~part.isin("", ".")
    )
    is_license_file = F.coalesce(
        F.try_element_at(path_parts, F.lit(-1)).rlike(
            _license_filename_pattern(templates)
        ),
        F.lit(False),
    )
    keywords = _build_keywords(templates)
    dir_parts = F.slice(
        path_parts, 1, F.greatest(F.array_size(path_parts) - 1, F.lit(0))
    )
    notices = F.when(is_license_file, F.array(sanitize_text(text))).otherwise(
        extract_legal_notices(sanitize_text(text), keywords)
    )
    file_notices = stage(
        files.select(
            column(key).alias("id"),
            column(path).alias("path"),
            F.struct(
                column(repository).alias("repository"), dir_parts.alias("steps")
            ).alias("directory"),
            is_license_file.alias("is_license_file"),
            F.transform(
                notices, lambda notice: F.regexp_replace(notice, _COPYRIGHT_HOLDER, "")
            ).alias("notices"),
        )
    ).withColumn(
        "wording",
        F.md5(F.concat_ws("\0", F.col("is_license_file").cast("string"), "notices")),
    )

    # Many files share a header or licence text, so deduplicate before matching. The result is
    # small but CPU-intensive to match, so repartition it across all cores.
    unique_notices = file_notices.filter(F.size("notices") > 0).select(
        "wording", "is_license_file", "notices"
    )
    unique_notices = stage(unique_notices.dropDuplicates(["wording"])).repartition(
        get_target_parallelism(files.sparkSession), "wording"
    )
    matches = unique_notices.join(
        _best_matches(unique_notices, templates, keywords, min_similarity),
        "wording",
        "left",
    )
    classified = lookup_join(
        file_notices.drop("notices"),
        _classify_licenses(matches, templates),
        "wording",
        "left",
    )
    own_finding = F.when(
        F.isnotnull("license"),
        _license_finding(
            F.col("license"), F.col("similarity"), F.col("path").alias("path")
        ),
    )
    classified = stage(
        classified.select(
            "id", "path", "directory", "is_license_file", own_finding.alias("own")
        )
    )

    # Paths compress so well that their stored size is unreliable for choosing a broadcast join.
    resolved = shuffled_lookup_join(
        classified, _resolve_inherited_licenses(classified), "directory", "left"
    )
    # 'All rights reserved' in a header is boilerplate that does not override the directory's licence.
    can_inherit = F.isnull("own") | (
        (F.col("own.license") == ALL_RIGHTS_RESERVED) & ~F.col("is_license_file")
    )
    is_inherited = can_inherit & F.isnotnull("inherited")
    finding = F.when(is_inherited, F.col("inherited")).otherwise(F.col("own"))
    origin = (
        F.when(is_inherited, "inherited")
        .when(F.isnull("own"), "none")
        .when(F.col("is_license_file"), "license_file")
    )
    return resolved.select(
        F.col("id").alias(key),
        "directory.repository",
        "path",
        finding["license"].alias("license"),
        origin.otherwise("header").alias("origin"),
        finding["similarity"].alias("similarity"),
        finding["path"].alias("license_path"),
    )


def extract_legal_notices(
    text: Column, keywords: Sequence[str] = LEGAL_KEYWORDS
) -> Column:
    """Extract all blocks of nearby lines containing ``keywords``, each with its trailing version line, if any."""

    def extract_from_lines(lines: Column) -> Column:
        def group_into_notices(matched_indices: Column) -> Column:
            def is_boundary(earlier: Column, later: Column) -> Column:
                return F.coalesce(later - earlier > NOTICE_GAP_LINES, F.lit(True))

            def join_lines(first: Column, last: Column) -> Column:
                version_lines = (
                    F.get(lines, last + 1)
                    .rlike(_VERSION_LINE)
                    .eqNullSafe(True)
                    .cast("int")
                )
                return F.array_join(
                    F.slice(lines, first + 1, last - first + 1 + version_lines), "\n"
                )

            starts = F.filter(
                matched_indices,
                lambda line_index, i: is_boundary(
                    F.get(matched_indices, i - 1), line_index
                ),
            )
            ends = F.filter(
                matched_indices,
                lambda line_index, i: is_boundary(
                    line_index, F.get(matched_indices, i + 1)
                ),
            )
            return F.zip_with(starts, ends, join_lines)

        line_indices = F.transform(
            lines, lambda line, i: F.when(_has_legal_keyword(line, keywords), i)
        )
        return let(F.array_compact(line_indices), group_into_notices)

    return let(F.split(text, "\n"), extract_from_lines)


def _has_legal_keyword(passage: Column, keywords: Sequence[str]) -> Column:
    return let(
        F.lower(passage), lambda lower: reduce(or_, map(lower.contains, keywords))
    )


def _build_keywords(templates: Sequence[Template]) -> list[str]:
    """Return ``LEGAL_KEYWORDS`` plus the longest word of each template sentence not yet covered by a keyword."""
    keywords = list(LEGAL_KEYWORDS)
    for template in templates:
        for sentence in re.split(r"(?<=[.!?])\s|\n\n", template.text.lower()):
            if (words := re.findall(r"[^\W\d_]+", sentence)) and not any(
                map(sentence.__contains__, keywords)
            ):
                keywords.append(max(words, key=len))
    return keywords


def _license_filename_pattern(templates: Sequence[Template]) -> str:
    """Build a regex for names like LICENSE, COPYING.LESSER, MIT-LICENSE.txt, LICENSE-APACHE-2.0 and LICENSE.GPLv3."""
    families = "|".join(
        sorted(
            {
                name
                for template in templates
                for name in re.findall("^[A-Za-z]+", template.license)
            }
        )
    )
    suffix = rf"[._]({'|'.join(FILE_SUFFIXES)}|({families})(v?[0-9]+)?|[0-9]+)"
    return rf"(?i)^(({families})[-_.])?((un)?licen[cs]e|copying)[0-9]?(-[a-z0-9+]+|{suffix}){{0,8}}$"


def _classify_licenses(matches: DataFrame, templates: Sequence[Template]) -> DataFrame:
    """Classify each ``wording`` by its SPDX tag, else its best match, else as 'NOASSERTION' if it declares terms."""
    notice_text = F.array_join("notices", "\n\n")
    tag = F.regexp_replace(
        F.regexp_extract(notice_text, _SPDX_TAG, 1),
        r"(?i)-only\b|-or-later\b|\+| +WITH +[^ ()]+",
        "",
    )
    canonical_names = {
        name.lower(): name
        for name in (
            "AND",
            "OR",
            "(",
            ")",
            *(template.license for template in templates),
        )
    }
    canonical_map = typed_literal(canonical_names, "map<string, string>")
    tokens = F.transform(
        F.regexp_extract_all(F.lower(tag), F.lit(r"[()]|[^ ()]+"), 0),
        lambda token: canonical_map[token],
    )
    expression = F.regexp_replace(F.array_join("terms", " "), r"(?<=\() | (?=\))", "")
    is_tagged = F.size("terms") > 0
    is_known = F.forall("terms", lambda token: token.isNotNull())
    declares_terms = (
        is_tagged | F.col("is_license_file") | notice_text.rlike(_CUSTOM_TERMS)
    )
    is_matched = ~is_tagged & (
        (F.col("license") != ALL_RIGHTS_RESERVED) | ~notice_text.rlike(_CUSTOM_TERMS)
    )
    classification = (
        F.when(
            is_tagged & is_known,
            F.struct(expression.alias("license"), F.lit(1.0).alias("similarity")),
        )
        .when(is_matched & F.isnotnull("license"), F.struct("license", "similarity"))
        .when(
            declares_terms,
            F.struct(
                F.lit(UNRECOGNISED).alias("license"), F.lit(None).alias("similarity")
            ),
        )
    )
    return (
        matches.withColumn("terms", tokens)
        .withColumn("verdict", classification)
        .select("wording", "verdict.*")
    )


def _best_matches(
    unique_notices: DataFrame,
    templates: Sequence[Template],
    keywords: Sequence[str],
    min_similarity: float,
) -> DataFrame:
    """Return the best ``license`` and its ``similarity`` for each ``wording`` that matches a template.

    Paragraphs and sentences are also scored separately, so surrounding text cannot dilute a short match.
    All passages of a licence file are scored; in other files, only those containing one of the ``keywords``.
    """

    def expand_with_splits(texts: Column, separator: str) -> Column:
        return F.flatten(
            F.transform(
                texts, lambda text: F.array_prepend(F.split(text, separator), text)
            )
        )

    def split_into_passages(notice: Column) -> Column:
        return F.array_prepend(
            expand_with_splits(F.split(notice, _PARAGRAPH_BREAK), _SENTENCE_BREAK),
            notice,
        )

    all_passages = F.array_distinct(
        F.flatten(F.transform("notices", split_into_passages))
    )
    passages = F.filter(
        all_passages,
        lambda passage: F.col("is_license_file")
        | _has_legal_keyword(passage, keywords),
    )
    term_freqs = _term_frequencies(
        unique_notices.select(
            "wording", F.posexplode(passages).alias("passage", "text")
        )
    )
    # Safe to broadcast: the index size depends only on the templates, which already fit in driver memory.
    terms = term_freqs.join(
        F.broadcast(_build_template_index(unique_notices.sparkSession, templates)),
        "term",
        "left",
    )
    unseen_idf = _idf(F.lit(1), templates)
    vectors = _unit_vectors(
        terms.withColumn("idf", F.coalesce("idf", unseen_idf)), ["wording", "passage"]
    )
    weight_pairs = vectors.select(
        "wording", "passage", F.col("weight").alias("own_weight"), F.inline("postings")
    )
    similarities = weight_pairs.groupBy(
        "wording", "passage", "template", "license"
    ).agg(F.round(F.sum(F.col("own_weight") * F.col("weight")), 6).alias("similarity"))
    candidates = similarities.filter(F.col("similarity") >= min_similarity)
    finding = _license_finding(F.col("license"), F.col("similarity"))
    is_confident = F.col("similarity") >= CONFIDENT_SIMILARITY
    precedence = F.struct(
        finding["grants_nothing"],
        ~is_confident,
        F.when(is_confident, F.col("passage")),
        finding,
    )
    best = candidates.groupBy("wording").agg(
        F.min_by(finding, precedence).alias("best")
    )
    return best.select("wording", "best.license", "best.similarity")


def _build_template_index(
    spark: SparkSession, templates: Sequence[Template]
) -> DataFrame:
    """Build an inverted index from each ``term`` to its ``idf`` and ``postings`` (its weight in each template)."""
    rows = [(template_id, *template) for template_id, template in enumerate(templates)]
    templates_df = create_small_dataframe(
        spark, rows, "template int, license string, text string"
    ).coalesce(1)
    licenses_with_term = F.size(
        F.collect_set("license").over(Window.partitionBy("term"))
    )
    terms = _term_frequencies(templates_df).withColumn(
        "idf", _idf(licenses_with_term, templates)
    )
    postings = F.collect_list(F.struct("template", "license", "weight"))
    return (
        _unit_vectors(terms, ["template"])
        .groupBy("term", "idf")
        .agg(postings.alias("postings"))
    )


def _term_frequencies(texts: DataFrame) -> DataFrame:
    """Explode ``text`` into one row per unigram or bigram ``term``, with its sublinear term frequency ``tf``."""

    def append_bigrams(words: Column) -> Column:
        bigrams = F.transform(
            words, lambda word, i: F.concat(word, F.lit(" "), F.get(words, i + 1))
        )
        return F.concat(words, F.array_compact(bigrams))

    normalized_text = F.regexp_replace(
        F.replace(F.lower("text"), F.lit("licenc"), F.lit("licens")), r"\.0\b", ""
    )
    terms = let(F.regexp_extract_all(normalized_text, F.lit(_TOKEN), 0), append_bigrams)
    occurrences = texts.withColumn("term", F.explode(terms)).drop("text")
    return occurrences.groupBy(*occurrences.columns).agg(
        (1 + F.log(F.count("*"))).alias("tf")
    )


def _idf(licenses_with_term: Column, templates: Sequence[Template]) -> Column:
    return F.log1p(
        max(1, len({template.license for template in templates})) / licenses_with_term
    )


def _unit_vectors(terms: DataFrame, partition_cols: list[str]) -> DataFrame:
    weight = F.col("tf") * F.col("idf")
    return terms.withColumn(
        "weight",
        weight
        / F.sqrt(F.sum(weight * weight).over(Window.partitionBy(*partition_cols))),
    )


def _license_finding(
    license_id: Column, similarity: Column, *extra_fields: Column
) -> Column:
    """Build a licence finding struct, ordered so that the minimum has the highest precedence."""
    return F.struct(
        license_id.isin(ALL_RIGHTS_RESERVED, UNRECOGNISED).alias("grants_nothing"),
        (1 - F.coalesce(similarity, F.lit(0.0))).alias("distance"),
        license_id.alias("license"),
        similarity.alias("similarity"),
        *extra_fields,
    )


def _resolve_inherited_licenses(classified: DataFrame) -> DataFrame:
    """Return each ``directory`` with its ``inherited`` finding. Ancestors are looked up per directory, not per file."""
    files_with_path = classified.filter(F.isnotnull("directory.steps"))
    license_files_by_dir = files_with_path.filter("is_license_file").groupBy(
        F.col("directory").alias("ancestor")
    )
    depths = F.sequence(F.lit(0), F.size("directory.steps"))
    ancestor = F.col("directory").withField(
        "steps", F.slice("directory.steps", 1, F.col("depth"))
    )
    dir_levels = (
        files_with_path.select("directory")
        .distinct()
        .withColumn("depth", F.explode(depths))
    )
    dir_findings = license_files_by_dir.agg(F.min("own").alias("own"))
    candidates = shuffled_lookup_join(
        dir_levels.withColumn("ancestor", ancestor), dir_findings, "ancestor"
    )
    return candidates.groupBy("directory").agg(
        F.max_by("own", "depth").alias("inherited")
    )
