"""Score toxicity with a weighted lexicon.

Text is normalized to remove obfuscation, then an Aho-Corasick automaton matches all lexicon entries and
exception phrases at once. The total weight of matches outside exceptions, relative to the text length, is mapped
to a probability. Labelled documents extend the lexicon to the corpus's languages and calibrate that probability.
"""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field, replace
from functools import cached_property

import ahocorasick
import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabsift.functions.names import column, unique_column_name
from tabsift.functions.values import typed_literal
from tabsift.llm.folding import SENTENCE_END, fold, without_accents
from tabsift.llm.logistic import fit_logistic, sigmoid, with_intercept
from tabsift.llm.rows import binary_labels, draw
from tabsift.llm.saving import JsonSerializable
from tabsift.llm.text import scalar_text_udf, sanitize_text
from tabsift.llm.toxic_words import EXCEPTIONS, INSULTS
from tabsift.runtime import collect_bounded, stage, get_target_parallelism

# Added to each word count so that very short texts do not get an extreme match density.
LENGTH_SMOOTHING = 20
# Prefixes of these lengths are candidate stems if toxic words continue them with several different letters.
STEM_LENGTHS = range(3, 9)
MIN_BRANCHES = 3
# Context is the text just before a match. A term seen in enough contexts is not an artefact of duplication.
CONTEXT_CHARS = 16
MIN_CONTEXTS = 6


class LexiconMatcher:
    """Matches whole words, phrases and stems in text. The automaton is built lazily in each task.

    Unaccented entries also match accented spellings; accented entries require their accents. Phrases and
    exceptions never match across sentence boundaries.
    """

    def __init__(self, lexicon: Mapping[str, float], exceptions: Sequence[str]):
        self._entries = list(lexicon)
        self._weights = list(lexicon.values())
        self._exceptions = exceptions

    def match(self, text: str) -> tuple[float, int, list[int]]:
        """Return the total weight, word count and matched entry indices, using the highest weight per word."""
        padded, matches = self._hits(text)
        max_weights = dict(
            sorted((start, self._weights[entry]) for start, entry in matches)
        )
        word_count = len(padded.split()) - padded.count(SENTENCE_END)
        return (
            sum(max_weights.values()),
            word_count,
            sorted({entry for _, entry in matches}),
        )

    def in_context(self, text: str) -> list[tuple[int, str, bool]]:
        """Return each match's entry index, preceding context, and whether that index is the lowest one matched."""
        padded, matches = self._hits(text)
        first = min((entry for _, entry in matches), default=None)
        return [
            (entry, padded[max(0, start - CONTEXT_CHARS) : start], entry == first)
            for start, entry in matches
        ]

    def _hits(self, text: str) -> tuple[str, set[tuple[int, int]]]:
        """Return the normalized text and the (start offset, entry index) of each match outside exception phrases."""
        padded = f" {fold(text)} "
        # Folding maps "1" to "i" even when it means "l", so text containing "1" is also matched with "l" as "i".
        variant = (
            without_accents(padded).replace("l", "i")
            if "1" in text
            else without_accents(padded)
        )
        matches = [
            occurrence
            for spelling in {padded, variant}
            for occurrence in self._occurrences(spelling)
        ]
        excluded_offsets = {
            offset
            for start, end, entry in matches
            if entry is None
            for offset in range(start, end)
        }
        return padded, {
            (start, entry)
            for start, _, entry in matches
            if start not in excluded_offsets
        }

    def _occurrences(self, padded: str) -> Iterator[tuple[int, int, int | None]]:
        for end, (length, entry) in (
            self._automaton.iter(padded) if len(self._automaton) else ()
        ):
            is_bare_stem = padded[end] != " " and padded[end + 1] == " "
            if not is_bare_stem:
                yield end + 1 - length, end, entry

    @cached_property
    def _automaton(self) -> ahocorasick.Automaton:
        automaton = ahocorasick.Automaton()
        entries_by_weight = sorted(
            enumerate(self._entries), key=lambda entry: self._weights[entry[0]]
        )
        for entry, phrase in [
            *entries_by_weight,
            *((None, phrase) for phrase in self._exceptions),
        ]:
            if normalized := fold(phrase):
                pattern = (
                    f" {normalized}" if phrase.endswith("*") else f" {normalized} "
                )
                for spelling in (pattern.replace("l", "i"), pattern):
                    automaton.add_word(spelling, (len(spelling), entry))
        automaton.make_automaton()
        return automaton


@dataclass(frozen=True)
class ToxicityModel(JsonSerializable):
    """A calibrated lexicon model. The default lexicon covers English insults; :meth:`fit` extends it.

    ``calibration`` holds the log-odds parameters: an intercept, then coefficients for the log-transformed
    match weight per thousand words and the log-transformed total match weight.
    """

    lexicon: Mapping[str, float] = field(default_factory=INSULTS.copy)
    exceptions: Sequence[str] = EXCEPTIONS
    calibration: Sequence[float] = (-4.0, 2.0, 1.0)

    def score(self, docs: DataFrame, text: str = "text") -> DataFrame:
        """Add a ``score`` from 0 to 1 and the matched ``toxic_terms``. Both depend only on the text column.

        Null and empty texts score the same as text with no matches. Texts are not truncated or deduplicated.
        Existing output columns are overwritten, and empty input produces empty output.
        """
        match_col = unique_column_name("found", docs)
        matched = docs.withColumn(match_col, self._match(sanitize_text(text)))
        entries = typed_literal(list(self.lexicon), "array<string>")
        terms = F.transform(F.col(match_col)["entries"], lambda entry: entries[entry])
        return matched.withColumns(
            {"score": self._probability(F.col(match_col)), "toxic_terms": terms}
        ).drop(match_col)

    def drop_toxic(
        self, docs: DataFrame, text: str = "text", threshold: float = 0.5
    ) -> DataFrame:
        """Return the rows of ``docs`` that score below ``threshold``, unchanged."""
        return docs.filter(
            self._probability(self._match(sanitize_text(text))) < threshold
        )

    def fit(
        self,
        docs: DataFrame,
        labels: DataFrame,
        *,
        key: str = "doc_id",
        text: str = "text",
        label: str = "toxic",
        max_labelled: int = 20_000,
        max_entries: int = 20_000,
        min_precision: float = 0.75,
        min_evidence: float = 6.0,
    ) -> "ToxicityModel":
        """Return a model extended and calibrated on a deterministic sample of up to ``max_labelled`` labelled ids.

        A word or stem is a candidate if at least ``min_precision`` of its occurrences are in toxic documents and its
        log-likelihood ratio against the base rate reaches ``min_evidence``. Raises if over ``max_entries`` qualify.
        Null and conflicting labels are ignored. The model is returned unchanged unless both classes are present.
        """
        targets = binary_labels(labels, key, label)
        sample = F.broadcast(
            docs.sparkSession.createDataFrame(
                draw(targets, "id", [max_labelled])[0], targets.schema
            )
        )
        labelled = docs.select(
            column(key).alias("id"), sanitize_text(text).alias("text")
        ).join(sample, "id")
        deduplicated = labelled.groupBy("id", "label").agg(F.min("text").alias("text"))
        examples = stage(
            deduplicated.repartition(get_target_parallelism(docs.sparkSession), "id")
        )
        if examples.select("label").distinct().count() < 2:
            return self
        candidates = _select_predictive_terms(
            examples, min_precision, min_evidence, max_entries
        )
        # Existing entries come first, followed by candidates in descending order of log-likelihood ratio.
        candidate_model = replace(self, lexicon={**self.lexicon, **candidates})
        return replace(
            self, lexicon={**self.lexicon, **candidate_model._confirmed(examples)}
        )._calibrated(examples)

    def _confirmed(self, examples: DataFrame) -> dict[str, float]:
        """Return entries that occur in diverse contexts or are the top-ranked match in a toxic document.

        This filters out rare words from a heavily duplicated toxic document, which appear equally predictive.
        """
        in_context = LexiconMatcher(self.lexicon, self.exceptions).in_context
        matches = scalar_text_udf(
            in_context, "array<struct<entry: int, context: string, is_best: boolean>>"
        )("text")
        contexts = (
            examples.filter("label = 1")
            .select(F.inline(matches))
            .groupBy("entry", "context")
        )
        contexts = contexts.agg(
            F.count("*").alias("uses"), F.bool_or("is_best").alias("is_best")
        )
        diversity = F.sum("uses") ** 2 / F.sum(F.col("uses") ** 2)
        confirmed = dict(
            contexts.groupBy("entry")
            .agg(F.bool_or("is_best") | (diversity >= MIN_CONTEXTS))
            .collect()
        )
        return {
            term: weight
            for entry, (term, weight) in enumerate(self.lexicon.items())
            if confirmed.get(entry)
        }

    def _calibrated(self, examples: DataFrame) -> "ToxicityModel":
        measures = [
            F.round(measure, 2) for measure in _measures(self._match(F.col("text")))
        ]
        *features, labels, counts = np.array(
            sorted(examples.groupBy(*measures, "label").count().collect()), float
        ).T
        weights = fit_logistic(
            with_intercept(*features), labels, counts, prior=np.array(self.calibration)
        )
        return replace(self, calibration=weights.tolist())

    def _match(self, text: Column) -> Column:
        match = LexiconMatcher(self.lexicon, self.exceptions).match
        return scalar_text_udf(match, "weight double, words int, entries array<int>")(
            text
        )

    def _probability(self, match_result: Column) -> Column:
        intercept, *coefficients = self.calibration
        return sigmoid(
            intercept
            + sum(
                coef * measure
                for coef, measure in zip(coefficients, _measures(match_result))
            )
        )


def _measures(match_result: Column) -> list[Column]:
    return [
        F.log1p(
            1000 * match_result["weight"] / (match_result["words"] + LENGTH_SMOOTHING)
        ),
        F.log1p(match_result["weight"]),
    ]


def _distinct_words(text: str) -> list[str]:
    words = set(fold(text).split()) - {SENTENCE_END}
    return list(words.union(map(without_accents, words)))


def _select_predictive_terms(
    examples: DataFrame, min_precision: float, min_evidence: float, limit: int
) -> dict[str, float]:
    """Map predictive words and stems to their smoothed precision, ordered by descending log-likelihood ratio."""
    tokens = examples.select(
        "label",
        F.explode(scalar_text_udf(_distinct_words, "array<string>")("text")).alias(
            "word"
        ),
    )
    word_counts = stage(
        tokens.groupBy("word").agg(
            F.sum("label").alias("toxic"), F.count("*").alias("uses")
        )
    )
    base_rate = (
        word_counts.agg((F.sum("toxic") + 1) / (F.sum("uses") + 2)).first()[0] or 0.5
    )
    terms = word_counts.withColumnRenamed("word", "term").union(
        _count_stems(word_counts)
    )
    toxic_count = F.col("toxic")
    clean_count = F.col("uses") - F.col("toxic")

    def log_likelihood_term(count: Column, expected_rate: float) -> Column:
        return F.when(
            count > 0, count * F.log(count / F.col("uses") / expected_rate)
        ).otherwise(0.0)

    llr = log_likelihood_term(toxic_count, base_rate) + log_likelihood_term(
        clean_count, 1 - base_rate
    )
    meets_precision = toxic_count >= max(min_precision, base_rate) * F.col("uses")
    ranked_terms = terms.filter(meets_precision & (llr >= min_evidence)).orderBy(
        llr.desc(), "term"
    )
    rows = collect_bounded(
        ranked_terms, limit, "telling terms; raise max_entries or min_evidence"
    )
    return {row.term: row.toxic / (row.uses + 2) for row in rows}


def _count_stems(words: DataFrame) -> DataFrame:
    """Aggregate counts for prefixes where toxic words branch. 'worthless' alone does not make 'wor' a stem."""
    exploded = words.withColumn("length", F.explode(F.lit(list(STEM_LENGTHS)))).filter(
        F.col("length") < F.length("word")
    )
    stem = F.concat(F.left("word", "length"), F.lit("*"))
    next_letter = F.substring("word", F.col("length") + 1, 1)
    totals = [F.sum("toxic").alias("toxic"), F.sum("uses").alias("uses")]
    branches = exploded.groupBy(stem.alias("term"), next_letter).agg(*totals)
    stems = branches.groupBy("term").agg(
        *totals, F.count_if(2 * F.col("toxic") > F.col("uses")).alias("branches")
    )
    return stems.filter(F.col("branches") >= MIN_BRANCHES).drop("branches")
