"""PII span classifier, trained on the label model's probabilities and applied as a column expression."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabsift.functions.names import column
from tabsift.functions.values import typed_literal
from tabsift.llm.logistic import fit_logistic, sigmoid
from tabsift.llm.pii.kinds import CERTAIN_KINDS, KINDS
from tabsift.llm.pii.label_model import VOTE_PATTERNS, LabelModel
from tabsift.llm.pii.labelers import (
    LABELERS,
    extract_candidates,
    applicable_labelers,
    apply_labelers,
)
from tabsift.llm.rows import draw
from tabsift.llm.saving import JsonSerializable
from tabsift.llm.text import let, sanitize_text
from tabsift.runtime import stage

# Number of hash buckets per kind for the value shape, value length and preceding word features.
FEATURE_BUCKETS = 128
# Scale hashed features down so that, under the ridge penalty, they decide borderline cases but rarely override votes.
FEATURE_SCALE = 0.1
RIDGE = 0.01

_VOTE_FEATURES = np.column_stack(
    [np.ones(len(VOTE_PATTERNS)), VOTE_PATTERNS == 1, VOTE_PATTERNS == -1]
)


def with_evidence(
    docs: DataFrame, text: str = "text", output: str = "evidence"
) -> DataFrame:
    """Add an ``output`` column with each candidate's offsets, votes and hashed features, excluding its raw value."""
    return docs.withColumn(output, _resolve_candidates(text, None))


@dataclass(frozen=True)
class SpanClassifier(JsonSerializable):
    """PII classifier holding vote pattern log odds, feature weights and estimated labeler reliabilities per kind.

    Each method extracts candidates from the text unless ``evidence`` names a column created by
    :func:`with_evidence`. Persist that column to share one extraction between training and inference.
    """

    pattern_weights: list[list[float]]
    trait_weights: list[list[float]]
    reliabilities: dict[str, dict[str, float]]

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        text: str = "text",
        max_examples: int = 5000,
        evidence: str | None = None,
    ) -> "SpanClassifier":
        """Fit in one scan of ``docs``. Only votes and hashed features are stored or collected, never raw PII.

        Reliabilities are estimated from all candidates, deduplicated by votes and features so that heavily duplicated
        text cannot bias the estimates. Each kind's classifier is trained on a deterministic sample of at most
        ``max_examples`` distinct candidates. Kinds with no candidates fall back to the prior.
        """
        case_counts = stage(
            docs.select(F.inline(_resolve_candidates(text, evidence)))
            .groupBy("case")
            .count()
            .select("*", "case.*")
        )
        counts = np.zeros((len(KINDS), len(VOTE_PATTERNS)))
        for kind, pattern, count in (
            case_counts.groupBy("kind", "pattern").count().collect()
        ):
            counts[kind, pattern] = count
        examples = draw(case_counts, "case", [max_examples] * len(KINDS), "kind")

        pattern_weights = []
        feature_weights = []
        reliabilities = {}
        for kind_id, kind in enumerate(KINDS):
            model = LabelModel.fit(counts[kind_id])
            kind_pattern_weights, kind_feature_weights = _train(
                model, examples[kind_id].to_pylist()
            )
            pattern_weights.append(kind_pattern_weights.tolist())
            feature_weights.append(kind_feature_weights.tolist())
            estimates = zip(
                LABELERS, model.reliabilities.tolist(), applicable_labelers(kind)
            )
            reliabilities[kind.name] = {
                labeler: estimate
                for labeler, estimate, applicable in estimates
                if applicable
            }
        return cls(pattern_weights, feature_weights, reliabilities)

    def with_spans(
        self,
        docs: DataFrame,
        text: str = "text",
        threshold: float = 0.5,
        evidence: str | None = None,
    ) -> DataFrame:
        """Add a ``spans`` array of ``(kind, start, end, score, certain)``, ordered by ``KINDS`` and then by start.

        Spans flagged ``certain`` (well-formed email addresses, IP addresses, card and phone numbers) are always
        included; others must score at least ``threshold``. Null and empty texts have no spans. Texts are not truncated
        and rows are not deduplicated. Any existing ``spans`` column is replaced, and empty input gives empty output.
        """
        return docs.withColumn(
            "spans", self._spans(_resolve_candidates(text, evidence), threshold)
        )

    def redact(
        self,
        docs: DataFrame,
        text: str = "text",
        threshold: float = 0.5,
        evidence: str | None = None,
    ) -> DataFrame:
        """Replace each span with a placeholder for its kind, such as ``[EMAIL]``.

        Overlapping spans are merged and take the first span's kind. Texts without spans, including nulls, are unchanged.
        """

        def redact_spans(spans: Column) -> Column:
            return F.when(
                F.size(spans) > 0, _mask(sanitize_text(text), spans)
            ).otherwise(column(text))

        return docs.withColumn(
            text,
            let(
                self._spans(_resolve_candidates(text, evidence), threshold),
                redact_spans,
            ),
        )

    def _spans(self, evidence: Column, threshold: float) -> Column:
        kind_names = typed_literal([kind.name for kind in KINDS], "array<string>")
        pattern_weights = typed_literal(self.pattern_weights, "array<array<double>>")
        feature_weights = typed_literal(self.trait_weights, "array<array<double>>")

        def compute_log_odds(case: Column) -> Column:
            vote_log_odds = pattern_weights[case["kind"]][case["pattern"]]
            return F.aggregate(
                case["traits"],
                vote_log_odds,
                lambda acc, bucket: acc + feature_weights[case["kind"]][bucket],
            )

        def score_candidate(candidate: Column) -> Column:
            return F.struct(
                kind_names[candidate["case"]["kind"]].alias("kind"),
                candidate["start"].alias("start"),
                candidate["end"].alias("end"),
                sigmoid(compute_log_odds(candidate["case"])).alias("score"),
                (candidate["case"]["kind"] < len(CERTAIN_KINDS)).alias("certain"),
            )

        spans = F.transform(evidence, score_candidate)
        return F.filter(
            spans, lambda span: span["certain"] | (span["score"] >= threshold)
        )


def _resolve_candidates(text: str, evidence: str | None) -> Column:
    def to_evidence(candidate: Column) -> Column:
        offsets = (candidate[name].alias(name) for name in ("start", "end"))
        return F.struct(*offsets, _candidate_features(candidate).alias("case"))

    return (
        F.transform(extract_candidates(sanitize_text(text)), to_evidence)
        if evidence is None
        else column(evidence)
    )


def _candidate_features(candidate: Column) -> Column:
    """Build a candidate's model inputs: its ``kind``, vote ``pattern`` index and hashed features (``traits``)."""
    pattern = F.aggregate(
        apply_labelers(candidate), F.lit(0), lambda acc, vote: 3 * acc + vote + 1
    )
    shape = F.regexp_replace(
        F.regexp_replace(candidate["value"], r"\p{L}[\p{L}0-9]*", "a"), "[0-9]+", "9"
    )
    preceding_word = F.regexp_extract(
        F.lower(candidate["before"]), r"(\p{L}++)\P{L}*+\z", 1
    )
    features = [shape, F.length(candidate["value"]), preceding_word]
    buckets = [
        F.pmod(F.hash(F.lit(index), feature), F.lit(FEATURE_BUCKETS))
        for index, feature in enumerate(features)
    ]
    return F.struct(
        candidate["kind"].alias("kind"),
        pattern.alias("pattern"),
        F.array(*buckets).alias("traits"),
    )


def _train(model: LabelModel, examples: list[dict]) -> tuple[np.ndarray, np.ndarray]:
    """Fit logistic regression on soft labels, adding one vote-only example per pattern to cover unseen patterns."""
    patterns = np.array(
        [*range(len(VOTE_PATTERNS)), *(row["pattern"] for row in examples)]
    )
    hashed_features = np.zeros((len(patterns), FEATURE_BUCKETS))
    for row_index, row in enumerate(examples, len(VOTE_PATTERNS)):
        np.add.at(hashed_features[row_index], row["traits"], FEATURE_SCALE)
    # Log-scale the counts so that heavily duplicated text does not dominate training.
    sample_weights = 1 + np.log(
        [*[1] * len(VOTE_PATTERNS), *(row["count"] for row in examples)]
    )
    features = np.hstack([_VOTE_FEATURES[patterns], hashed_features])
    weights = fit_logistic(
        features, model.posteriors()[patterns], sample_weights, RIDGE
    )
    return (
        _VOTE_FEATURES @ weights[:-FEATURE_BUCKETS],
        FEATURE_SCALE * weights[-FEATURE_BUCKETS:],
    )


def _mask(text: Column, spans: Column) -> Column:
    """Merge overlapping spans and replace each resulting interval with a placeholder, in time linear in text length."""

    def build_masked_text(arrays: Column) -> Column:
        # With starts and ends sorted independently, a span begins a new interval exactly when start >= previous end.
        def render_segment(marker: Column, index: Column) -> Column:
            previous_end = F.coalesce(F.get(arrays["ends"], index - 1), F.lit(0))
            gap = F.slice(
                arrays["characters"], previous_end + 1, marker["start"] - previous_end
            )
            return F.when(
                marker["start"] >= previous_end,
                F.concat(F.array_join(gap, ""), marker["marker"]),
            )

        def build_marker(span: Column) -> Column:
            placeholder = F.concat(F.lit("["), F.upper(span["kind"]), F.lit("]"))
            return F.struct(
                span["start"].alias("start"),
                (-span["end"]).alias("longest"),
                placeholder.alias("marker"),
            )

        masked = F.array_join(
            F.transform(F.sort_array(F.transform(spans, build_marker)), render_segment),
            "",
        )
        return F.concat(masked, F.substr(text, F.array_max(arrays["ends"]) + 1))

    ends = F.sort_array(F.transform(spans, lambda span: span["end"]))
    return let(
        F.struct(F.split(text, "").alias("characters"), ends.alias("ends")),
        build_masked_text,
    )
