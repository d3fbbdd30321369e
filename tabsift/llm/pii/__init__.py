"""Detect and redact personally identifiable information (PII) using weak supervision.

High-recall patterns extract candidate spans. Regex, checksum, gazetteer and context labelers vote on each.
Expectation-maximisation estimates each labeler's reliability from the votes across the corpus, and the
resulting probabilistic labels are used to train a span classifier. No labelled data is needed.
"""

from tabsift.llm.pii.classifier import SpanClassifier, with_evidence
from tabsift.llm.pii.kinds import CERTAIN_KINDS, KINDS

__all__ = ["CERTAIN_KINDS", "KINDS", "SpanClassifier", "with_evidence"]
