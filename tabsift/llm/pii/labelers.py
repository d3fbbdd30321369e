"""Extract candidate spans and apply labelers, which vote 1 (PII), -1 (not PII) or 0 (abstain)."""

import re
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from tabsift.llm.pii.kinds import CERTAIN_KINDS, KINDS, Kind
from tabsift.llm.text import scalar_text_udf

LABELERS = ("regex", "checksum", "gazetteer", "context")
# Context window preceding a candidate. A cue must fall within both the character and word limits.
CONTEXT_CHARS = 40
CONTEXT_WORDS = 3

_CANDIDATES_SCHEMA = "array<struct<kind: int, start: int, end: int, value: string, before: string, checksum: int>>"
_FINDERS = [re.compile(kind.finder) for kind in KINDS]
_TRIGGERS = {kind.trigger: re.compile(kind.trigger) for kind in KINDS}


def candidates_in(text: str) -> list[tuple[int, int, int, str, str, int]]:
    """Return candidates ordered by kind, then start. Ambiguous ones overlapping a ``CERTAIN_KINDS`` span are dropped."""
    matched_triggers = {
        pattern for pattern, trigger in _TRIGGERS.items() if trigger.search(text)
    }
    candidates = []
    certain_mask = bytearray(len(text))
    for kind_id, kind in enumerate(KINDS):
        for match in (
            _FINDERS[kind_id].finditer(text) if kind.trigger in matched_triggers else ()
        ):
            if match.lastindex is None:
                continue
            start, end = match.start(), match.end(1)
            checksum = (
                0 if kind.check is None else 1 if kind.check(text[start:end]) else -1
            )
            if kind.must_pass and checksum < 0:
                continue
            if kind_id < len(CERTAIN_KINDS):
                certain_mask[start:end] = b"\1" * (end - start)
            elif certain_mask.find(1, start, end) >= 0:
                continue
            candidates.append(
                (
                    kind_id,
                    start,
                    end,
                    text[start:end],
                    text[max(0, start - CONTEXT_CHARS) : start],
                    checksum,
                )
            )
    return candidates


def extract_candidates(text: Column) -> Column:
    """Apply :func:`candidates_in` as a UDF. Offsets are zero-based code point indices, with exclusive ends."""
    return scalar_text_udf(candidates_in, _CANDIDATES_SCHEMA)(text)


def apply_labelers(candidate: Column) -> Column:
    """Return an array of votes for a candidate, in ``LABELERS`` order."""
    value = F.lower(candidate["value"])
    preceding_text = F.lower(candidate["before"])

    def matches(col: Column, get_pattern: Callable[[Kind], str | None]) -> Column:
        patterns = [
            (kind_id, get_pattern(kind))
            for kind_id, kind in enumerate(KINDS)
            if get_pattern(kind)
        ]
        return F.coalesce(
            *(
                F.when(candidate["kind"] == kind_id, col.rlike(pattern))
                for kind_id, pattern in patterns
            )
        )

    regex = F.when(matches(candidate["value"], lambda kind: kind.layout), 1)
    gazetteer = F.when(matches(value, lambda kind: kind.harmless), -1).when(
        matches(value, lambda kind: kind.known), 1
    )
    context = F.when(matches(preceding_text, lambda kind: _cue_pattern(kind.cues)), 1)
    context = context.when(
        matches(preceding_text, lambda kind: _cue_pattern(kind.counter_cues)), -1
    )
    return F.array(
        regex.otherwise(0),
        candidate["checksum"],
        gazetteer.otherwise(0),
        context.otherwise(0),
    )


def applicable_labelers(kind: Kind) -> list[bool]:
    """Return a boolean mask of the ``LABELERS`` that have a rule for this kind."""
    return [
        bool(rule)
        for rule in (kind.layout, kind.check, kind.known or kind.harmless, kind.cues)
    ]


def _cue_pattern(cues: str) -> str | None:
    trailing_words = rf"(\P{{L}}++\p{{L}}++){{0,{CONTEXT_WORDS - 1}}}"
    return (
        rf"(?<!\p{{L}})({'|'.join(cues.split())}){trailing_words}\P{{L}}*+\z"
        if cues
        else None
    )
