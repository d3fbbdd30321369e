"""Locate each turn in a rendered conversation, treating the template as a black box.

The conversation is rendered incrementally, adding one turn at a time. The text appended to the previous
output is the new turn's span. If the previous output is not a prefix of the new one, the template has
rewritten history, for example by dropping earlier reasoning or moving the system prompt.
"""

from bisect import bisect_left
from collections.abc import Sequence
from itertools import accumulate
from typing import NamedTuple

from tabsift.llm.chat_templates import ChatTemplate, Turn

# Placeholders for a turn's text. The common prefix and suffix of the outputs come from the template.
_PROBES = ("a", "b")
# Outputs usually diverge just after a marker, so scan this many characters before using binary search.
_MARKER_CHARS = 32


class TurnSpan(NamedTuple):
    """End-exclusive code point offsets of a turn, both with and without its markers."""

    role: str
    start: int
    end: int
    text_start: int
    text_end: int
    rewritten: bool

    def cut_from(self, output: str) -> str:
        """Extract the turn from ``output``, including its markers."""
        return output[self.start : self.end]

    def moved(self, offset: int) -> "TurnSpan":
        """Return a copy of the span shifted by ``offset`` characters."""
        return TurnSpan(
            self.role, *(bound + offset for bound in self[1:5]), self.rewritten
        )


def locate_turns(
    template: ChatTemplate, turns: Sequence[Turn]
) -> tuple[str, list[TurnSpan]]:
    """Return the rendered conversation and the contiguous turn spans that cover it.

    A turn is ``rewritten`` if the output rendered through that turn is not a prefix of the final output. In that
    case, all text spans are recomputed against the final output, and a rewritten turn ends after its text or
    whatever remains of its closing marker. Text that the template omits has an empty span, and text that it
    repeats has one span covering all occurrences.
    """
    output, ends, prefix_lengths, text_spans = "", [], [], []
    for count in range(1, len(turns) + 1):
        previous, output = output, template(turns[:count])
        ends.append(len(output))
        prefix_lengths.append(_common_prefix_length(previous, output))
        text_spans.append(
            _find_text_span(template, turns[:count], count - 1, output, previous)
        )
    stable_lengths = list(
        accumulate(reversed(prefix_lengths[1:]), min, initial=len(output))
    )[::-1]
    rewritten = [length < end for length, end in zip(stable_lengths, ends)]
    if any(rewritten):
        text_spans = [
            _find_text_span(template, turns, index, output)
            for index in range(len(turns))
        ]

    spans, start = [], 0
    for turn, end, stable_length, text_span, is_rewritten in zip(
        turns, ends, stable_lengths, text_spans, rewritten
    ):
        text_start, text_end = text_span or (start, start)
        if is_rewritten:
            end = max(text_end, stable_length) if text_span else start
        end = max(start, end)
        spans.append(
            TurnSpan(turn.role, start, end, text_start, text_end, is_rewritten)
        )
        start = end
    return output, spans


def is_context_sufficient(
    template: ChatTemplate,
    turns: Sequence[Turn],
    output: str,
    spans: Sequence[TurnSpan],
    context_turns: int,
) -> bool:
    """Check whether every turn renders identically with only ``context_turns`` turns of context on each side."""

    def matches_with_left_context(index: int) -> bool:
        context = turns[index - context_turns : index]
        return template([*context, turns[index]]) == template(context) + spans[
            index
        ].cut_from(output)

    def matches_in_context_window(index: int) -> bool:
        window_start = max(0, index - context_turns)
        window_output, window_spans = locate_turns(
            template, turns[window_start : index + context_turns + 1]
        )
        return window_spans[index - window_start].cut_from(window_output) == spans[
            index
        ].cut_from(output)

    if any(span.rewritten for span in spans):
        return all(map(matches_in_context_window, range(len(turns))))
    return all(map(matches_with_left_context, range(context_turns + 1, len(turns))))


def _find_text_span(
    template: ChatTemplate,
    turns: Sequence[Turn],
    index: int,
    output: str,
    prefix: str = "",
) -> tuple[int, int] | None:
    """Return the span of ``output`` that depends on the text of turn ``index``, or None if there is none.

    ``prefix`` is the expected common prefix. The search skips it if all outputs start with it.
    """
    role = turns[index].role
    output_a, output_b = [
        template([*turns[:index], Turn(role, probe), *turns[index + 1 :]])
        for probe in _PROBES
    ]
    if output == output_a == output_b:
        return None
    offset = (
        len(prefix)
        if output.startswith(prefix)
        and output_a.startswith(prefix)
        and output_b.startswith(prefix)
        else 0
    )
    start = offset + _common_prefix_length(
        output[offset:], output_a[offset:], output_b[offset:]
    )
    return start, len(output) - _common_prefix_length(
        output[start:][::-1], output_a[start:][::-1], output_b[start:][::-1]
    )


def _common_prefix_length(*texts: str) -> int:
    """Return the length of the longest common prefix. Comparing the lexicographic min and max is sufficient."""
    first, last = min(texts), max(texts)
    if last.startswith(first):
        return len(first)
    for index in range(_MARKER_CHARS):
        if first[index] != last[index]:
            return index
    return bisect_left(
        range(len(first)), True, key=lambda end: not last.startswith(first[: end + 1])
    )
