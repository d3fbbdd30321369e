"""Chat templates that delimit every turn so that formatted conversations can be parsed back losslessly."""

import re
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from functools import cached_property
from itertools import product
from typing import NamedTuple

_ESCAPED = re.compile(r"\\(.)", re.DOTALL)


class Turn(NamedTuple):
    """A conversation turn: the speaker's role and the message text."""

    role: str
    text: str


# A template is any function that renders a conversation as text.
ChatTemplate = Callable[[Sequence[Turn]], str]


@dataclass(frozen=True)
class MarkerTemplate:
    """Wraps each turn in control strings, escaping content so that it cannot be mistaken for them.

    Text and roles are escaped by inserting a backslash after the first character of each control string and
    doubling existing backslashes. All other characters are unchanged.

    Attributes:
        named_turn: Markers placed before the role name, between the name and the text, and after the text.
        by_role: Opening and closing markers for roles rendered without a name.
        start: Start-of-conversation marker.
    """

    named_turn: tuple[str, str, str]
    by_role: Mapping[str, tuple[str, str]] = field(default_factory=dict)
    start: str = ""

    def __post_init__(self):
        openings = [
            self.start,
            self.named_turn[0],
            *(opening for opening, _ in self.by_role.values()),
        ]
        if len(set(openings)) < len(openings):
            raise ValueError(
                "The conversation and every kind of turn need an opening of their own"
            )
        if any(len(control) < 2 or "\\" in control for control in self.controls):
            raise ValueError(
                "A control string needs two characters or more, and no backslash"
            )
        if conflict := next(
            (pair for pair in product(self.controls, repeat=2) if _overlap(*pair)), None
        ):
            raise ValueError(
                f"The control strings {conflict} overlap, so a text could complete one of them"
            )

    def __call__(self, turns: Sequence[Turn]) -> str:
        return self.start + "".join(map(self._write, turns))

    @cached_property
    def controls(self) -> list[str]:
        """All distinct control strings, sorted."""
        markers = [marker for pair in self.by_role.values() for marker in pair]
        return sorted({*self.named_turn, *markers, *filter(None, [self.start])})

    def escape(self, text: str) -> str:
        """Escape control strings and backslashes in ``text``."""
        # Checking for leading characters is much faster than the regex, and most texts contain none of them.
        for first_char in self._initials:
            if first_char in text:
                return self._to_escape.sub(
                    lambda match: f"{match[0][0]}\\{match[0][1:]}", text
                )
        return text

    @staticmethod
    def unescape(escaped: str) -> str:
        """Undo :meth:`escape`."""
        return _ESCAPED.sub(r"\1", escaped)

    def parse(self, formatted: str) -> list[Turn]:
        """Parse a formatted conversation, or one of its parts, into turns. Raise ValueError on malformed input."""
        turns = []
        offset = len(self.start) if formatted.startswith(self.start) else 0
        while offset < len(formatted):
            for role, pattern in self._turn_patterns:
                if match := pattern.match(formatted, offset):
                    *name, text = map(self.unescape, match.groups())
                    turns.append(Turn(name[0] if name else role, text))
                    offset = match.end()
                    break
            else:
                raise ValueError(f"No whole turn starts at character {offset}")
        return turns

    def _write(self, turn: Turn) -> str:
        if turn.role in self.by_role:
            opening, closing = self.by_role[turn.role]
        else:
            role_prefix, role_suffix, closing = self.named_turn
            opening = role_prefix + self.escape(turn.role) + role_suffix
        return opening + self.escape(turn.text) + closing

    @cached_property
    def _initials(self) -> tuple[str, ...]:
        return "\\", *sorted({control[0] for control in self.controls})

    @cached_property
    def _to_escape(self) -> re.Pattern:
        return re.compile("|".join(map(re.escape, ["\\", *self.controls])))

    @cached_property
    def _turn_patterns(self) -> list[tuple[str | None, re.Pattern]]:
        first_chars = re.escape("".join(self._initials))
        content = rf"((?:[^{first_chars}]++|(?!{'|'.join(map(re.escape, self.controls))}).)*+)"
        layouts = [*self.by_role.items(), (None, self.named_turn)]
        return [
            (role, re.compile(content.join(map(re.escape, markers)), re.DOTALL))
            for role, markers in layouts
        ]


def _overlap(first: str, second: str) -> bool:
    has_suffix_overlap = any(
        second.startswith(first[offset:]) for offset in range(1, len(first))
    )
    return has_suffix_overlap or (first != second and first in second)


INSTRUCTION_TEMPLATE = MarkerTemplate(
    named_turn=("[ROLE]", "[TEXT]", "[/ROLE]"),
    by_role={
        "system": ("[SYSTEM]", "[/SYSTEM]"),
        "user": ("[INST]", "[/INST]"),
        "assistant": ("[REPLY]", "</s>"),
    },
    start="<s>",
)
NAMED_ROLE_TEMPLATE = MarkerTemplate(
    named_turn=("<|im_start|>", "<|im_sep|>", "<|im_end|>")
)
