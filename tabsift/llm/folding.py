"""Normalize text obfuscated to evade word filters, for example with homoglyphs or leetspeak."""

import re
import unicodedata
from collections.abc import Callable

from tabsift.llm.text import UNSPACED_SCRIPTS
from tabsift.llm.toxic_words import DIGIT_SUBSTITUTES, HOMOGLYPHS, SYMBOL_SUBSTITUTES

# Sentinel token inserted between sentences so that phrases cannot match across a sentence boundary.
SENTENCE_END = "\x03"

# An exclamation mark before a letter may be an obfuscated "i".
_SENTENCE_ENDS = re.compile(r"[.?;:。\x03!](?!(?<=!)[!@$]?\w)[.?;:]*")
_HOMOGLYPH_TO_LATIN = {
    glyph: letter for letter, glyphs in HOMOGLYPHS.items() for glyph in glyphs
}
_SUBSTITUTION_TABLE = str.maketrans(DIGIT_SUBSTITUTES | SYMBOL_SUBSTITUTES)
_SUBSTITUTE_RUNS = re.compile(r"[0-9@$!]+")
_SYMBOLS = re.compile(r"[@$!]+")
# At the end of a word, treat these symbols as punctuation, except for one or two dollar signs.
_TRAILING_SYMBOLS = re.compile(r"(?<![@$!])(?!\$\$?\Z)[@$!]++\Z")
_UNSPACED = re.compile(f"[{UNSPACED_SCRIPTS}]")


def fold(text: str) -> str:
    """Normalize ``text`` to lowercase words separated by single spaces, with ``SENTENCE_END`` between sentences.

    Removes invisible characters and leftover combining marks, maps homoglyphs to Latin, and decodes leetspeak
    digits and symbols adjacent to a letter. Numbers are preserved, as are accents, which distinguish words.
    """
    normalized = _SENTENCE_ENDS.sub(
        f" {SENTENCE_END} ", unicodedata.normalize("NFKC", text)
    ).translate(_PLAIN)
    return " ".join(_SUBSTITUTE_RUNS.sub(_undo_substitution, normalized).split()).strip(
        f" {SENTENCE_END}"
    )


def without_accents(folded: str) -> str:
    """Replace accented letters in folded text with their base letters, preserving character offsets."""
    return folded if folded.isascii() else folded.translate(_BARE)


class _LazyTranslationTable(dict):
    """A ``str.translate`` table that computes and caches each character's mapping on first lookup."""

    def __init__(self, rule: Callable[[str], str]):
        super().__init__()
        self._rule = rule

    def __missing__(self, code_point: int) -> str:
        return self.setdefault(code_point, self._rule(chr(code_point)))


def _normalize_char(character: str) -> str:
    if unicodedata.category(character) in ("Mn", "Mc", "Me", "Cf"):
        return ""
    if _UNSPACED.match(character):
        return f" {character} "
    if character.isalnum():
        return "".join(
            _HOMOGLYPH_TO_LATIN.get(char, char)
            for char in character.lower()
            if char.isalnum()
        )
    return (
        character
        if character in SYMBOL_SUBSTITUTES or character == SENTENCE_END
        else " "
    )


def _strip_char_accents(character: str) -> str:
    base, *marks = unicodedata.normalize("NFD", character)
    return (
        _HOMOGLYPH_TO_LATIN.get(base, base)
        if all(map(unicodedata.combining, marks))
        else character
    )


_PLAIN = _LazyTranslationTable(_normalize_char)
_BARE = _LazyTranslationTable(_strip_char_accents)


def _undo_substitution(match: re.Match) -> str:
    text, run = match.string, match[0]
    if text[match.end() : match.end() + 1].isalpha():
        return (
            run.translate(_SUBSTITUTION_TABLE)
            if len(run) < 3 or run.isdigit()
            else _SYMBOLS.sub(" ", run)
        )
    if text[match.start() - 1 : match.start()].isalpha():
        return _TRAILING_SYMBOLS.sub(" ", run).translate(_SUBSTITUTION_TABLE)
    return _SYMBOLS.sub(" ", run)
