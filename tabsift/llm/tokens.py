"""Count greedy longest-match WordPiece tokens in linear time, without materializing the tokens.

Implements the LinMaxMatch automaton of Song et al. (2021), but stores only the number of tokens popped
by each failure link instead of the tokens themselves.
"""

import json
import os
from collections import deque
from collections.abc import Iterable
from pathlib import Path
from typing import NamedTuple

import regex
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabsift.functions.names import unique_column_name
from tabsift.llm.text import UNSPACED_SCRIPTS, scalar_text_udf, sanitize_text

DEFAULT_VOCABULARY = "piece_bpe_32k.model"
COUNT_COLUMNS = ("n_words", "n_tokens", "n_unknown")
# Each task caches counts per whitespace-delimited run. These limit the number of entries and the key length.
MAX_CACHED_RUNS = 250_000
MAX_CACHED_RUN_CHARS = 32

_WORD_START = "\N{LOWER ONE EIGHTH BLOCK}"
_WORDS = regex.compile(rf"(?V1)[[\p{{L}}\p{{M}}\p{{N}}]--[{UNSPACED_SCRIPTS}]]+|\S")
_START, _INSIDE = 0, 1
# Bit-pack the three counts into one integer so that one sum adds them all. Texts have fewer than 2 ** 32 characters.
_WORD, _TOKEN, _UNKNOWN = 1, 2**32, 2**64


class Vocabulary(NamedTuple):
    """A subword vocabulary, split into word-initial and continuation pieces."""

    initial: frozenset[str]
    continuing: frozenset[str]

    @classmethod
    def of_word_pieces(cls, pieces: Iterable[str], prefix: str = "##") -> "Vocabulary":
        """From pieces in which ``prefix`` marks those that continue a word."""
        pieces = frozenset(pieces)
        prefixed = {piece for piece in pieces if piece.startswith(prefix)}
        return cls(
            pieces - prefixed,
            frozenset(piece.removeprefix(prefix) for piece in prefixed),
        )

    @classmethod
    def read(cls, path: str | None = None) -> "Vocabulary":
        """Load a SentencePiece ``.model``, a WordPiece tokenizer's ``.json``, or a file with one piece per line.

        Defaults to a model in the directory given by the ``TOKENIZER_DIR`` environment variable. Only a
        SentencePiece model's pieces are used, and any single-character piece may also begin a word.
        """
        if path is None and "TOKENIZER_DIR" not in os.environ:
            raise ValueError(
                f"Give a vocabulary file, or set TOKENIZER_DIR to the folder of {DEFAULT_VOCABULARY}"
            )
        file = (
            Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
            if path is None
            else Path(path)
        )
        if file.suffix == ".model":
            model = sentencepiece.SentencePieceProcessor(model_file=str(file))
            special_checks = (model.is_control, model.is_unknown, model.is_byte)
            pieces = {
                model.id_to_piece(i)
                for i in range(len(model))
                if not any(check(i) for check in special_checks)
            }
            parsed = cls.of_word_pieces(pieces, _WORD_START)
            return cls(
                parsed.continuing
                | {piece for piece in parsed.initial if len(piece) == 1},
                parsed.initial,
            )
        if file.suffix == ".json":
            model = json.loads(file.read_text("utf-8"))["model"]
            if not model.get("continuing_subword_prefix"):
                raise ValueError(
                    f"{file} does not mark the pieces that continue a word"
                )
            return cls.of_word_pieces(
                model["vocab"], model["continuing_subword_prefix"]
            )
        return cls.of_word_pieces(file.read_text("utf-8").splitlines())


class LongestMatchAutomaton:
    """A trie with separate roots for word-initial and continuation pieces, and a failure link at each node.

    When no edge matches, greedy matching would emit ``_popped[node]`` pieces and resume at ``_failure[node]``.
    Following the link does this without backtracking. A missing link means the word cannot be tokenized.
    """

    def __init__(self, vocabulary: Vocabulary):
        self._edges: list[dict[str, int]] = [{}, {}]
        terminal_nodes = {self._insert(_START, piece) for piece in vocabulary.initial}
        terminal_nodes |= {
            self._insert(_INSIDE, piece) for piece in vocabulary.continuing
        }
        self._failure: list[int | None] = [None] * len(self._edges)
        self._popped = [0] * len(self._edges)
        queue = deque([_START, _INSIDE])
        while queue:
            parent = queue.popleft()
            for character, node in self._edges[parent].items():
                queue.append(node)
                if node in terminal_nodes:
                    self._failure[node], self._popped[node] = _INSIDE, 1
                else:
                    self._failure[node], num_popped = self._walk(
                        self._failure[parent], character
                    )
                    self._popped[node] = self._popped[parent] + num_popped

    def pieces(self, word: str) -> int | None:
        """Return the number of pieces in a word's greedy tokenization, or None if it cannot be tokenized."""
        node, count = self._walk(_START, word)
        while node not in (_INSIDE, None):
            count += self._popped[node]
            node = self._failure[node]
        return None if node is None else count

    def _insert(self, node: int, piece: str) -> int:
        for character in piece:
            if character not in self._edges[node]:
                self._edges[node][character] = len(self._edges)
                self._edges.append({})
            node = self._edges[node][character]
        return node

    def _walk(self, node: int | None, characters: str) -> tuple[int | None, int]:
        edges, num_popped = self._edges, 0
        for character in characters:
            while node is not None and character not in edges[node]:
                num_popped += self._popped[node]
                node = self._failure[node]
            if node is None:
                break
            node = edges[node][character]
        return node, num_popped


class TokenCounter(dict):
    """Counts tokens in texts, with a cache of whitespace-delimited runs that is cleared at ``max_cache_size``."""

    def __init__(self, vocabulary: Vocabulary, max_cache_size: int = MAX_CACHED_RUNS):
        super().__init__()
        self._automaton = LongestMatchAutomaton(vocabulary)
        self._max_runs = max_cache_size

    def count(self, text: str) -> tuple[int, int, int]:
        """Return the number of words, tokens and unknown words in a text."""
        total = sum(map(self.__getitem__, text.split()))
        return total % _TOKEN, total % _UNKNOWN // _TOKEN, total // _UNKNOWN

    def __missing__(self, run: str) -> int:
        words = [run] if run.isascii() and run.isalnum() else _WORDS.findall(run)
        if words == [run]:
            num_pieces = self._automaton.pieces(run)
            packed_counts = _WORD + (
                _TOKEN + _UNKNOWN if num_pieces is None else num_pieces * _TOKEN
            )
        else:
            packed_counts = sum(map(self.__getitem__, words))
        if len(self) >= self._max_runs:
            self.clear()
        if len(run) <= MAX_CACHED_RUN_CHARS:
            self[run] = packed_counts
        return packed_counts


def with_token_counts(
    docs: DataFrame, vocabulary: Vocabulary, text: str = "text"
) -> DataFrame:
    """Add ``n_words``, ``n_tokens`` and ``n_unknown`` columns, all 0 for null or empty text.

    A word is an alphanumeric run of any length, or any other single non-whitespace character. Matching is
    case-sensitive, and a word that cannot be tokenized counts as one unknown token. Texts are not truncated, and
    duplicate rows are preserved. Existing columns with these names are replaced; empty input gives empty output.
    """
    counts_col = unique_column_name("counts", docs)
    count_udf = scalar_text_udf(
        TokenCounter(vocabulary).count,
        ", ".join(f"{name} bigint" for name in COUNT_COLUMNS),
    )
    counted_df = docs.withColumn(counts_col, count_udf(sanitize_text(text)))
    return counted_df.withColumns(
        {name: F.col(counts_col)[name] for name in COUNT_COLUMNS}
    ).drop(counts_col)
