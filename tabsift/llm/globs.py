"""Match multiple glob patterns at once with the bit-parallel Shift-And automaton.

``**`` matches any sequence of characters, ``*`` any sequence without a slash, and ``?`` any single
character except a slash. A backslash escapes the next character. A pattern must match the entire text.
"""

import re
from collections.abc import Sequence
from functools import cached_property

import numpy as np

# Texts are processed in batches whose states total about this many 64-bit words.
MAX_STATE_WORDS = 1 << 16
# Vectorized steps have a high fixed cost, so the last few texts in a batch finish individually with an integer state.
SMALL_BATCH_THRESHOLD = 16

_TOKENS = re.compile(r"\\.|\*\*|.", re.DOTALL)
_WILDCARDS = ("**", "*", "?")


def escape(text: str) -> str:
    """Escape glob metacharacters so the pattern matches ``text`` literally."""
    return re.sub(r"[\\*?]", r"\\\g<0>", text)


class GlobAutomaton:
    """Shift-And automaton that packs all patterns into one bit vector of 64-bit words.

    Each pattern has a start bit and one bit per character it consumes. Each input character shifts the
    state by one and applies that character's transition mask; a star adds a self-loop on the preceding bit.
    """

    def __init__(self, patterns: Sequence[str]):
        tokenized = [_TOKENS.findall(pattern) for pattern in patterns]
        literals = {
            token[-1]
            for tokens in tokenized
            for token in tokens
            if token not in _WILDCARDS
        }
        # Symbol 0 is reserved for characters that do not appear in any pattern.
        self._symbols = {
            character: symbol
            for symbol, character in enumerate(sorted(literals | {"/"}), 1)
        }
        non_slash = np.arange(len(self._symbols) + 1) != self._symbols["/"]
        num_words = sum(len(tokens) + 1 for tokens in tokenized) // 64 + 1
        self._enter, self._stay = np.zeros((2, len(non_slash), num_words), np.uint64)
        self._start, self._accept = np.zeros((2, 1, num_words), np.uint64)
        self._pattern_at = np.full(64 * num_words + 1, -1)
        bit = 0
        for pattern_index, tokens in enumerate(tokenized):
            _set_bit(self._start, 0, bit)
            for token in tokens:
                if token in ("**", "*"):
                    _set_bit(self._stay, non_slash | (token == "**"), bit)
                else:
                    bit += 1
                    _set_bit(
                        self._enter,
                        non_slash if token == "?" else self._symbols[token[-1]],
                        bit,
                    )
            _set_bit(self._accept, 0, bit)
            self._pattern_at[bit] = pattern_index
            bit += 1

    def first_matches(self, texts: Sequence[str]) -> np.ndarray:
        """Return the index of the first matching pattern for each text, or -1 if none matches."""
        sorted_indices = np.argsort([-len(text) for text in texts])
        matches = np.empty(len(texts), np.int32)
        batch_size = MAX_STATE_WORDS // self._start.size + 1
        for start in range(0, len(texts), batch_size):
            batch = sorted_indices[start : start + batch_size]
            accepted = self._final_states([texts[i] for i in batch]) & self._accept
            word_index = (accepted != 0).argmax(axis=1)
            bits = accepted[np.arange(len(batch)), word_index]
            lowest_bit = np.bitwise_count(~bits & (bits - np.uint64(1)))
            matches[batch] = np.where(
                bits == 0, -1, self._pattern_at[64 * word_index + lowest_bit]
            )
        return matches

    def _final_states(self, texts_by_length_desc: list[str]) -> np.ndarray:
        lengths = np.array([len(text) for text in texts_by_length_desc])
        starts = lengths.cumsum() - lengths
        symbols = self._as_symbols("".join(texts_by_length_desc))
        states = self._start.repeat(len(lengths), axis=0)
        batch_steps = (
            lengths[SMALL_BATCH_THRESHOLD]
            if len(lengths) > SMALL_BATCH_THRESHOLD
            else 0
        )
        for position, num_active in enumerate(
            np.searchsorted(-lengths, -np.arange(batch_steps))
        ):
            state = states[:num_active]
            symbol = symbols[starts[:num_active] + position]
            shifted = state << 1
            shifted[:, 1:] |= state[:, :-1] >> 63
            state &= self._stay[symbol]
            state |= shifted & self._enter[symbol]
        for row in np.flatnonzero(lengths > batch_steps):
            states[row] = self._continued(
                states[row],
                symbols[starts[row] + batch_steps : starts[row] + lengths[row]],
            )
        return states

    def _continued(self, state: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        masks = self._integer_masks
        bits = _as_integer(state)
        for symbol in symbols.tolist():
            loop_mask, enter_mask = masks[symbol]
            bits = bits & loop_mask | bits << 1 & enter_mask
        return np.frombuffer(bits.to_bytes(state.nbytes, "little"), "<u8")

    @cached_property
    def _integer_masks(self) -> list[tuple[int, int]]:
        return [
            (_as_integer(loop), _as_integer(enter))
            for loop, enter in zip(self._stay, self._enter)
        ]

    def _as_symbols(self, text: str) -> np.ndarray:
        code_points = [ord(character) for character in self._symbols]
        table = np.zeros(max(code_points) + 2, np.int32)
        table[code_points] = list(self._symbols.values())
        return table.take(np.frombuffer(text.encode("utf-32-le"), "<i4"), mode="clip")


def _as_integer(words: np.ndarray) -> int:
    return int.from_bytes(words.astype("<u8").tobytes(), "little")


def _set_bit(masks: np.ndarray, rows: int | np.ndarray, bit: int) -> None:
    masks[rows, bit // 64] |= np.uint64(1 << bit % 64)
