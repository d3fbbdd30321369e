"""Detect benchmark contamination in documents using approximate string matching.

An item with a budget of k word edits is split into k + 1 segments. Any passage within the budget contains
at least one segment unchanged, so only the windows around exact segment hits need verification. They are
verified with the bit-parallel edit distance algorithm of Myers (1999).

The same holds for any m adjacent segments and m - 1 edits, so the same hits also detect excerpts of an
item, such as a question copied without its answers.

An edit changes at most two word bigrams. Counting the bigrams missing from a text therefore prunes the
many items that share only a common phrase with it, with no false negatives.

A typo counts as a full word edit, so items are also segmented and verified at the character level.
"""

import re
import sys
import unicodedata
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property, reduce
from itertools import accumulate, compress, count, pairwise
from typing import NamedTuple

import ahocorasick
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabsift.functions.names import column, unique_column_name
from tabsift.llm.text import UNSPACED_SCRIPTS, scalar_text_udf, sanitize_text
from tabsift.operators.joins import lookup_join
from tabsift.operators.ordering import running_total
from tabsift.runtime import stage

# Matches of shorter items are reported but may be coincidental, so by default they do not flag a document.
MIN_ITEM_WORDS = 3

_PUNCTUATION = re.compile(r"[^\w\s+*/=<>^%-]+")
_OPERATOR = re.compile(r"[+*/=<>^%-]")
_HYPHEN = re.compile(r"-(?<=[^\W\d]-)(?=[^\W\d])")
_UNSPACED = re.compile(f"[{UNSPACED_SCRIPTS}]")


def tokenize_normalized(text: str) -> tuple[str, ...]:
    """Split ``text`` into words and arithmetic operators, normalizing case, punctuation, spacing and Unicode form."""
    if not text.isascii():
        text = _UNSPACED.sub(r" \g<0> ", unicodedata.normalize("NFKC", text))
    spaced = _OPERATOR.sub(
        r" \g<0> ", _HYPHEN.sub(" ", text.casefold().replace("_", " "))
    )
    return tuple(_PUNCTUATION.sub(" ", spaced).split())


def closest_passage(pattern: Sequence[str], text: Sequence[str]) -> tuple[int, int]:
    """Return the edit distance and end offset of the first best match for ``pattern`` in ``text``."""
    token_masks: dict[str, int] = defaultdict(int)
    for position, token in enumerate(pattern):
        token_masks[token] |= 1 << position
    all_rows = (1 << len(pattern)) - 1
    last_row = 1 << (len(pattern) - 1)
    # One column of the distance matrix, encoded as bit vectors of its +1 and -1 vertical deltas.
    v_pos, v_neg, distance = all_rows, 0, len(pattern)
    best = (distance, 0)
    for end, token in enumerate(text, 1):
        match_mask = token_masks.get(token, 0)
        diag_zero = (((match_mask & v_pos) + v_pos) ^ v_pos) | match_mask | v_neg
        h_pos = v_neg | ~(diag_zero | v_pos)
        h_neg = v_pos & diag_zero
        distance += bool(h_pos & last_row) - bool(h_neg & last_row)
        v_pos = (h_neg << 1 | ~(diag_zero | h_pos << 1)) & all_rows
        v_neg = h_pos << 1 & diag_zero & all_rows
        if distance < best[0]:
            best = (distance, end)
    return best


class ItemSpan(NamedTuple):
    """The token range ``[low, high)`` of an item and the number of ``edits`` allowed in it."""

    low: int
    high: int
    edits: int


@dataclass(frozen=True)
class EditBudget:
    """Edit distance thresholds for matching a passage to a benchmark item.

    Up to ``error_rate`` of an item's words may be edited, provided ``min_words`` remain; shorter items allow no
    word edits. An excerpt of ``excerpt_words`` words from a long item matches under the same rule; None disables
    excerpts. A full item also matches with up to ``typo_rate`` of its characters edited, in any number of words.
    """

    error_rate: float = 0.2
    min_words: int = 5
    excerpt_words: int | None = 30
    typo_rate: float = 0.06

    def __post_init__(self):
        if (
            not (0 <= self.error_rate < 1 and 0 <= self.typo_rate < 1)
            or self.min_words < 1
        ):
            raise ValueError(
                "error_rate and typo_rate must lie in [0, 1) and min_words must be positive"
            )
        if self.excerpt_words is not None and self.excerpt_words < self.min_words:
            raise ValueError("excerpt_words must be at least min_words")

    def edits(self, num_words: int) -> int:
        """Return the maximum number of word edits for an item of this length."""
        return max(0, min(int(self.error_rate * num_words), num_words - self.min_words))

    def typos(self, num_chars: int) -> int:
        """Return the maximum number of character edits for an item of this length."""
        return int(self.typo_rate * num_chars)

    def cuts(self, num_words: int) -> list[int]:
        """Return the segment boundaries for an item of this length, or an empty list for an empty item."""
        return (
            _even_boundaries(num_words, self.edits(num_words) + 1) if num_words else []
        )

    def excerpts(self, num_words: int) -> Iterator[ItemSpan]:
        """For each starting segment, yield the shortest span of segments covering ``excerpt_words`` words."""
        boundaries = self.cuts(num_words) if self.excerpt_words else []
        for first, low in enumerate(boundaries):
            stop = bisect_left(boundaries, low + self.excerpt_words)
            if stop < len(boundaries):
                yield ItemSpan(
                    low,
                    boundaries[stop],
                    min(self.edits(boundaries[stop] - low), stop - first - 1),
                )


class SegmentIndex:
    """Inverted index of the segments in a block of items, looked up by word prefix. Built lazily in each task."""

    def __init__(self, items: Sequence[tuple[object, str]], budget: EditBudget):
        self._items, self._budget = items, budget

    def matches(self, text: str) -> list[tuple]:
        """Return ``(item_id, distance, end_word, is_excerpt, item_words)`` for each item found in ``text``."""
        words, results = tokenize_normalized(text), {}
        hits_by_item = self._piece_hits(words)
        bigrams = set(pairwise(words)) if hits_by_item else set()
        for item, hits in hits_by_item.items():
            pattern = self._patterns[item]
            cum_misses = list(
                accumulate(
                    (bigram not in bigrams for bigram in pairwise(pattern)), initial=0
                )
            )
            full_spans = [ItemSpan(0, len(pattern), self._budget.edits(len(pattern)))]
            for is_excerpt, spans in (
                (False, full_spans),
                (True, self._budget.excerpts(len(pattern))),
            ):
                candidates = (
                    s
                    for s in spans
                    if cum_misses[s.high - 1] - cum_misses[s.low] <= 2 * s.edits
                )
                if verified := [
                    match
                    for span in candidates
                    for match in _verify_matches(pattern, span, words, hits)
                ]:
                    results[item] = (*min(verified), is_excerpt)
                    break
        results |= self._mistyped(
            words,
            skip={item for item, (*_, is_excerpt) in results.items() if not is_excerpt},
        )
        return [
            (self._items[item][0], *match, len(self._patterns[item]))
            for item, match in results.items()
        ]

    def _mistyped(
        self, words: tuple[str, ...], skip: set[int]
    ) -> dict[int, tuple[int, int, bool]]:
        """Find full-item matches within the character edit budget, excluding the items in ``skip``."""
        text = " ".join(words)
        positions = defaultdict(list)
        hits = defaultdict(dict)
        results = {}
        for last, (segment, _) in (
            self._spelled_pieces.iter(text) if len(self._spelled_pieces) else ()
        ):
            positions[segment].append(last + 1 - len(segment))
        for segment, offsets in positions.items():
            for item, low in self._spelled_pieces.get(segment)[1]:
                hits[item][low] = offsets
        for item in hits.keys() - skip:
            pattern = self._patterns[item]
            item_text = " ".join(self._patterns[item])
            full_span = ItemSpan(0, len(item_text), self._budget.typos(len(item_text)))
            starts = _candidate_starts(item_text, full_span.edits, text, hits[item])
            if starts and (
                verified := list(
                    _verify_matches(item_text, full_span, text, {0: starts})
                )
            ):
                end = text.count(" ", 0, min(verified)[1]) + 1
                distance, _ = closest_passage(
                    pattern, words[max(0, end - 2 * len(pattern)) : end]
                )
                results[item] = (distance, end, False)
        return results

    def _piece_hits(self, words: tuple[str, ...]) -> dict[int, dict[int, list[int]]]:
        """Return the positions of exact segment hits in ``words``, keyed by item and segment offset in the item."""
        prefix_len, lengths = self._lengths_by_lead
        positions = defaultdict(list)
        hits = defaultdict(dict)
        prefixes = zip(*(words[shift:] for shift in range(prefix_len)))
        for position in compress(count(), map(lengths.__contains__, prefixes)):
            for length in lengths[words[position : position + prefix_len]]:
                if (segment := words[position : position + length]) in self._owners:
                    positions[segment].append(position)
        for segment, offsets in positions.items():
            for item, low in self._owners[segment]:
                hits[item][low] = offsets
        return hits

    @cached_property
    def _patterns(self) -> list[tuple[str, ...]]:
        return [
            tuple(map(sys.intern, tokenize_normalized(text))) for _, text in self._items
        ]

    @cached_property
    def _owners(self) -> dict[tuple[str, ...], list[tuple[int, int]]]:
        """Mapping from each distinct word segment to its ``(item, offset)`` postings."""
        index = defaultdict(list)
        for item, pattern in enumerate(self._patterns):
            for low, high in pairwise(self._budget.cuts(len(pattern))):
                index[pattern[low:high]].append((item, low))
        return index

    @cached_property
    def _spelled_pieces(self) -> ahocorasick.Automaton:
        """Aho-Corasick automaton over the character segments, each with its ``(item, offset)`` postings."""
        index = defaultdict(list)
        automaton = ahocorasick.Automaton()
        for item, item_text in enumerate(map(" ".join, self._patterns)):
            if max_typos := self._budget.typos(len(item_text)):
                for low, high in pairwise(
                    _even_boundaries(len(item_text), max_typos + 1)
                ):
                    index[item_text[low:high]].append((item, low))
        for segment, postings in index.items():
            automaton.add_word(segment, (segment, postings))
        automaton.make_automaton()
        return automaton

    @cached_property
    def _lengths_by_lead(self) -> tuple[int, dict[tuple[str, ...], list[int]]]:
        """The prefix length (that of the shortest segment) and a mapping from word prefix to segment lengths."""
        prefix_len = min(map(len, self._owners), default=1)
        lengths = defaultdict(list)
        for segment in self._owners:
            if len(segment) not in lengths[segment[:prefix_len]]:
                lengths[segment[:prefix_len]].append(len(segment))
        return prefix_len, lengths


def with_benchmark_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    budget: EditBudget = EditBudget(),
    *,
    text: str = "text",
    item_key: str = "item_id",
    item_text: str = "text",
    output: str = "matches",
    max_index_chars: int = 8_000_000,
) -> DataFrame:
    """Add ``output``, an array of ``(item_id, distance, end_word, is_excerpt, item_words)`` matches sorted by item.

    Every item with at least one word is searched for. ``distance`` is the word edit distance, even for
    character-level matches. An excerpt is reported only if the full item does not match.

    Null or empty texts and items never match. Duplicate items are counted once, and ties on distance go to the
    first passage. Texts are never truncated, and duplicate rows are each searched. An empty benchmark matches
    nothing, an empty input returns an empty result, and an existing ``output`` column is overwritten.

    The benchmark is sent to the tasks in blocks of at most ``max_index_chars`` characters plus one item.
    A single block requires one scan of ``docs`` and no shuffle.
    """
    items = benchmark.select(
        column(item_key).alias("id"), sanitize_text(item_text).alias("text")
    ).distinct()
    id_type = items.schema["id"].dataType.simpleString()
    fields = f"item_id: {id_type}, distance: int, end_word: int, is_excerpt: boolean, item_words: int"

    def match_block(block: DataFrame) -> Column:
        index = SegmentIndex([(row.id, row.text) for row in block.collect()], budget)
        return scalar_text_udf(index.matches, f"array<struct<{fields}>>")(
            sanitize_text(text)
        )

    *prior_blocks, last_block = _split_into_blocks(items, max_index_chars)
    if not prior_blocks:
        return docs.withColumn(output, F.sort_array(match_block(last_block)))

    hash_col = unique_column_name("digest", docs)
    hits_col = unique_column_name(f"earlier_{output}", docs)
    keyed = docs.withColumn(hash_col, F.sha2(sanitize_text(text), 256))
    hits = [
        stage(keyed.select(hash_col, F.explode(match_block(block)).alias(hits_col)))
        for block in prior_blocks
    ]
    by_hash = (
        reduce(DataFrame.union, hits)
        .distinct()
        .groupBy(hash_col)
        .agg(F.collect_list(hits_col).alias(hits_col))
    )
    all_matches = F.concat(
        F.coalesce(column(hits_col), F.array()), match_block(last_block)
    )
    joined = lookup_join(keyed, by_hash, hash_col, "left")
    return joined.withColumn(output, F.sort_array(all_matches)).drop(hash_col, hits_col)


def is_contaminated(matches: Column, min_item_words: int = MIN_ITEM_WORDS) -> Column:
    """Return whether ``matches`` includes an item with at least ``min_item_words`` words."""
    return F.exists(matches, lambda match: match["item_words"] >= min_item_words)


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    budget: EditBudget = EditBudget(),
    min_item_words: int = MIN_ITEM_WORDS,
    **options,
) -> DataFrame:
    """Drop the rows of ``docs`` that match a benchmark item with at least ``min_item_words`` words.

    ``options`` are passed to :func:`with_benchmark_matches`.
    """
    matches_col = unique_column_name("matches", docs)
    annotated = with_benchmark_matches(
        docs, benchmark, budget, output=matches_col, **options
    )
    return annotated.filter(~is_contaminated(F.col(matches_col), min_item_words)).drop(
        matches_col
    )


def _even_boundaries(length: int, num_segments: int) -> list[int]:
    return [length * i // num_segments for i in range(num_segments + 1)]


def _split_into_blocks(items: DataFrame, max_chars: int) -> list[DataFrame]:
    sized = items.withColumn("chars", F.length("text").cast("long") + 1)
    total = sized.agg(F.sum("chars")).first()[0] or 0
    if total <= max_chars:
        return [items]
    offsets = stage(running_total(sized, ["text", "id"], "chars", "end"))
    return [
        offsets.filter(F.col("end").between(start + 1, start + max_chars))
        for start in range(0, total, max_chars)
    ]


def _candidate_starts(
    item_text: str, max_typos: int, text: str, hits: Mapping[int, list[int]]
) -> list[int]:
    """Return start offsets implied by the hits, pruned by counting one typo per half-segment not found nearby."""
    halves = [
        (low, item_text[low:high])
        for low, high in pairwise(_even_boundaries(len(item_text), 2 * max_typos + 2))
    ]

    def is_candidate(start: int) -> bool:
        expected = ((half, start + low) for low, half in halves)
        return (
            sum(
                half not in text[max(0, i - max_typos) : i + len(half) + max_typos]
                for half, i in expected
            )
            <= max_typos
        )

    return list(
        filter(
            is_candidate,
            {
                position - low
                for low, positions in hits.items()
                for position in positions
            },
        )
    )


def _verify_matches(
    item: Sequence[str],
    span: ItemSpan,
    tokens: Sequence[str],
    hits: Mapping[int, list[int]],
) -> Iterator[tuple[int, int]]:
    """Yield ``(distance, end)`` for the best match around each cluster of hits, if within the edit budget."""
    pattern = item[span.low : span.high]
    edits = span.edits
    starts = {
        position - shift
        for shift in range(len(pattern))
        for position in hits.get(span.low + shift, ())
    }
    for low, high in _merge_spans(
        (max(0, start - edits), start + len(pattern) + edits)
        for start in sorted(starts)
    ):
        window = tokens[low:high]
        # Each token missing from the window costs an edit, which cheaply rejects most false positives.
        if len(set(pattern).difference(window)) <= edits:
            distance, end = closest_passage(pattern, window)
            if distance <= edits:
                yield distance, low + end


def _merge_spans(sorted_spans: Iterator[tuple[int, int]]) -> list[list[int]]:
    merged = []
    for start, end in sorted_spans:
        if merged and start <= merged[-1][1]:
            merged[-1][1] = end
        else:
            merged.append([start, end])
    return merged
