"""Detect and collapse consecutive repetitions in text, such as the output of a model stuck in a loop.

Words are fed to a suffix automaton. If a suffix of at least d words last ended d words earlier, the text
ends in a square (tandem repeat) with minimal period d. Once a square reaches the minimum run length, it is
extended to the end of its run. This takes O(n log n) time for n words, for any period, and needs no shuffle.
"""

import re
from collections import Counter
from collections.abc import Hashable, Iterator, Sequence
from dataclasses import dataclass
from itertools import compress, pairwise
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabsift.functions.names import unique_column_name
from tabsift.llm.suffix_automaton import SuffixAutomaton
from tabsift.llm.text import scalar_text_udf, sanitize_text

_SPACED_WORD = re.compile(rb"\s*+\S+|\s+")
_RESULT_SCHEMA = "runs array<struct<start: bigint, length: bigint, period: bigint>>, collapsed string"


class Run(NamedTuple):
    """A span of ``length`` words, starting at word index ``start``, that repeats every ``period`` words."""

    start: int
    length: int
    period: int


@dataclass(frozen=True)
class RunFinder:
    """Find periodic runs with at least ``min_words`` words and ``min_repeats`` repetitions of their minimal period.

    Runs are maximal in both directions. Words are split on ASCII whitespace and compared exactly.
    """

    min_words: int = 6
    min_repeats: int = 4

    def __post_init__(self):
        if self.min_repeats < 2:
            raise ValueError("A run repeats its period at least twice")

    def runs(self, words: Sequence[Hashable]) -> list[Run]:
        """Return all runs in ``words``, sorted by start and then period."""
        all_runs = [
            run
            for low, high in self._repetitive_stretches(words)
            for run in self._runs_in(words, low, high)
        ]
        return sorted(all_runs, key=lambda run: (run.start, run.period))

    def _repetitive_stretches(self, words: Sequence[Hashable]) -> list[tuple[int, int]]:
        """Return candidate spans for runs, letting the automaton skip most ordinary prose with no false negatives.

        Every bigram in a run occurs at least ``min_repeats - 1`` times, so no run contains a rarer bigram.
        """
        bigrams = list(pairwise(words))
        bigram_counts = Counter(bigrams)
        min_count = self.min_repeats - 1
        is_frequent = bytes(bigram_counts[bigram] >= min_count for bigram in bigrams)
        span_pattern = b"\x01{%d,}" % (self._shortest(1) - 1)
        return [
            (match.start(), match.end() + 1)
            for match in re.finditer(span_pattern, is_frequent)
        ]

    def _runs_in(self, words: Sequence[Hashable], low: int, high: int) -> Iterator[Run]:
        automaton = SuffixAutomaton()
        for position in range(low, high):
            for period, match_length in automaton.append(words[position]):
                # A square grows one word at a time, so it hits the minimum run length exactly once.
                if period <= match_length and period + match_length == self._shortest(
                    period
                ):
                    start = position + 1 - period - match_length
                    end = next(
                        (
                            i
                            for i in range(position + 1, high)
                            if words[i] != words[i - period]
                        ),
                        high,
                    )
                    yield Run(start, end - start, period)

    def _shortest(self, period: int) -> int:
        return max(self.min_words, self.min_repeats * period)

    def search(self, text: str) -> tuple[list[Run], str | None]:
        """Return the runs in ``text`` and the collapsed text, which is None if there are no runs."""
        data = text.encode()
        if not (runs := self.runs(data.split())):
            return runs, None
        tokens = _SPACED_WORD.findall(data)
        keep_mask = bytearray([True]) * len(tokens)
        for start, length, period in runs:
            keep_mask[start + period : start + length] = bytes(length - period)
        return runs, b"".join(compress(tokens, keep_mask)).decode()


def with_runs(
    docs: DataFrame, finder: RunFinder = RunFinder(), text: str = "text"
) -> DataFrame:
    """Add ``runs``, sorted by start and period, and ``collapsed``, the text with each run reduced to its first period.

    Runs may overlap and nest; a word and its leading whitespace are removed if it is a repeat in any run. Text
    without runs is unchanged, and null text is treated as empty. Texts of any length are searched in full, and
    duplicate rows are preserved. Existing columns with either name are overwritten, and empty input stays empty.
    """
    temp_col = unique_column_name("found", docs)
    searched_df = docs.withColumn(
        temp_col, scalar_text_udf(finder.search, _RESULT_SCHEMA)(sanitize_text(text))
    )
    search_result = F.col(temp_col)
    output_cols = {
        "runs": search_result["runs"],
        "collapsed": F.coalesce(search_result["collapsed"], sanitize_text(text)),
    }
    return searched_df.withColumns(output_cols).drop(temp_col)


def most_repeated_run(runs: Column) -> Column:
    """Return the run with the highest exact length-to-period ratio (the first on ties), or null if there are none."""

    def select_best(best: Column, run: Column) -> Column:
        return F.when(
            run["length"] * best["period"] > best["length"] * run["period"], run
        ).otherwise(best)

    return F.aggregate(runs, F.get(runs, 0), select_best)
