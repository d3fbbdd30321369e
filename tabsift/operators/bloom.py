"""A size-bounded Bloom filter, built with an aggregation and probed with a broadcast join.

All bits for a key are in one 64-bit word (Putze, Sanders and Singler, 2007), so a probe is a single array access
in generated code. The filter has no false negatives. Exceeding its intended capacity only increases the
false positive rate.
"""

import math
from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from tabsift.functions.names import column, unique_column_name
from tabsift.runtime import stage

MAX_FILTER_BYTES = 64 * 1024 * 1024
# Gives a false positive rate of about 1 in 250.
BITS_PER_KEY = 16
MAX_PROBED_BITS = 6
WORDS_PER_PAGE = 1024


@dataclass(frozen=True)
class _BloomHasher:
    """Hashes a key to a word index in the filter and a bitmask within that word."""

    key_types: Mapping[str, DataType]
    words: int
    probed_bits: int

    def word(self) -> Column:
        return F.pmod(self._hash("word"), F.lit(self.words))

    def bits(self) -> Column:
        offsets = (
            F.shiftright(self._hash("bits"), 6 * n).bitwiseAND(63).cast("int")
            for n in range(self.probed_bits)
        )
        return reduce(
            Column.bitwiseOR,
            (
                F.call_function("shiftleft", F.lit(1).cast("long"), bit)
                for bit in offsets
            ),
        )

    def _hash(self, salt: str) -> Column:
        return F.xxhash64(
            F.lit(salt),
            *(column(name).cast(dtype) for name, dtype in self.key_types.items()),
        )


@dataclass(frozen=True)
class BloomFilter:
    """Filters rows by approximate key membership, without a shuffle or false negatives."""

    _pages: DataFrame
    _hashing: _BloomHasher

    @classmethod
    def of(cls, keys: DataFrame, max_bytes: int = MAX_FILTER_BYTES) -> "BloomFilter":
        """Build a filter from ``keys``, which may contain duplicates and is scanned twice.

        Probed tables must have the same column names, with types that can be widened to those of ``keys``.
        """
        if max_bytes < 8:
            raise ValueError("A filter needs at least eight bytes")
        num_keys = max(1, keys.count())
        num_words = min(max_bytes // 8, math.ceil(num_keys * BITS_PER_KEY / 64))
        probed_bits = min(
            MAX_PROBED_BITS, max(1, round(math.log(2) * 64 * num_words / num_keys))
        )
        hasher = _BloomHasher(
            {field.name: field.dataType for field in keys.schema},
            num_words,
            probed_bits,
        )

        zero_words = keys.sparkSession.range(num_words).selectExpr(
            "id AS word", "0L AS bits"
        )
        bitmasks = zero_words.union(keys.select(hasher.word(), hasher.bits()))
        bitset = bitmasks.groupBy("word").agg(F.bit_or("bits").alias("bits"))
        sorted_words = F.sort_array(F.collect_list(F.struct("word", "bits")))["bits"]
        pages = bitset.groupBy(F.expr(f"word div {WORDS_PER_PAGE} AS page")).agg(
            sorted_words.alias("words")
        )
        return cls(stage(pages), hasher)

    @property
    def size_in_bytes(self) -> int:
        """Size of the bitset broadcast to each executor."""
        return 8 * self._hashing.words

    def possible(self, df: DataFrame) -> DataFrame:
        """Return all rows whose key is in the set, plus any false positives."""
        return self._probe(df, "left_semi")

    def ruled_out(self, df: DataFrame) -> DataFrame:
        """Return rows whose key is definitely not in the set: the complement of :meth:`possible`."""
        return self._probe(df, "left_anti")

    def _probe(self, df: DataFrame, how: str) -> DataFrame:
        page_col = unique_column_name("_page", df)
        words_col = unique_column_name("_words", df)
        word_index = self._hashing.word()
        bitmask = self._hashing.bits()
        is_on_page = F.col(page_col) == F.call_function(
            "div", word_index, F.lit(WORDS_PER_PAGE)
        )
        missing_bits = bitmask.bitwiseAND(
            F.bitwise_not(F.col(words_col)[(word_index % WORDS_PER_PAGE).cast("int")])
        )
        return df.join(
            F.broadcast(self._pages.toDF(page_col, words_col)),
            is_on_page & (missing_bits == 0),
            how,
        )
