"""Column expressions for bottom-k sketches of word shingles.

A sketch is the k smallest distinct shingle hashes in ascending order: a uniform sample of the shingles
that is consistent across texts (Broder, 1997; Beyer et al., 2007). Estimates are exact for
fewer than k shingles, and otherwise have a relative error of about 1 / sqrt(k).
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabsift.functions.names import ColumnNames, as_list, column
from tabsift.llm.text import let, sanitize_text, split_words

_MAX_HASH = 2**63 - 1


@dataclass(frozen=True)
class BottomKSketcher:
    """Builds and compares bottom-k sketches. Only sketches built with the same settings are comparable.

    A text that is null or has no words produces an empty sketch. Estimates from a null sketch are null.
    """

    k: int = 128
    shingle_words: int = 5

    def __post_init__(self):
        if self.k < 2 or self.shingle_words < 1:
            raise ValueError(
                "A sketch needs k of 2 or more and shingles of 1 word or more"
            )

    def with_sketches(
        self, docs: DataFrame, text: str = "text", output: str = "sketch"
    ) -> DataFrame:
        """Add the sketch of each full, untruncated text as ``output``, overwriting any existing column.

        Identical texts get identical sketches, duplicate rows are kept, and an empty input returns an empty result.
        """
        return docs.withColumn(output, self.sketch(sanitize_text(text)))

    def sketch(self, text: Column) -> Column:
        """Compute a text's sketch, ignoring case and spacing. A text shorter than a shingle counts as one shingle."""

        def hash_shingles(word_hashes: Column) -> Column:
            def hash_shingle(start: Column) -> Column:
                return F.xxhash64(
                    *(
                        F.get(word_hashes, start + offset)
                        for offset in range(self.shingle_words)
                    )
                )

            starts = F.sequence(
                F.lit(0), F.greatest(F.size(word_hashes) - self.shingle_words, F.lit(0))
            )
            return F.when(
                F.size(word_hashes) > 0, F.transform(starts, hash_shingle)
            ).otherwise(F.array())

        word_hashes = F.transform(
            split_words(F.lower(F.coalesce(text, F.lit("")))),
            lambda word: F.xxhash64(word),
        )
        return self._smallest(let(word_hashes, hash_shingles))

    def merge(self, *sketches: Column) -> Column:
        """Merge sketches into the sketch of the union of their shingles.

        For chunks that overlap by ``shingle_words - 1`` words, this equals the sketch of the full text.
        """
        return self._smallest(F.concat(*sketches))

    def merge_groups(
        self, df: DataFrame, by: ColumnNames, sketch: str = "sketch"
    ) -> DataFrame:
        """Return the ``by`` columns and one merged sketch per group. Null sketches are ignored; null keys form a group.

        Each task emits at most k distinct hashes per group, regardless of group size,
        provided that k is within ``spark.sql.optimizer.windowGroupLimitThreshold``.
        """
        group_key = F.struct(*map(column, as_list(by))).alias("group")
        hashes = df.select(
            group_key, F.explode_outer(column(sketch)).alias("hash")
        ).distinct()
        rank = F.row_number().over(
            Window.partitionBy("group").orderBy(F.asc_nulls_last("hash"))
        )
        bottom_k = hashes.withColumn("place", rank).filter(F.col("place") <= self.k)
        merged = bottom_k.groupBy("group").agg(
            F.sort_array(F.collect_list("hash")).alias("merged")
        )
        return merged.select("group.*", F.col("merged").alias(sketch))

    def resemblance(self, left: Column, right: Column) -> Column:
        """Estimate the Jaccard similarity of two shingle sets. Returns 1 if both are empty."""

        def estimate_jaccard(sample: Column) -> Column:
            num_shared = F.array_size(
                F.array_intersect(sample, F.array_intersect(left, right))
            )
            return F.when(F.array_size(sample) == 0, 1.0).otherwise(
                num_shared / F.array_size(sample)
            )

        return let(self.merge(left, right), estimate_jaccard)

    def containment(self, query: Column, target: Column) -> Column:
        """Estimate the fraction of the shingles in ``query`` that also occur in ``target``.

        Returns 1 if ``query`` is empty, and null if ``target`` is so much larger that no query hash is in its range.
        """
        threshold = F.coalesce(F.get(target, self.k - 1), F.lit(_MAX_HASH))
        sampled = F.array_size(F.filter(query, lambda value: value <= threshold))
        shared = F.array_size(F.array_intersect(query, target))
        return F.when((F.array_size(query) == 0) & target.isNotNull(), 1.0).otherwise(
            F.try_divide(shared, sampled)
        )

    def distinct_shingles(self, sketch: Column) -> Column:
        """Estimate the distinct shingle count with the k-minimum-values (KMV) estimator."""
        range_fraction = (F.get(sketch, self.k - 1).cast("double") + 2.0**63) / 2.0**64
        return F.coalesce(
            F.try_divide(F.lit(self.k - 1), range_fraction),
            F.array_size(sketch).cast("double"),
        )

    @staticmethod
    def as_text(sketch: Column) -> Column:
        """Encode a sketch as a hex string with 16 digits per hash."""
        return F.lower(
            F.array_join(
                F.transform(sketch, lambda value: F.lpad(F.hex(value), 16, "0")), ""
            )
        )

    def _smallest(self, hashes: Column) -> Column:
        return F.slice(F.sort_array(F.array_distinct(hashes)), 1, self.k)
