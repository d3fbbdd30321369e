"""Mine collocations: phrases of strongly associated words, such as names and idioms.

For a phrase with count a, split into left and right parts with counts l and r, the association score is
a^2 / (l * r). It is 1 if the parts only occur together. A phrase's score is the minimum over all its splits.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabsift.functions.names import column
from tabsift.llm.phrase_graph import PhraseGraph
from tabsift.llm.text import sanitize_text
from tabsift.operators.joins import lookup_join
from tabsift.operators.ordering import running_total
from tabsift.runtime import stage

UNKNOWN_LANGUAGE = "und"
MAX_SCORE = 1_000_000


@dataclass(frozen=True)
class CollocationMiner:
    """Extracts the top-scoring collocations for each language.

    Attributes:
        max_words: Maximum phrase length in words. The minimum is two.
        min_count: Minimum number of occurrences for a candidate phrase.
        absorbing_percent: Drop a candidate if one longer candidate covers at least this percentage of its occurrences.
        top: Maximum number of phrases to return per language.
    """

    max_words: int = 3
    min_count: int = 10
    absorbing_percent: int = 50
    top: int = 2000

    def mine(
        self, docs: DataFrame, text: str = "text", lang: str = "lang"
    ) -> DataFrame:
        """Return each ``phrase`` by ``lang`` and ``rank``, with its count ``a`` and its weakest split's ``l`` and ``r``.

        ``n`` is the language's total word count, and ``score`` is in millionths, rounded down. If splits tie for
        the lowest score, the first is used. Ranking ties are broken by count and then by the phrase's bytes.

        Null languages default to 'und', and null or empty texts contribute nothing. Text is never truncated, and
        duplicate rows count separately. Other columns are ignored regardless of name. Empty input produces no rows.
        """
        counts = stage(self.graph(docs, text, lang).phrase_counts())
        scored = _with_min_split_score(
            self._unabsorbed(counts.filter("length >= 2")), counts
        )
        ranked = _with_rank(scored).filter(F.col("rank") <= self.top)
        totals = counts.filter("length = 0").select("group", F.col("count").alias("n"))
        output_cols = (
            "group AS lang",
            "rank",
            "phrase",
            "count AS a",
            "l",
            "r",
            "n",
            "score",
        )
        return lookup_join(ranked, totals, "group").selectExpr(*output_cols)

    def graph(
        self, docs: DataFrame, text: str = "text", lang: str = "lang"
    ) -> PhraseGraph:
        """Build the phrase graph used by :meth:`mine`, grouped by language."""
        language = F.coalesce(
            F.make_valid_utf8(column(lang).cast("string")), F.lit(UNKNOWN_LANGUAGE)
        )
        return PhraseGraph.build(
            docs, sanitize_text(text), language, self.max_words, self.min_count
        )

    def _unabsorbed(self, candidates: DataFrame) -> DataFrame:
        subphrases = (
            candidates.filter("length > 2")
            .withColumn("size", F.explode(F.sequence(F.lit(2), F.col("length") - 1)))
            .withColumn(
                "start",
                F.explode(F.sequence(F.lit(1), F.col("length") - F.col("size") + 1)),
            )
            .withColumn(
                "phrase",
                F.array_join(
                    F.slice(F.split("phrase", " "), F.col("start"), F.col("size")), " "
                ),
            )
        )
        superphrase_counts = subphrases.groupBy("group", "phrase").agg(
            F.max("count").alias("longer")
        )
        joined = candidates.join(superphrase_counts, ["group", "phrase"], "left")
        is_standalone = F.isnull("longer") | (
            100 * F.col("longer") < self.absorbing_percent * F.col("count")
        )
        return joined.filter(is_standalone).drop("longer")


def _with_rank(scored: DataFrame) -> DataFrame:
    """Add ``rank`` within each group, avoiding a window that would sort all of a language's phrases in one task."""
    keyed = stage(
        scored.selectExpr("*", "-score AS by_score", "-count AS by_count", "1 AS one")
    )
    numbered = running_total(
        keyed, ["group", "by_score", "by_count", "phrase"], "one", "place"
    )
    group_offsets = running_total(
        keyed.groupBy("group").agg(F.count("*").alias("size")), "group", "size", "end"
    )
    return lookup_join(numbered, group_offsets, "group").withColumn(
        "rank", F.expr("place - (end - size)")
    )


def _with_min_split_score(candidates: DataFrame, counts: DataFrame) -> DataFrame:
    """Add ``score``, ``l`` and ``r`` of the lowest-scoring split. Common words cause skew, so the join is salted."""
    parts_sql = "array(substring_index(phrase, ' ', cut), substring_index(phrase, ' ', cut - length))"
    splits = candidates.withColumn(
        "cut", F.explode(F.sequence(F.lit(1), F.col("length") - 1))
    )
    parts = stage(
        splits.selectExpr(
            "group",
            "phrase",
            "count",
            "cut",
            f"posexplode({parts_sql}) AS (side, part)",
        )
    )
    part_counts = lookup_join(
        parts,
        counts.selectExpr("group", "phrase AS part", "count AS uses"),
        ["group", "part"],
    )
    phrases = part_counts.groupBy("group", "phrase", "count")
    split_counts = phrases.agg(
        F.sort_array(F.collect_list(F.struct("cut", "side", "uses")))["uses"].alias(
            "uses"
        )
    )

    def score_split(split_index: Column) -> Column:
        left = F.col("uses")[2 * split_index]
        right = F.col("uses")[2 * split_index + 1]
        # Use decimals because the products overflow 64-bit integers at about three million occurrences.
        numerator = F.col("count").cast("decimal(19, 0)") * F.col("count") * MAX_SCORE
        score = F.call_function("div", numerator, left.cast("decimal(19, 0)") * right)
        return F.struct(
            score.alias("score"),
            split_index.alias("cut"),
            left.alias("l"),
            right.alias("r"),
        )

    min_split = F.array_min(
        F.transform(F.expr("sequence(0, INT(size(uses) div 2) - 1)"), score_split)
    )
    return split_counts.withColumn("weakest", min_split).select(
        "group", "phrase", "count", "weakest.*"
    )
