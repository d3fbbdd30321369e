"""Interleave sources so that every contiguous range of the output approximates the target weights.

The mix is a sequence of slots with a fixed word count. Slot i uses the i-th van der Corput point, which is
mapped to a source by the cumulative weights. Each source's documents are shuffled, concatenated and split
into blocks; its n-th block fills its n-th slot. Only DataFrame functions are used, and neither the sources
nor any one source's documents are collected to the driver or a single partition.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabsift.functions.names import column
from tabsift.functions.values import typed_literal
from tabsift.llm.rows import deduplicate_by_key, row_key
from tabsift.llm.text import SPACE, WORD, let, sanitize_text
from tabsift.operators.joins import MIN_HOT_KEY_ROWS, lookup_join
from tabsift.operators.ordering import running_total
from tabsift.runtime import create_small_dataframe, stage

Weights = Mapping[str | None, float] | Sequence[float]

# Minimum number of equal-width bins of the unit interval, used to map points to sources with an equi-join.
MIN_CELLS = 1024

_PIECE_COLUMNS = (
    "slot",
    "position",
    "row.id",
    "source.name",
    "epoch",
    "first_word",
    "words",
)


@dataclass(frozen=True)
class MixPlan:
    """A mixing plan computed from word counts alone. Only :meth:`texts` rereads the document text."""

    _texts: DataFrame
    _documents: DataFrame
    _sources: DataFrame
    _pieces: DataFrame

    def sources(self) -> DataFrame:
        """Return each ``source`` with its ``weight``, and its ``source_size`` and ``target`` in words."""
        return self._sources.select(
            F.col("source.name").alias("source"), "weight", "source_size", "target"
        )

    def schedule(self) -> DataFrame:
        """Return one row per document piece assigned to a slot.

        A piece is ``words`` words of ``doc_id`` starting at ``first_word``, placed at ``position`` in ``slot``.
        ``epoch`` is the number of previous uses of the document. All four indices are zero-based.
        """
        return self._pieces.select(*_PIECE_COLUMNS).withColumnsRenamed(
            {"id": "doc_id", "name": "source"}
        )

    def usage(self) -> DataFrame:
        """Return ``doc_id``, ``size``, ``source_size``, ``target``, ``taken`` and ``source`` for each input row.

        ``taken`` is the number of words used, including repeats. ``first_slot`` is where the document first
        appears in the schedule, or null if it is unused.
        """
        doc_usage = self._pieces.groupBy("serial").agg(
            F.sum("words").alias("taken"), F.min("slot").alias("first_slot")
        )
        joined = lookup_join(self._documents, self._sources, "source").join(
            doc_usage, "serial", "left"
        )
        return joined.select(
            F.col("row.id").alias("doc_id"),
            "size",
            "source_size",
            "target",
            F.coalesce("taken", F.lit(0)).alias("taken"),
            F.col("source.name").alias("source"),
            "first_slot",
        )

    def texts(self) -> DataFrame:
        """Return the :meth:`schedule` with each piece's ``text``, preserving the whitespace after each word."""
        pieces_by_doc = self._pieces.groupBy("serial", "row").agg(
            F.collect_list(F.struct(*_PIECE_COLUMNS)).alias("pieces")
        )

        def extract_pieces(words: Column) -> Column:
            def with_text(piece: Column) -> Column:
                piece_words = F.slice(
                    words,
                    piece["first_word"].cast("int") + 1,
                    piece["words"].cast("int"),
                )
                return piece.withField("text", F.array_join(piece_words, ""))

            return F.transform("pieces", with_text)

        words = F.regexp_extract_all("text", F.lit(f"{WORD}{SPACE}*"), 0)
        texts = deduplicate_by_key(self._texts, "row")
        if (
            self._documents.groupBy("row")
            .count()
            .filter(F.col("count") > MIN_HOT_KEY_ROWS)
            .isEmpty()
        ):
            joined = pieces_by_doc.join(texts.hint("merge"), "row")
        else:
            # Salting hot keys requires a second shuffle of the texts.
            joined = lookup_join(pieces_by_doc, texts, "row")
        return joined.select(F.inline(let(words, extract_pieces))).withColumnsRenamed(
            {"id": "doc_id", "name": "source"}
        )


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    *,
    share: float = 1.0,
    max_repeats: int = 3,
    block_words: int = 1024,
    seed: int = 0,
    key: str = "doc_id",
    text: str = "text",
    source: str = "source",
) -> MixPlan:
    """Plan a mix whose size is ``share`` times the total word count of ``docs``.

    ``weights`` maps sources to weights; unlisted sources get zero. A sequence of weights is assigned round-robin
    to the sources in code point order. Null is a valid source and sorts last. Each target is capped at
    ``max_repeats`` times the source's size, and the excess is redistributed to the other sources by weight.

    Each target is rounded to the nearest word, so a source's last block may be partial. Null and empty texts
    are skipped, and long texts span multiple blocks. Duplicate rows and rows with null ids are counted and
    shuffled independently. Other columns are ignored regardless of name, and empty input returns an empty mix.
    The result is deterministic for the same rows and seed.
    """
    weight_values = weights.values() if isinstance(weights, Mapping) else weights
    if (
        not weight_values
        or min(weight_values) < 0
        or share < 0
        or min(max_repeats, block_words) < 1
    ):
        raise ValueError(
            "Give weights and a share of 0 or more, and positive max_repeats and block_words"
        )
    source_name = column(source).cast("string")
    doc_sizes = docs.select(
        row_key(docs, key, text).alias("row"),
        F.struct(
            source_name.isNull().alias("nameless"), source_name.alias("name")
        ).alias("source"),
        F.regexp_count(sanitize_text(text), F.lit(WORD)).cast("long").alias("size"),
    )
    # Add a compact surrogate key for joins. Staging keeps the ids stable, and no ordering depends on them.
    documents = stage(
        _with_copy_numbers(doc_sizes).withColumn(
            "serial", F.monotonically_increasing_id()
        )
    )
    source_sizes = documents.groupBy("source").agg(
        F.sum("size").alias("source_size"), F.count("*").alias("documents")
    )
    targets = _with_targets(
        stage(_with_weights(source_sizes, weights)), share, max_repeats
    )
    quotas = targets.withColumn("quota", F.round("target").cast("long"))
    quotas = quotas.withColumn(
        "blocks", F.expr(f"(quota + {block_words - 1}) div {block_words}")
    )
    sources = stage(running_total(quotas, "source", "blocks", "cumulative_blocks"))
    pieces = _split_into_blocks(documents, sources, block_words, seed).join(
        _assign_slots(sources), ["source", "block"]
    )
    texts = docs.select(
        row_key(docs, key, text).alias("row"), sanitize_text(text).alias("text")
    )
    return MixPlan(texts, documents, sources, pieces)


def van_der_corput_rank(index: str, count: int) -> Column:
    """Return the zero-based rank of the point indexed by column ``index`` in the first ``count`` van der Corput points.

    Dividing the rank by ``count`` maps the point onto a uniform grid, so each grid interval gets exactly
    its share of the slots. Points are ordered by their index bits, least significant first, so each set
    bit adds the number of indices that have the same lower bits and that bit unset.
    """
    terms = [
        f"(shiftright({index}, {bit}) & 1) * shiftright({count + 2 ** (bit + 1) - 1}L - {index} % {2**bit}L, {bit + 1})"
        for bit in range(max(1, count.bit_length()))
    ]
    return F.expr(" + ".join(terms))


def _with_copy_numbers(df: DataFrame) -> DataFrame:
    """Add ``copy``, a zero-based index among duplicate rows. A row's n copies are exploded in about sqrt(n) batches."""
    row_counts = (
        df.groupBy(*df.columns).count().withColumn("step", F.ceil(F.sqrt("count")))
    )
    batches = row_counts.withColumn(
        "first", F.expr("explode(sequence(0, count - 1, step))")
    ).repartition("row", "first")
    return batches.select(
        *df.columns,
        F.expr("explode(sequence(first, least(first + step, count) - 1))").alias(
            "copy"
        ),
    )


def _with_weights(sources: DataFrame, weights: Weights) -> DataFrame:
    if isinstance(weights, Mapping):
        rows = [
            ({"nameless": name is None, "name": name}, float(weight))
            for name, weight in weights.items()
        ]
        weights_df = create_small_dataframe(
            sources.sparkSession,
            rows,
            "source struct<nameless: boolean, name: string>, weight double",
        )
        return lookup_join(sources, weights_df, "source", "left").fillna(
            {"weight": 0.0}
        )
    ranked = running_total(sources.withColumn("one", F.lit(1)), "source", "one", "rank")
    weight_index = ((F.col("rank") - 1) % len(weights)).cast("int")
    return ranked.withColumn(
        "weight",
        typed_literal(list(map(float, weights)), "array<double>")[weight_index],
    ).drop("one", "rank")


def _with_targets(sources: DataFrame, share: float, max_repeats: int) -> DataFrame:
    """Add ``target`` word counts by water-filling, redistributing the excess of capped sources by weight."""
    capacity = F.col("source_size") * float(max_repeats)
    words_per_weight = 0.0
    while True:
        is_capped = capacity <= F.col("weight") * words_per_weight
        remaining_words = F.sum("source_size") * share - F.sum(
            F.when(is_capped, capacity).otherwise(0.0)
        )
        uncapped_weight = F.sum(
            F.when(~is_capped, F.col("weight").cast("decimal(38, 18)"))
        ).cast("double")
        next_words_per_weight = sources.agg(
            F.try_divide(remaining_words, uncapped_weight)
        ).first()[0]
        if next_words_per_weight is None or next_words_per_weight <= words_per_weight:
            return sources.withColumn(
                "target", F.least(capacity, F.col("weight") * words_per_weight)
            )
        words_per_weight = next_words_per_weight


def _assign_slots(sources: DataFrame) -> DataFrame:
    """Assign each ``slot`` a ``source`` and a ``block``, its zero-based index among that source's slots."""
    active_sources = sources.filter("blocks > 0")
    slot_count, source_count = active_sources.agg(
        F.coalesce(F.sum("blocks"), F.lit(0)), F.count("*")
    ).first()
    bin_width = slot_count // max(MIN_CELLS, source_count) + 1
    intervals = active_sources.selectExpr(
        "source", "cumulative_blocks - blocks AS low", "cumulative_blocks - 1 AS high"
    )
    intervals = intervals.withColumn(
        "cell", F.expr(f"explode(sequence(low div {bin_width}, high div {bin_width}))")
    )
    points = (
        sources.sparkSession.range(slot_count)
        .toDF("slot")
        .withColumn("point", van_der_corput_rank("slot", slot_count))
    )
    points = points.withColumn("cell", F.expr(f"point div {bin_width}"))
    slots = points.join(intervals, "cell").filter("point BETWEEN low AND high")
    slots = slots.select(
        "slot",
        "source",
        F.expr(f"slot div {math.isqrt(slot_count) + 1}").alias("chunk"),
    )
    return _with_offsets(slots, ["source"], ["slot"], F.lit(1)).select(
        "slot", "source", F.col("offset").alias("block")
    )


def _split_into_blocks(
    documents: DataFrame, sources: DataFrame, block_words: int, seed: int
) -> DataFrame:
    """Split documents into the pieces that fill each ``block`` of their source, reshuffling for every epoch."""
    eligible_docs = lookup_join(
        documents.filter("size > 0"), sources.filter("quota > 0"), "source"
    )
    doc_epochs = eligible_docs.withColumn(
        "epoch", F.expr("explode(sequence(0, int((quota - 1) div source_size)))")
    )
    doc_epochs = doc_epochs.withColumn(
        "ticket", F.xxhash64("row", "epoch", F.lit(seed), F.nullifzero("copy"))
    )
    doc_epochs = doc_epochs.withColumn(
        "chunk", F.pmod("ticket", F.ceil(F.sqrt("documents")))
    )
    doc_spans = _with_offsets(
        doc_epochs, ["source", "epoch"], ["ticket", "row", "copy"], F.col("size")
    )
    doc_spans = doc_spans.withColumn(
        "start", F.expr("epoch * source_size + offset")
    ).filter("start < quota")
    doc_spans = doc_spans.withColumn("stop", F.expr("least(start + size, quota)"))
    blocks = F.expr(
        f"explode(sequence(start div {block_words}, (stop - 1) div {block_words}))"
    )
    block_start = F.col("block") * block_words
    piece_start = F.greatest("start", block_start)
    piece_end = F.least("stop", block_start + block_words)
    return doc_spans.withColumn("block", blocks).select(
        *("serial", "row", "source", "epoch", "block"),
        (piece_start - block_start).alias("position"),
        (piece_start - F.col("start")).alias("first_word"),
        (piece_end - piece_start).alias("words"),
    )


def _with_offsets(
    df: DataFrame, group_cols: list[str], order: list[str], amount: Column
) -> DataFrame:
    """Add ``offset``, the exclusive prefix sum of ``amount`` within each group, sorted by ``chunk`` and ``order``.

    With about sqrt(n) chunks in a group of n rows, each window partition holds at most about sqrt(n) rows.
    """
    preceding_frame = (Window.unboundedPreceding, -1)
    chunk_totals = df.groupBy(*group_cols, "chunk").agg(F.sum(amount).alias("total"))
    before_chunk = F.sum("total").over(
        Window.partitionBy(*group_cols).orderBy("chunk").rowsBetween(*preceding_frame)
    )
    chunk_offsets = chunk_totals.select(
        *group_cols, "chunk", F.coalesce(before_chunk, F.lit(0)).alias("offset")
    )
    within_chunk = F.sum(amount).over(
        Window.partitionBy(*group_cols, "chunk")
        .orderBy(*order)
        .rowsBetween(*preceding_frame)
    )
    return df.join(chunk_offsets, [*group_cols, "chunk"]).withColumn(
        "offset", F.col("offset") + F.coalesce(within_chunk, F.lit(0))
    )
