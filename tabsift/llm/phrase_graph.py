"""Compute exact counts of frequent phrases in a corpus using a weighted de Bruijn graph.

Only the highest-order n-grams are counted directly. Each is an edge from its (n-1)-word prefix node to its
(n-1)-word suffix node. A node's count is the total weight of its outgoing edges plus the number of text
fragments that end in it; fragment endings are represented as edges padded with empty tokens. Counts of
shorter phrases are derived from the nodes in the same way.

Edges are range-partitioned in a single shuffle and sorted. This makes a node's outgoing edges contiguous,
so their weights can be aggregated in a streaming pass, and a skewed node can span several partitions.
The frequent subgraph is then compacted: each chain of edges that always co-occur is merged into one path.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabsift.llm.text import text_slices
from tabsift.runtime import stage

# Punctuation and line breaks split text into fragments. Phrases never cross a fragment boundary.
PIECE_BREAK = r"[.,;:!?\x0A-\x0D]"
# Bytes of text per chunk when pre-aggregating edges before the shuffle (map-side combine).
COMBINED_BYTES = 3 * 1024 * 1024
# Texts and edges sampled per partition to estimate range bounds. These only affect partition balance.
SAMPLE_TEXTS = 40
SAMPLE_EDGES = 100
# Maximum edges per row. Longer paths are split into segments.
SEGMENT_EDGES = 1024

_EDGES_SCHEMA = "phrase string, group string, count bigint, range int"
_COUNTS_SCHEMA = "group string, phrase string, length int, count bigint"


@dataclass(frozen=True)
class PhraseGraph:
    """The frequent subgraph for each ``group`` of texts, where each edge is an n-gram of ``order`` words.

    Attributes:
        paths: Maximal non-branching paths, keyed by ``group``, ``first_edge`` and ``segment``, with their ``words``
            and the ``weight`` shared by all their edges and inner nodes. Long paths indicate boilerplate.
        junctions: The ``count`` and ``length`` of every other ``phrase``: nodes that are not internal to a path,
            all shorter phrases, and the empty phrase, which holds the total word count.
    """

    order: int
    paths: DataFrame
    junctions: DataFrame

    @classmethod
    def build(
        cls, docs: DataFrame, text: Column, group: Column, order: int, min_count: int
    ) -> "PhraseGraph":
        """Build the graph of phrases occurring at least ``min_count`` times. ``text`` and ``group`` must be non-null.

        Only ASCII letters are lowercased, and words are split on spaces and tabs.
        """
        if order < 2:
            raise ValueError("An edge needs at least two words")
        texts = docs.select(group.alias("group"), text.alias("text"))
        bounds = _range_bounds(texts, order)
        edges = texts.mapInArrow(
            partial(_weighted_edges, order=order, bounds=bounds), _EDGES_SCHEMA
        )
        sorted_edges = (
            edges.repartitionById(len(bounds) + 1, "range")
            .drop("range")
            .sortWithinPartitions("phrase")
        )
        partial_counts = sorted_edges.mapInArrow(
            partial(_aggregate_prefix_counts, order=order, min_count=min_count),
            _COUNTS_SCHEMA,
        )
        total_counts = partial_counts.groupBy("group", "phrase", "length").agg(
            F.sum("count").alias("count")
        )
        counts = stage(
            total_counts.filter((F.col("count") >= min_count) | (F.col("length") == 0))
        )

        inner_nodes = stage(_inner_nodes(counts, order))
        junctions = counts.filter(F.col("length") < order).join(
            inner_nodes, ["group", "phrase"], "left_anti"
        )
        return cls(
            order,
            _paths(
                counts.filter(F.col("length") == order),
                _find_path_starts(inner_nodes),
                order,
            ),
            junctions,
        )

    def phrase_counts(self) -> DataFrame:
        """Expand paths and junctions into ``group``, ``phrase``, ``length`` and ``count`` for each frequent phrase."""
        steps = self.paths.withColumn(
            "step", F.explode(F.sequence(F.lit(1), F.size("words") - self.order + 1))
        )
        # Each step emits an edge, plus its source node unless that node is the start of the path.
        has_inner_source = (F.col("step") > 1) | (F.col("segment") > 0)
        lengths = F.sequence(
            self.order - has_inner_source.cast("int"), F.lit(self.order)
        )
        phrase = F.array_join(F.slice("words", F.col("step"), F.col("length")), " ")
        path_counts = steps.withColumn("length", F.explode(lengths)).select(
            "group", phrase, "length", "weight"
        )
        return self.junctions.select("group", "phrase", "length", "count").union(
            path_counts
        )


def _range_bounds(texts: DataFrame, order: int) -> list[str]:
    """Estimate range partition bounds from sampled texts. Spark's own sampling would compute every edge twice."""
    num_partitions = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sampled_texts = texts.sample(
        min(1.0, SAMPLE_TEXTS * num_partitions / max(1, texts.count())), seed=0
    )
    edges = sampled_texts.mapInArrow(
        partial(_weighted_edges, order=order, bounds=[]), _EDGES_SCHEMA
    )
    sampled_keys = (
        edges.orderBy(F.rand(0))
        .limit(SAMPLE_EDGES * num_partitions)
        .select(F.concat("phrase", F.lit(" ")))
    )
    sorted_keys = sorted(sampled_keys.toArrow()[0].to_pylist())
    step = len(sorted_keys) // num_partitions + 1
    return sorted_keys[step::step]


def _weighted_edges(
    batches: Iterator[pa.RecordBatch], order: int, bounds: list[str]
) -> Iterator[pa.RecordBatch]:
    """Yield pre-aggregated counts of the n-grams starting at each word, padded with empty tokens at fragment ends."""
    for docs in (
        batch[row_slice]
        for batch in batches
        for row_slice in text_slices(batch["text"], COMBINED_BYTES)
    ):
        fragments = pc.split_pattern_regex(pc.ascii_lower(docs["text"]), PIECE_BREAK)
        tokens = pc.ascii_split_whitespace(fragments.flatten())
        is_word = pc.not_equal(tokens.flatten(), "")
        words = tokens.flatten().filter(is_word).dictionary_encode()
        groups = docs["group"].dictionary_encode()
        fragment_ids = tokens.value_parent_indices().filter(is_word).to_numpy()

        # Encode words by their sort order within a phrase so that edges are emitted in sorted runs. These are cheap
        # to range-partition, compress well, and only need merging after the shuffle.
        vocabulary = pa.concat_arrays(
            [words.dictionary, pa.array([""], words.dictionary.type)]
        )
        sort_indices = pc.sort_indices(_append_space(vocabulary)).to_numpy()
        vocabulary, ranks = vocabulary.take(
            sort_indices
        ), sort_indices.argsort().astype(np.int32)
        codes, pad_code = ranks[words.indices.to_numpy()], ranks[-1]
        remaining_words = np.cumsum(np.bincount(fragment_ids))[
            fragment_ids
        ] - np.arange(len(fragment_ids))
        code_columns = [
            np.where(remaining_words > shift, np.roll(codes, -shift), pad_code)
            for shift in range(order)
        ]
        group_ids = groups.indices.take(fragments.value_parent_indices()).to_numpy()[
            fragment_ids
        ]
        edge_indices, counts = _distinct_rows([*code_columns, group_ids])
        word_columns = [
            vocabulary.take(code_column[edge_indices]) for code_column in code_columns
        ]
        phrases = pc.binary_join_element_wise(
            *word_columns, pa.scalar(" ", vocabulary.type)
        )
        result = {
            "phrase": phrases,
            "group": groups.dictionary.take(group_ids[edge_indices]),
            "count": counts,
        }
        yield from pa.table(
            {**result, "range": _assign_range_partitions(phrases, bounds)}
        ).to_batches(max_chunksize=100_000)


def _assign_range_partitions(sorted_phrases: pa.Array, bounds: list[str]) -> np.ndarray:
    """Return the range partition ID of each phrase, using one vectorised binary search for all bounds."""
    offsets = np.zeros(len(bounds), np.int64)
    targets = pa.array(bounds, sorted_phrases.type)
    for bit in reversed(range(len(sorted_phrases).bit_length())):
        next_offsets = np.minimum(offsets + 2**bit, len(sorted_phrases))
        offsets = np.where(
            pc.less(_append_space(sorted_phrases.take(next_offsets - 1)), targets),
            next_offsets,
            offsets,
        )
    return np.repeat(
        np.arange(len(bounds) + 1, dtype=np.int32),
        np.diff(offsets, prepend=0, append=len(sorted_phrases)),
    )


def _append_space(texts: pa.Array) -> pa.Array:
    return pc.binary_join_element_wise(
        texts, pa.scalar("", texts.type), pa.scalar(" ", texts.type)
    )


def _distinct_rows(columns: Sequence[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Return a representative index and count for each distinct row of integer-encoded columns, in ascending order."""
    keys = np.zeros(len(columns[0]), np.int64)
    for codes in columns:
        base = int(codes.max(initial=0)) + 1
        if (int(keys.max(initial=0)) + 1) * base >= 2**63:
            keys = np.unique(keys, return_inverse=True)[1]
        keys = keys * base + codes
    sort_indices = keys.argsort()
    run_starts = np.flatnonzero(np.diff(keys[sort_indices], prepend=-1))
    return sort_indices[run_starts], np.diff(run_starts, append=len(keys))


def _aggregate_prefix_counts(
    batches: Iterator[pa.RecordBatch], order: int, min_count: int
) -> Iterator[pa.RecordBatch]:
    """Aggregate sorted edges into counts for each edge and each of its prefixes.

    Only prefixes of a batch's first and last edge can also appear in another batch, so their partial counts
    bypass the threshold. All other counts are complete and are emitted only if they reach ``min_count``.
    """
    for batch in filter(len, batches):
        prefix_counts, boundary_edges = pa.table(batch), [
            batch["phrase"][index].as_py().split(" ") for index in (0, -1)
        ]
        for length in range(order, -1, -1):
            sums = prefix_counts.group_by(
                ["group", "phrase"], use_threads=False
            ).aggregate([("count", "sum")])
            prefix_counts = sums.rename_columns(["group", "phrase", "count"])
            phrases = prefix_counts["phrase"]
            is_boundary = pc.is_in(
                phrases,
                pa.array(
                    [" ".join(words[:length]) for words in boundary_edges], phrases.type
                ),
            )
            should_emit = pc.or_(
                pc.greater_equal(prefix_counts["count"], min_count), is_boundary
            )
            result = prefix_counts.filter(
                pc.and_not(should_emit, pc.ends_with(phrases, " "))
            )
            yield from result.add_column(
                2, "length", pa.repeat(pa.scalar(length, pa.int32()), len(result))
            ).to_batches()
            prefix_counts = prefix_counts.set_column(
                1, "phrase", _drop_last_word(phrases, length)
            )


def _drop_last_word(phrases: pa.ChunkedArray, length: int) -> pa.Array:
    if length <= 1:
        return pa.repeat(pa.scalar("", phrases.type), len(phrases))
    return pc.list_element(
        pc.split_pattern(phrases, " ", max_splits=1, reverse=True), 0
    )


def _inner_nodes(counts: DataFrame, order: int) -> DataFrame:
    """Return the nodes with a single ``entering`` and a single ``leaving`` edge, each matching the node's count."""
    edge = F.struct("count", "phrase")
    edges = counts.filter(F.col("length") == order)
    nodes = counts.filter(F.col("length") == order - 1).select(
        "group", "phrase", "count"
    )
    for direction, word_offset in (("leaving", order - 1), ("entering", 1 - order)):
        endpoints = edges.select(
            "group",
            F.substring_index("phrase", " ", word_offset).alias("phrase"),
            edge.alias(direction),
        )
        nodes = nodes.unionByName(endpoints, allowMissingColumns=True)
    max_edges_by_node = nodes.groupBy("group", "phrase").agg(
        *(F.max(name).alias(name) for name in nodes.columns[2:])
    )
    inner_nodes = max_edges_by_node.filter(
        "entering.count = count AND leaving.count = count"
    )
    return inner_nodes.selectExpr(
        "group", "phrase", "entering.phrase AS entering", "leaving.phrase AS leaving"
    )


def _find_path_starts(inner_nodes: DataFrame) -> DataFrame:
    """For each non-initial edge of a path, return the path's ``first_edge`` and the distance to it in ``steps``.

    Uses pointer jumping: each self-join doubles the distance covered. Text fragments are finite, so paths are acyclic.
    """
    links = inner_nodes.selectExpr(
        "group",
        "leaving AS phrase",
        "entering AS first_edge",
        "1L AS steps",
        "false AS is_final",
    )
    while not (unresolved := links.filter(~F.col("is_final"))).isEmpty():
        predecessors = links.select(
            "group", F.col("phrase").alias("first_edge"), F.struct("*").alias("earlier")
        )
        updated_links = unresolved.join(
            predecessors, ["group", "first_edge"], "left"
        ).selectExpr(
            "group",
            "phrase",
            "coalesce(earlier.first_edge, first_edge) AS first_edge",
            "steps + coalesce(earlier.steps, 0) AS steps",
            "coalesce(earlier.is_final, true) AS is_final",
        )
        links = stage(updated_links.union(links.filter("is_final")).hint("rebalance"))
    return links.drop("is_final")


def _paths(edges: DataFrame, path_starts: DataFrame, order: int) -> DataFrame:
    path_edges = edges.join(path_starts, ["group", "phrase"], "left").selectExpr(
        "group",
        "phrase",
        "count AS weight",
        "nvl(first_edge, phrase) AS first_edge",
        "nvl(steps, 0) AS steps",
    )
    grouped = path_edges.groupBy(
        "group",
        "first_edge",
        F.expr(f"steps div {SEGMENT_EDGES}").alias("segment"),
        "weight",
    )
    segments = grouped.agg(
        F.sort_array(F.collect_list(F.struct("steps", "phrase")))["phrase"].alias(
            "edges"
        )
    )
    first_node = F.slice(F.split(F.col("edges")[0], " "), 1, order - 1)
    last_words = F.transform("edges", lambda edge: F.substring_index(edge, " ", -1))
    return segments.withColumn("words", F.concat(first_node, last_words)).drop("edges")
