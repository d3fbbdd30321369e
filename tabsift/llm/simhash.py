"""Group near-duplicate documents using SimHash fingerprints and BK-tree search.

1. Deduplicate the fingerprints, so that a group of exact duplicates costs the same as one document.
2. Shard the fingerprints by subsets of their bits, such that any two within the Hamming radius share
   a shard. Build one BK-tree per shard, or several trees of bounded size for an oversized shard.
3. Probe the first tree of each shard with all fingerprints in that shard.
4. That connects most of a large near-duplicate cluster. Only fingerprints outside the largest group of an
   oversized shard can still add a useful edge, so probe its remaining trees with those alone.

The search finds every edge that affects the grouping.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabsift.functions.names import unique_column_name
from tabsift.llm.bktree import BKTree
from tabsift.llm.components import connected_components, relabel, spanning_links
from tabsift.llm.rows import deduplicate_by_key, row_key
from tabsift.llm.text import scalar_text_udf, sanitize_text
from tabsift.operators.joins import (
    fits_broadcast,
    lookup_join,
    many_to_many_join,
    split_by_lookup,
)
from tabsift.runtime import stage, get_target_parallelism

BITS = 64
HASH_SEED = 42
# Number of shingle hashes unpacked into bits and counted at a time, regardless of text length.
SHINGLES_PER_CHUNK = 8192

_TREES_SCHEMA = "shard bigint, part bigint, values array<bigint>, edges array<int>"


def simhash(text: str, shingle_words: int) -> int:
    """Return the bitwise strict majority of the XXH64 hashes of the text's shingles, as a signed integer.

    Only A to Z are lowercased, and words are split on ASCII whitespace. A text with too few words is a single
    shingle; a text without words has fingerprint zero.
    """
    words = text.encode().lower().split()
    shingles = map(
        b" ".join,
        zip(
            *(
                islice(words, offset, None)
                for offset in range(min(shingle_words, len(words)))
            )
        ),
    )
    digests = map(xxhash.xxh64_digest, shingles, repeat(HASH_SEED))
    bit_votes = np.zeros(BITS, np.int64)
    while chunk := b"".join(islice(digests, SHINGLES_PER_CHUNK)):
        bits = np.unpackbits(np.frombuffer(chunk, np.uint8)).reshape(-1, BITS)
        bit_votes += 2 * bits.sum(axis=0, dtype=np.int16) - len(bits)
    return int.from_bytes(np.packbits(bit_votes > 0).tobytes(), signed=True)


@dataclass(frozen=True)
class SimHashDedup:
    """Groups documents into connected components, linking fingerprints within Hamming distance ``radius``.

    ``shard_size`` is the typical number of fingerprints per tree, and ``tree_size`` the approximate maximum.
    They affect only the execution plan, not the result.
    """

    shingle_words: int = 4
    radius: int = 4
    shard_size: int = 128
    tree_size: int = 1024

    def __post_init__(self):
        if (
            not 0 <= self.radius < BITS
            or min(self.shingle_words, self.shard_size, self.tree_size) < 1
        ):
            raise ValueError(
                f"The radius must lie in [0, {BITS}) and all sizes must be positive"
            )

    def groups(
        self, docs: DataFrame, key: str = "doc_id", text: str = "text"
    ) -> DataFrame:
        """Return ``key``, ``fingerprint`` and ``component_id`` (the group's smallest id) for each row of ``docs``.

        Null and empty texts have fingerprint zero, and long texts are not truncated. Duplicate rows are preserved.
        ``component_id`` is null only if all ids in the group are null. Other columns are ignored regardless of name,
        and empty input gives empty output.
        """
        hashed_df = self._fingerprinted(docs, key, text)
        members_df = self._members(hashed_df)
        canonical_df = lookup_join(
            members_df.drop("first"), _min_member_by(members_df, "group"), "group"
        )
        ids_df = canonical_df.select(
            "fingerprint", F.col("first.row.id").alias("component_id")
        )
        result_df = lookup_join(
            hashed_df.select(F.col("first.row.id").alias("id"), "fingerprint"),
            ids_df,
            "fingerprint",
        )
        return result_df.select(F.col("id").alias(key), "fingerprint", "component_id")

    def deduplicate(
        self, docs: DataFrame, key: str = "doc_id", text: str = "text"
    ) -> DataFrame:
        """Return exactly one unmodified row per group: the one with the smallest id, with ties broken by content.

        Rows to drop and repeated rows are identified without shuffling their texts. All others bypass the shuffle.
        """
        row_key_col = unique_column_name("row", docs)
        keep_col = unique_column_name("stays", docs)
        hashed_df = self._fingerprinted(docs, key, text)
        canonical_df = _min_member_by(self._members(hashed_df), "group").select(
            "first", F.lit(True).alias("wins")
        )
        flagged_df = hashed_df.select("first", F.lit(False).alias("wins")).union(
            canonical_df
        )
        by_row_key = flagged_df.groupBy(F.col("first.row").alias(row_key_col))
        status_df = by_row_key.agg(
            F.bool_or("wins").alias(keep_col),
            F.count_if(~F.col("wins")).alias("copies"),
        )
        dup_keys_df = status_df.filter(~F.col(keep_col) | (F.col("copies") > 1)).select(
            row_key_col, keep_col
        )
        dup_df, unique_df = split_by_lookup(
            docs.withColumn(row_key_col, row_key(docs, key, text)),
            dup_keys_df,
            row_key_col,
        )
        tie_break_cols = [name for name in docs.columns if name not in (key, text)]
        return unique_df.union(
            deduplicate_by_key(
                dup_df.filter(F.col(keep_col)).drop(keep_col),
                row_key_col,
                tie_break_cols,
            )
        ).drop(row_key_col)

    def _fingerprinted(self, docs: DataFrame, key: str, text: str) -> DataFrame:
        fingerprint = scalar_text_udf(
            partial(simhash, shingle_words=self.shingle_words), "bigint"
        )(sanitize_text(text))
        join_key = row_key(docs, key, text)
        sort_key = F.struct(
            join_key["id"].isNull().alias("nameless"), join_key.alias("row")
        )
        return stage(
            docs.select(sort_key.alias("first"), fingerprint.alias("fingerprint"))
        )

    def _members(self, hashed_df: DataFrame) -> DataFrame:
        """Return each distinct ``fingerprint`` with its ``first`` row and its ``group``."""
        distinct_df = stage(_min_member_by(hashed_df, "fingerprint"))
        trees = self._plant(distinct_df)
        first_trees = trees.filter("part = 0")
        overflow_trees = trees.filter("part > 0")
        probes_df = trees.select(
            "shard", F.col("part").alias("block"), F.col("values").alias("probes")
        )
        labels = connected_components(self._search(first_trees, probes_df))
        members_df = relabel(
            distinct_df.withColumn("group", F.col("fingerprint")), "group", labels
        )
        if not overflow_trees.isEmpty():
            edges = stage(
                self._search(
                    stage(overflow_trees), self._outsiders(overflow_trees, labels)
                )
            )
            members_df = relabel(
                members_df,
                "group",
                connected_components(relabel(relabel(edges, "a", labels), "b", labels)),
            )
        return members_df

    def _plant(self, distinct_df: DataFrame) -> DataFrame:
        """Build the BK-trees, one row each: ``shard``, ``part`` within the shard, ``values`` and ``edges``."""
        num_fingerprints = distinct_df.count()
        masks = shard_masks(num_fingerprints, self.radius, self.shard_size)
        num_shards = F.lit(max(1, num_fingerprints * len(masks) // self.shard_size))
        shard_keys = [
            F.xxhash64(F.lit(mask), F.col("fingerprint").bitwiseAND(F.lit(mask)))
            for mask in masks
        ]
        shards = F.array_distinct(
            F.array(*(F.pmod(key, num_shards) for key in shard_keys))
        )
        parts_df = self._in_parts(
            distinct_df.select("fingerprint", F.explode(shards).alias("shard"))
        )
        return stage(parts_df.mapInArrow(_build_trees, _TREES_SCHEMA))

    def _in_parts(self, members_df: DataFrame) -> DataFrame:
        """Collect each shard's fingerprints into arrays, hash-partitioning shards larger than ``tree_size``."""
        part_counts_df = members_df.groupBy("shard").agg(
            F.ceil(F.count("*") / self.tree_size).alias("parts")
        )
        joined_df = lookup_join(
            members_df, part_counts_df.filter("parts > 1"), "shard", "left"
        )
        part = F.pmod(F.xxhash64("fingerprint", "shard"), F.coalesce("parts", F.lit(1)))
        return joined_df.groupBy("shard", part.alias("part")).agg(
            F.collect_list("fingerprint").alias("values")
        )

    def _outsiders(self, trees: DataFrame, labels: DataFrame) -> DataFrame:
        """Return probe blocks of the fingerprints in ``trees`` that are not yet in their shard's largest group."""
        members_df = trees.select(F.explode("values").alias("fingerprint"), "shard")
        members_df = stage(
            relabel(
                members_df.withColumn("group", F.col("fingerprint")), "group", labels
            )
        )
        group_sizes_df = members_df.groupBy("shard", "group").count()
        largest_df = group_sizes_df.groupBy("shard").agg(
            F.max(F.struct("count", "group"))["group"].alias("group")
        )
        remaining_df = lookup_join(
            members_df, largest_df, ["shard", "group"], "left_anti"
        )
        return self._in_parts(remaining_df).toDF("shard", "block", "probes")

    def _search(self, trees: DataFrame, probes_df: DataFrame) -> DataFrame:
        """Find near-duplicate edges between each probe block and the trees of its shard.

        The trees are broadcast if their materialized size allows it. Otherwise, each tree is shuffled only
        to the blocks that probe it, to avoid collecting all trees on one machine.
        """
        if fits_broadcast(trees):
            joined_df = probes_df.join(F.broadcast(trees), "shard")
        else:
            joined_df = many_to_many_join(probes_df, trees, "shard")
        repartitioned_df = joined_df.repartition(
            get_target_parallelism(trees.sparkSession), "shard", "block", "part"
        )
        return repartitioned_df.mapInArrow(
            partial(_find_links, radius=self.radius), "a bigint, b bigint"
        )


def shard_masks(num_fingerprints: int, radius: int, shard_size: int) -> list[int]:
    """Return signed bit masks such that any two values within Hamming distance ``radius`` match under at least one.

    When split into b blocks, such values match in at least b - radius blocks. More blocks mean more replication
    but fewer chance collisions; b is chosen to minimize the estimated cost for ``num_fingerprints``.
    """

    def estimate_cost(b: int) -> float:
        return math.comb(b, radius) * max(
            shard_size, num_fingerprints / 2 ** (BITS * (1 - radius / b))
        )

    num_blocks = min(range(radius + 1, BITS + 1), key=estimate_cost)
    block_masks = [
        sum(1 << bit for bit in range(offset, BITS, num_blocks))
        for offset in range(num_blocks)
    ]
    masks = [sum(subset) for subset in combinations(block_masks, num_blocks - radius)]
    return np.array(masks, np.uint64).view(np.int64).tolist()


def as_hex(fingerprint: Column) -> Column:
    """Format a fingerprint as 16 lowercase hexadecimal digits."""
    return F.lower(F.lpad(F.hex(fingerprint), 16, "0"))


def _min_member_by(members_df: DataFrame, group_col: str) -> DataFrame:
    return members_df.groupBy(group_col).agg(F.min("first").alias("first"))


def _to_numpy_arrays(list_array: pa.ListArray) -> list[np.ndarray]:
    values = list_array.values.to_numpy()
    offsets = list_array.offsets.to_numpy()
    return [values[start:end] for start, end in zip(offsets, offsets[1:])]


def _build_trees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        trees = [BKTree.build(values) for values in _to_numpy_arrays(batch["values"])]
        values = pa.array([tree.values for tree in trees], pa.list_(pa.int64()))
        edges = pa.array([tree.edges for tree in trees], pa.list_(pa.int32()))
        yield pa.record_batch(
            {
                "shard": batch["shard"],
                "part": batch["part"],
                "values": values,
                "edges": edges,
            }
        )


def _find_links(
    batches: Iterator[pa.RecordBatch], radius: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        links = [np.empty((2, 0), np.int64)]
        for values, edges, probes in zip(
            *(_to_numpy_arrays(batch[name]) for name in ("values", "edges", "probes"))
        ):
            links.append(
                np.stack(spanning_links(*BKTree(values, edges).search(probes, radius)))
            )
        yield pa.record_batch(list(spanning_links(*np.hstack(links))), names=["a", "b"])
