import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tabsift.llm.bktree import BKTree
from tabsift.llm.components import connected_components
from tabsift.llm.simhash import SimHashDedup, as_hex, shard_masks
from tabsift.runtime import create_small_dataframe
from tests.checks import rows_of
from tests.event_log import logged_work
from tests.llm.brute_force import groups_by_all_pairs, plain_simhash
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents_df,
    prose,
    with_extra_columns,
)


def generate_near_duplicates(seed, count, n_words):
    rng = random.Random(seed)
    for index in range(count):
        words = prose(seed, n_words).split()
        words[rng.randrange(n_words)] = f"edit{index}"
        yield " ".join(words)


@pytest.mark.parametrize("radius", [0, 4, 30])
def test_bk_tree_radius_search_matches_brute_force(radius):
    rng = np.random.default_rng(radius)
    random_values = rng.integers(-(2**63), 2**63, 150)
    values = np.concatenate(
        [random_values, random_values[0] ^ rng.integers(0, 2**10, 150), [0, -1]]
    )
    queries, matches = BKTree.build(values).search(values[::2] ^ 1, radius)
    pairs = {(a, b) for a in (values[::2] ^ 1).tolist() for b in values.tolist()}
    expected = {(a, b) for a, b in pairs if ((a ^ b) % 2**64).bit_count() <= radius}
    assert set(zip(queries.tolist(), matches.tolist())) == expected


@pytest.mark.parametrize("fingerprints", [10, 10**8, 10**11])
def test_near_duplicates_share_a_shard_at_every_corpus_size(fingerprints):
    masks = shard_masks(fingerprints, 4, 128)
    rng = random.Random(1)
    assert fingerprints / 2 ** min((mask % 2**64).bit_count() for mask in masks) < 1024
    for _ in range(500):
        flipped_bits = sum(1 << bit for bit in rng.sample(range(64), 4))
        assert any(mask & flipped_bits == 0 for mask in masks)


def test_connected_components_on_long_chain_and_large_star(spark):
    edges = (
        [(n, n + 1) for n in range(60)]
        + [(n, 5000) for n in range(1000, 4000)]
        + [(7000, 7000), (1, 0)]
    )
    labels = dict(
        connected_components(
            create_small_dataframe(spark, edges, "a bigint, b bigint")
        ).collect()
    )
    assert len(labels) == 61 + 3001 and labels[0] != labels[5000]
    assert all(
        label == labels[0 if node < 1000 else 5000] for node, label in labels.items()
    )


@pytest.mark.parametrize("crowded", [False, True])
def test_groups_match_brute_force(spark, request, crowded):
    if crowded:
        request.getfixturevalue("no_broadcast")
    texts = [
        *generate_near_duplicates(1, 120, 70),
        *generate_near_duplicates(2, 30, 300),
        *map(prose, range(40)),
        *[prose(0).upper()] * 50,
    ]
    texts += [text for _, text in EDGE_CASE_ROWS] + [
        "one",
        "one two three",
        prose(5, 20_000),
    ]
    deduplicator = (
        SimHashDedup(shard_size=4, tree_size=4) if crowded else SimHashDedup()
    )
    groups_df = deduplicator.groups(
        make_documents_df(spark, enumerate(texts))
    ).withColumn("fingerprint", as_hex(F.col("fingerprint")))
    fingerprints = dict(enumerate(map(plain_simhash, texts)))
    expected_groups = groups_by_all_pairs(fingerprints)
    assert sorted(groups_df.collect()) == [
        (doc_id, f"{fingerprint:016x}", expected_groups[doc_id])
        for doc_id, fingerprint in fingerprints.items()
    ]
    assert len(set(expected_groups.values())) < len(set(fingerprints.values())) - 50


def test_keeps_one_row_per_group_with_null_or_duplicate_ids(spark, no_broadcast):
    rows = [*EDGE_CASE_ROWS, (2, prose(1)), (1, prose(1)), (None, prose(1))]
    docs_df = with_extra_columns(
        make_documents_df(spark, rows), "row", "place", "fingerprint", "first"
    )
    deduplicated_df = SimHashDedup().deduplicate(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    expected = [
        EDGE_CASE_ROWS[0],
        EDGE_CASE_ROWS[1],
        *EDGE_CASE_ROWS[5:],
        (1, prose(1)),
    ]
    assert sorted(
        map(str, rows_of(deduplicated_df.select("doc_id", "text")))
    ) == sorted(map(str, expected))


def test_text_of_unique_documents_is_not_shuffled(spark, no_broadcast):
    texts = [prose(doc_id % 290, 3000) for doc_id in range(300)]
    with logged_work(spark) as metrics:
        results = (
            SimHashDedup()
            .deduplicate(make_documents_df(spark, enumerate(texts)))
            .collect()
        )
    assert sorted(row.doc_id for row in results) == list(range(290))
    assert metrics.shuffled_bytes < sum(map(len, texts)) / 10


def test_handles_empty_input(spark):
    assert SimHashDedup().groups(make_documents_df(spark, [])).collect() == []
