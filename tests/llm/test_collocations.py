import random
import re
from collections import Counter

import pytest

from tabsift.llm import jobs
from tabsift.llm.collocations import CollocationMiner
from tabsift.llm.jobs_sql import PHRASE_COLLOCATIONS
from tabsift.llm.phrase_graph import PhraseGraph
from tabsift.runtime import create_small_dataframe
from tests.checks import assert_matches_sql
from tests.datasets import Dataset
from tests.llm.corpus import EDGE_CASE_ROWS, prose, with_extra_columns

TEXT_SCHEMA = "lang string, text string"


@pytest.fixture
def tiny_batches(spark, uncoalesced):
    """Use small Arrow batches and uncoalesced partitions so a node's edges span multiple batches and tasks."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    yield
    spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


def random_rows(seed):
    """Generate rows with shared word prefixes, characters that sort before a space, and assorted delimiters."""
    rng = random.Random(seed)
    tokens = [
        "a",
        "A",
        "ab",
        "a\x01",
        "É",
        "é",
        "😀",
        "x y",
        "new york",
        "p q r s t",
        "\t",
        ". ",
        ",",
        "\n",
        "\x0b",
    ]
    texts = [" ".join(rng.choices(tokens, k=rng.randrange(40))) for _ in range(150)]
    rows = [(rng.choice(["en", "en", "de", None, "und"]), text) for text in texts]
    return rows + rows[:5] + [("xx", text) for _, text in EDGE_CASE_ROWS]


def reference_ngram_counts(rows, max_words):
    counts = Counter()
    for lang, text in rows:
        for segment in re.split(
            r"[.,;:!?\x0A-\x0D]", (text or "").encode().lower().decode()
        ):
            words = tuple(re.findall(r"[^ \t]+", segment))
            for start in range(len(words)):
                ends = range(start, min(start + max_words, len(words)) + 1)
                counts.update(
                    ("und" if lang is None else lang, words[start:end]) for end in ends
                )
    return counts


def reference_collocations(rows, miner):
    counts = reference_ngram_counts(rows, miner.max_words)
    by_lang = {}
    candidates = [
        (*key, freq)
        for key, freq in counts.items()
        if len(key[1]) > 1 and freq >= miner.min_count
    ]
    for lang, words, freq in candidates:
        phrase = " ".join(words)
        superphrase_freqs = [
            n
            for group, other, n in candidates
            if group == lang and f" {phrase} " in f" {' '.join(other)} "
        ]
        superphrase_freqs.remove(freq)
        if not any(
            100 * n >= miner.absorbing_percent * freq for n in superphrase_freqs
        ):
            split_freqs = [
                (counts[lang, words[:i]], counts[lang, words[i:]])
                for i in range(1, len(words))
            ]
            score, _, left, right = min(
                (10**6 * freq**2 // (a * b), i, a, b)
                for i, (a, b) in enumerate(split_freqs)
            )
            by_lang.setdefault(lang, []).append(
                (phrase, freq, left, right, counts[lang, ()], score)
            )
    for lang, phrases in sorted(by_lang.items()):
        top_phrases = sorted(
            phrases, key=lambda row: (-row[-1], -row[1], row[0].encode())
        )[: miner.top]
        yield from ((lang, rank, *row) for rank, row in enumerate(top_phrases, 1))


@pytest.mark.parametrize(
    "miner",
    [
        CollocationMiner(3, 3, top=25),
        CollocationMiner(2, 1),
        CollocationMiner(5, 2, absorbing_percent=80),
    ],
)
def test_collocations_match_brute_force_reference(spark, tiny_batches, miner):
    rows = random_rows(miner.max_words)
    df = with_extra_columns(
        create_small_dataframe(spark, rows, TEXT_SCHEMA),
        "group",
        "phrase",
        "count",
        "rank",
    )
    assert sorted(miner.mine(df).collect()) == list(reference_collocations(rows, miner))


def test_phrase_counts_returns_each_frequent_ngram_once(
    spark, tiny_batches, no_broadcast
):
    rows = random_rows(0)
    counts_df = (
        CollocationMiner(min_count=2)
        .graph(create_small_dataframe(spark, rows, TEXT_SCHEMA))
        .phrase_counts()
    )
    ngrams = reference_ngram_counts(rows, 3).items()
    expected = [
        (lang, " ".join(words), len(words), freq)
        for (lang, words), freq in ngrams
        if freq >= 2 or not words
    ]
    assert sorted(counts_df.collect()) == sorted(expected)


def test_paths_end_at_branches_and_text_boundaries(spark):
    long_path = [f"w{i}" for i in range(1500)]
    texts = [
        "a b c d e f",
        "a b c d x y",
        "g h i j k",
        "h i j",
        "o o o o o",
        " ".join(long_path),
    ]
    graph = CollocationMiner(min_count=2).graph(
        create_small_dataframe(spark, [("en", text) for text in texts * 2], TEXT_SCHEMA)
    )
    assert sorted(
        (" ".join(row.words), row.weight) for row in graph.paths.collect()
    ) == [
        ("a b c d", 4),
        ("c d e f", 2),
        ("c d x y", 2),
        ("g h i", 2),
        ("h i j", 4),
        ("i j k", 2),
        ("o o o", 6),
        (" ".join(long_path[:1026]), 2),
        (" ".join(long_path[1024:]), 2),
    ]
    assert (
        graph.phrase_counts().filter("phrase LIKE 'w%' AND count = 2").count()
        == 1500 + 1499 + 1498
    )


def test_long_edges_do_not_collide_with_large_vocabulary(spark):
    segments = [prose(seed, 9) for seed in range(300)]
    graph = CollocationMiner(9, min_count=1).graph(
        create_small_dataframe(spark, [("en", ". ".join(segments))], TEXT_SCHEMA)
    )
    assert sorted(row.first_edge for row in graph.paths.collect()) == sorted(segments)


def test_scores_are_exact_beyond_64_bits(spark, monkeypatch):
    freq = 4 * 10**12
    left_freq = 4 * 10**12 + 1
    right_freq = 8 * 10**12
    counts = [
        ("en", "a b", 2, freq),
        ("en", "a", 1, left_freq),
        ("en", "b", 1, right_freq),
        ("en", "", 0, 10**14),
    ]
    counts_df = create_small_dataframe(
        spark, counts, "group string, phrase string, length int, count bigint"
    )
    monkeypatch.setattr(PhraseGraph, "phrase_counts", lambda _: counts_df)
    actual = (
        CollocationMiner()
        .mine(create_small_dataframe(spark, [], TEXT_SCHEMA))
        .collect()
    )
    assert actual == [("en", 1, "a b", freq, left_freq, right_freq, 10**14, 499_999)]


@pytest.mark.parametrize("rows", [[], [(None, None), ("en", ""), ("en", " .\n")]])
def test_input_without_words_returns_no_phrases(spark, rows):
    assert (
        CollocationMiner(min_count=1)
        .mine(create_small_dataframe(spark, rows, TEXT_SCHEMA))
        .collect()
        == []
    )


def test_counts_very_long_text_without_truncation(spark):
    df = create_small_dataframe(spark, [("en", "to be, " * 1_500_000)], TEXT_SCHEMA)
    assert CollocationMiner().mine(df).collect() == [
        ("en", 1, "to be", *[1_500_000] * 3, 3_000_000, 10**6)
    ]


def test_job_matches_reference_sql(spark, medium):
    dataset = Dataset(medium.folder)
    dataset.execute(
        f"CREATE VIEW documents AS FROM '{dataset.folder}/documents.parquet'"
    )
    assert_matches_sql(
        jobs.phrase_collocations(spark, dataset.folder), dataset, PHRASE_COLLOCATIONS
    )
