import pytest
from pyspark.sql import functions as F

from tabsift.llm.fingerprints import BottomKSketcher
from tabsift.runtime import create_small_dataframe
from tests.checks import get_executed_plan, rows_of
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents_df,
    prose,
    with_extra_columns,
)

SKETCHER = BottomKSketcher()


def shingles(text):
    words = text.lower().split()
    return {
        tuple(words[start : start + 5])
        for start in range(max(len(words) - 4, min(len(words), 1)))
    }


def compute_exact_similarity(left, right):
    left, right = shingles(left), shingles(right)
    return (
        len(left & right) / len(left | right),
        len(left & right) / len(left),
        len(left),
    )


def estimate_similarities(spark, pairs):
    sketches_df = create_small_dataframe(spark, pairs, "a string, b string").select(
        [SKETCHER.sketch(F.col(c)).alias(c) for c in "ab"]
    )
    left, right = F.col("a"), F.col("b")
    metrics = (
        SKETCHER.resemblance(left, right),
        SKETCHER.containment(left, right),
        SKETCHER.distinct_shingles(left),
    )
    return [tuple(row) for row in sketches_df.select(*metrics).collect()]


def test_estimates_are_exact_for_short_texts(spark):
    pairs = [
        (prose(1, 40), f"{prose(1, 25)} {prose(2, 30)}"),
        ("A  b", "a\nB"),
        ("a b", "b a"),
        ("a " * 30, "a " * 9),
    ]
    assert estimate_similarities(spark, pairs) == [
        pytest.approx(compute_exact_similarity(*pair)) for pair in pairs
    ]


def test_estimates_are_within_tolerance_for_long_texts(spark):
    pairs = [
        (prose(1, 60_000), f"{prose(1, overlap)} {prose(2, 20_000)}")
        for overlap in (1, 30_000, 60_000)
    ]
    for (resemblance, containment, count), expected in zip(
        estimate_similarities(spark, pairs),
        (compute_exact_similarity(*pair) for pair in pairs),
    ):
        assert (resemblance, containment) == pytest.approx(expected[:2], abs=0.13)
        assert count == pytest.approx(expected[2], rel=0.27)


def test_null_and_blank_texts_are_similar_only_to_each_other(spark):
    assert estimate_similarities(
        spark, [(None, " "), ("", "word"), ("word", None)]
    ) == [(1, 1, 0), (0, 1, 0), (0, 0, 1)]


def test_merged_sketches_of_overlapping_chunks_match_full_text_sketch(spark):
    words = prose(3, 3000).split()
    chunks = [
        (None, " ".join(words[start : start + 104])) for start in range(0, 3000, 100)
    ] * 2 + [(2, None)]
    merged_df = SKETCHER.merge_groups(
        SKETCHER.with_sketches(make_documents_df(spark, chunks)), "doc_id"
    )
    full_text_df = SKETCHER.with_sketches(
        make_documents_df(spark, [(None, " ".join(words)), (2, "")])
    )
    assert rows_of(merged_df) == rows_of(full_text_df.select("doc_id", "sketch"))
    merged_halves = SKETCHER.merge(
        *(
            SKETCHER.sketch(F.lit(" ".join(half)))
            for half in (words[:1504], words[1500:])
        )
    )
    assert full_text_df.filter(merged_halves == F.col("sketch")).count() == 1


def test_sketches_edge_case_rows_without_python_udf_or_shuffle(spark):
    sketches_df = SKETCHER.with_sketches(
        with_extra_columns(make_documents_df(spark, EDGE_CASE_ROWS), "sketch")
    )
    assert [len(row.sketch) for row in sketches_df.collect()] == [
        1,
        0,
        0,
        0,
        2,
        2,
        2,
        2,
    ]
    assert "Python" not in get_executed_plan(
        sketches_df
    ) and "Exchange" not in get_executed_plan(sketches_df)
    assert (
        SKETCHER.merge_groups(
            SKETCHER.with_sketches(make_documents_df(spark, [])), "source"
        ).collect()
        == []
    )
