import math

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tabsift.llm import jobs
from tabsift.llm.periodic_runs import RunFinder, most_repeated_run, with_runs
from tabsift.llm.suffix_automaton import SuffixAutomaton
from tabsift.sources.parquet import read_table
from tests.checks import get_executed_plan
from tests.llm.brute_force import reference_collapse_runs, reference_periodic_runs
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents_df,
    prose,
    with_extra_columns,
)

# Repeat strings recursively to generate nested and overlapping runs.
REPETITIVE_TEXT = st.recursive(
    st.text("abc", min_size=1, max_size=4),
    lambda inner: st.builds(str.__mul__, inner, st.integers(2, 5))
    | st.lists(inner, max_size=3).map("".join),
    max_leaves=8,
).map(lambda text: text[:400])


def fibonacci_word(steps):
    previous, current = "a", "ab"
    for _ in range(steps):
        previous, current = current, current + previous
    return current


@settings(max_examples=200)
@given(REPETITIVE_TEXT.map(lambda text: text[:80]) | st.text("ab", max_size=60))
def test_automaton_tracks_last_occurrence_of_each_suffix(text):
    automaton = SuffixAutomaton()
    for end, char in enumerate(text, 1):
        starts = {
            size: text.rfind(text[end - size : end], 0, end - 1)
            for size in range(1, end)
        }
        longest_by_distance = {
            end - start - size: size for size, start in starts.items() if start >= 0
        }
        assert sorted(automaton.append(char)) == sorted(longest_by_distance.items())


@settings(max_examples=1500)
@given(
    REPETITIVE_TEXT | st.text("ab", max_size=80),
    st.sampled_from([(6, 4), (1, 2), (9, 2), (2, 3)]),
)
def test_runs_match_brute_force(text, thresholds):
    assert RunFinder(*thresholds).runs(text) == reference_periodic_runs(
        text, *thresholds
    )


def test_highly_repetitive_input_has_logarithmic_cost_per_symbol():
    assert RunFinder(1, 2).runs(fibonacci_word(12)) == reference_periodic_runs(
        fibonacci_word(12), 1, 2
    )
    for text in (fibonacci_word(20), "a" * 30_000):
        automaton = SuffixAutomaton()
        assert sum(len(automaton.append(char)) for char in text) < len(
            text
        ) * math.log2(len(text))


def test_collapsing_preserves_first_period_and_whitespace(spark):
    texts = [
        "  go\n" + "ha " * 6 + "\tend\n",
        "x y " * 3 + "x",
        "a a a a a a b " * 4,
        "No no no no no no",
    ]
    runs_df = with_runs(make_documents_df(spark, enumerate(texts))).withColumn(
        "best", most_repeated_run(F.col("runs"))
    )
    assert [(row.runs, row.collapsed, row.best) for row in runs_df.collect()] == [
        ([(1, 6, 1)], "  go\nha \tend\n", (1, 6, 1)),
        ([], texts[1], None),
        ([(0, 6, 1), (0, 28, 7), (7, 6, 1), (14, 6, 1), (21, 6, 1)], "a b ", (0, 6, 1)),
        ([], texts[3], None),
    ]
    assert "Exchange" not in get_executed_plan(runs_df)


def test_detects_long_period_at_end_of_long_text(spark):
    text = f"{prose(1, 200_000)} START {f'{prose(2, 5000)} ' * 4}"
    (row,) = with_runs(make_documents_df(spark, [(1, text)])).collect()
    assert row.runs == [(200_001, 20_000, 5000)] and row.collapsed.endswith(
        f"START {prose(2, 5000)} "
    )


def test_edge_case_rows_are_unchanged(spark):
    docs_df = with_extra_columns(
        make_documents_df(spark, EDGE_CASE_ROWS), "runs", "found", "collapsed"
    )
    results = with_runs(docs_df).collect()
    assert [(row.doc_id, row.runs, row.collapsed, row.found) for row in results] == [
        (doc_id, [], text or "", "extra") for doc_id, text in EDGE_CASE_ROWS
    ]
    assert with_runs(make_documents_df(spark, [])).collect() == []
    with pytest.raises(ValueError):
        RunFinder(min_repeats=1)


def test_collapsed_repetitions_job_matches_reference(spark, small):
    texts = {
        row.doc_id: row.text
        for row in read_table(spark, small.folder, "documents").collect()
    }
    results = jobs.collapsed_repetitions(
        spark, small.folder, min_words=2, min_repeats=2
    ).collect()
    for row in results:
        words = texts[row.doc_id].encode().split()
        assert row.runs == reference_periodic_runs(words, 2, 2)
        assert row.collapsed.encode().split() == reference_collapse_runs(
            words, row.runs
        )
    assert len(results) == len(texts) and any(row.runs for row in results)
