import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tabsift.llm.decontamination import (
    EditBudget,
    SegmentIndex,
    closest_passage,
    drop_contaminated,
    with_benchmark_matches,
)
from tabsift.runtime import create_small_dataframe
from tabsift.sources.parquet import read_table
from tests.checks import get_executed_plan, rows_of
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents_df,
    prose,
    with_extra_columns,
)

BENCHMARK_ITEMS = [(item_id, prose(f"item {item_id}", 20)) for item_id in range(4)]
SMALL_VOCAB_SEQUENCES = st.lists(st.sampled_from("abc"), min_size=1, max_size=90)


def reference_edit_distance(pattern, text):
    column = list(range(len(pattern) + 1))
    best = (column[-1], 0)
    for end, token in enumerate(text, 1):
        previous, column = column, [0]
        for row, pattern_token in enumerate(pattern):
            column.append(
                min(
                    previous[row] + (pattern_token != token),
                    previous[row + 1] + 1,
                    column[row] + 1,
                )
            )
        best = min(best, (column[-1], end))
    return best


def make_benchmark_df(spark, rows=BENCHMARK_ITEMS):
    return create_small_dataframe(spark, rows, "item_id bigint, text string")


def with_edits(text, edit_count):
    words = text.split()
    words[1 : 4 * edit_count : 4] = ["other"] * edit_count
    return " ".join(words)


@settings(max_examples=200)
@given(SMALL_VOCAB_SEQUENCES, SMALL_VOCAB_SEQUENCES)
def test_bit_parallel_edit_distance_matches_dynamic_programming_reference(
    pattern, text
):
    assert closest_passage(pattern, text) == reference_edit_distance(pattern, text)


def reference_match(item, text, budget):
    distance, end = reference_edit_distance(item, text)
    if distance <= budget.edits(len(item)):
        return distance, end, False, len(item)
    item_str = " ".join(item)
    text_str = " ".join(text)
    char_distance, end = reference_edit_distance(item_str, text_str)
    if 0 < budget.typos(len(item_str)) >= char_distance:
        end = text_str[:end].count(" ") + 1
        return (
            reference_edit_distance(item, text[:end][-2 * len(item) :])[0],
            end,
            False,
            len(item),
        )
    candidates = [
        (reference_edit_distance(item[low:high], text), max_edits)
        for low, high, max_edits in budget.excerpts(len(item))
    ]
    matches = [passage for passage, max_edits in candidates if passage[0] <= max_edits]
    return (*min(matches), True, len(item)) if matches else None


def with_typos(text, typo_rate, seed):
    rng, characters = random.Random(seed), list(text)
    for i in rng.sample(range(len(text)), int(typo_rate * len(text))):
        characters[i] = rng.choice(["", "x", characters[i] + "x"])
    return "".join(characters)


@settings(max_examples=600)
@given(
    st.lists(SMALL_VOCAB_SEQUENCES, max_size=3),
    SMALL_VOCAB_SEQUENCES,
    st.sampled_from([0, 0.2, 0.5]),
    st.sampled_from([None, 4, 12]),
)
def test_segment_index_finds_all_matches_within_edit_budget(
    items, text, rate, excerpt_words
):
    budget = EditBudget(rate, min_words=2, excerpt_words=excerpt_words)
    expected = [
        (item_id, *match)
        for item_id, item in enumerate(items)
        if (match := reference_match(item, text, budget))
    ]
    assert (
        sorted(
            SegmentIndex(list(enumerate(map(" ".join, items))), budget).matches(
                " ".join(text)
            )
        )
        == expected
    )


@pytest.mark.parametrize("length", [45, 59, 400])
def test_matches_long_excerpts_at_any_offset_and_ignores_short_excerpts(length):
    item = prose("long item", length).split()
    index, full_item_index = (
        SegmentIndex([(1, " ".join(item))], EditBudget(excerpt_words=n))
        for n in (30, None)
    )
    for start in range(length - 29):
        long, short = (
            f"{prose(0)} {' '.join(item[start : start + n_words])} {prose(1)}"
            for n_words in (30, 20)
        )
        assert [
            (item_id, is_excerpt)
            for item_id, _, _, is_excerpt, _ in index.matches(long)
        ] == [(1, True)]
        assert index.matches(short) == full_item_index.matches(long) == []


def test_documents_with_an_edited_excerpt_are_dropped(spark):
    question = prose("question", 50)
    answers = prose("answers", 100)
    docs_df = make_documents_df(
        spark, enumerate([f"{prose(0)} {with_edits(question, 6)}", prose(1)])
    )
    filtered_df = drop_contaminated(
        docs_df, make_benchmark_df(spark, [(1, f"{question} {answers}")])
    )
    assert [row.doc_id for row in filtered_df.collect()] == [1]


@pytest.mark.parametrize("max_index_chars", [10**6, 200])
def test_matches_items_within_edit_budget_regardless_of_index_block_size(
    spark, max_index_chars
):
    texts = [
        f"{prose(0)} {BENCHMARK_ITEMS[0][1]} {prose(1)}",
        BENCHMARK_ITEMS[1][1].upper().replace(" ", ",\n"),
        with_edits(BENCHMARK_ITEMS[2][1], 4),
        with_edits(BENCHMARK_ITEMS[2][1], 5),
        f"{prose(2, 200_000)} {BENCHMARK_ITEMS[3][1]} {BENCHMARK_ITEMS[0][1]}",
        prose(3),
    ]
    docs_df = make_documents_df(spark, enumerate(texts))
    matches_df = with_benchmark_matches(
        docs_df, make_benchmark_df(spark), max_index_chars=max_index_chars
    )
    assert [row[1] for row in rows_of(matches_df.select("doc_id", "matches"))] == [
        [(0, 0, 80, False, 20)],
        [(1, 0, 20, False, 20)],
        [(2, 4, 20, False, 20)],
        [],
        [(0, 0, 200_040, False, 20), (3, 0, 200_020, False, 20)],
        [],
    ]


def test_preserves_clean_documents_with_edge_case_rows_and_items(spark):
    benchmark_df = make_benchmark_df(
        spark,
        [
            *BENCHMARK_ITEMS,
            BENCHMARK_ITEMS[0],
            (7, None),
            (8, ""),
            (9, "same row"),
            (None, prose("nameless", 9)),
        ],
    )
    clean_df = with_extra_columns(
        make_documents_df(spark, EDGE_CASE_ROWS), "matches", "Matches_"
    )
    contaminated_df = with_extra_columns(
        make_documents_df(
            spark, [(904, BENCHMARK_ITEMS[0][1]), (None, prose("nameless", 9))]
        ),
        "x",
        "y",
    )
    filtered_df = drop_contaminated(clean_df.union(contaminated_df), benchmark_df)
    assert filtered_df.columns == clean_df.columns and rows_of(filtered_df) == rows_of(
        clean_df
    )
    assert "Exchange" not in get_executed_plan(filtered_df)
    assert [
        len(row.matches)
        for row in with_benchmark_matches(contaminated_df, benchmark_df).collect()
    ] == [1, 1]


def test_empty_tables(spark):
    assert (
        with_benchmark_matches(
            make_documents_df(spark, []), make_benchmark_df(spark)
        ).collect()
        == []
    )
    assert drop_contaminated(
        make_documents_df(spark, BENCHMARK_ITEMS), make_benchmark_df(spark, [])
    ).count() == len(BENCHMARK_ITEMS)


def test_shared_phrase_does_not_generate_extra_candidates(monkeypatch):
    prefix = "which of the following is"
    items = [
        (item_id, f"{prefix} {prose(f'question {item_id}', 23)}")
        for item_id in range(500)
    ]
    quiz = " ".join(
        [*(f"{prefix} {prose(seed, 23)}" for seed in range(200)), items[7][1]]
    )
    calls = []

    def closest_passage_spy(pattern, text):
        calls.append(pattern)
        return closest_passage(pattern, text)

    monkeypatch.setattr(
        "tabsift.llm.decontamination.closest_passage", closest_passage_spy
    )
    assert SegmentIndex(items, EditBudget()).matches(quiz) == [
        (7, 0, 201 * 28, False, 28)
    ]
    assert len(calls) == 1


def test_matches_typos_exactly_up_to_budget():
    outcomes = set()
    for seed in range(150):
        item = prose(seed, 3 + seed % 20)
        text = f"{prose(-seed, 5)} {with_typos(item, 0.04 + seed % 5 / 100, seed)} {prose(-seed, 2)}"
        match = reference_match(item.split(), text.split(), EditBudget())
        assert SegmentIndex([(1, item)], EditBudget()).matches(text) == (
            [(1, *match)] if match else []
        )
        outcomes.add(match and match[0] > EditBudget().edits(len(item.split())))
    assert outcomes == {None, False, True}


def test_recall_is_at_least_95_percent_at_5_percent_typo_rate(spark, medium):
    items = read_table(spark, medium.folder, "benchmark").collect()
    index = SegmentIndex(items, EditBudget())
    matched_ids = [
        key
        for key, text in items
        for match in index.matches(with_typos(text, 0.05, key))
        if match[0] == key
    ]
    assert len(matched_ids) >= 0.95 * len(items)


def test_matching_respects_arithmetic_operators_but_ignores_hyphens_and_whitespace():
    index = SegmentIndex(
        [(1, "x = (a + b) * (c - d) / e"), (2, "a well-known fact")], EditBudget()
    )
    assert index.matches("x, a, b, c, d, e") == []
    assert [
        match[:2] for match in index.matches("x=(a+b)*(c - d)/e is a well known fact")
    ] == [(1, 0), (2, 0)]


def test_short_items_match_and_min_item_words_controls_filtering(spark):
    benchmark_df = make_benchmark_df(
        spark, [(1, "Who wrote Paradise Lost?"), (2, "Yes")]
    )
    docs_df = make_documents_df(
        spark,
        enumerate(
            ["Quiz: who wrote Paradise Lost", "Yes, yes.", "Who wrote that, yesterday?"]
        ),
    )
    actual = with_benchmark_matches(docs_df, benchmark_df).collect()
    assert [
        [(match.item_id, match.item_words) for match in row.matches] for row in actual
    ] == [[(1, 4)], [(2, 1)], []]
    assert [
        row.doc_id for row in drop_contaminated(docs_df, benchmark_df).collect()
    ] == [1, 2]
    assert [
        row.doc_id
        for row in drop_contaminated(docs_df, benchmark_df, min_item_words=1).collect()
    ] == [2]
