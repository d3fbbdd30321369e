import re
from collections import Counter, defaultdict

import pytest

from tabsift.llm.mixing import mix_sources, van_der_corput_rank
from tabsift.llm.text import WORD
from tests.checks import get_executed_plan, rows_of
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents_df,
    prose,
    with_extra_columns,
)

# Sources in code point order: B (10 words, weight 5), a (200, 2), b (2790, 1), é (0, 5) and null (3000, 2).
# Of the 6000-word budget, B and a are capped at 30 and 600, which leaves 5370 for b and null.
ROWS = [
    (1, prose(1, 10), "B"),
    (2, "", "é"),
    *((10 + n, prose(10 + n, 20), "a") for n in range(10)),
    *((100 + n, prose(100 + n, 31), "b") for n in range(90)),
    (200, prose(200, 3000).replace("a ", "a\n"), None),
]
TARGETS = {"B": 30, "a": 600, "b": 1790, "é": 0, None: 3580}


@pytest.fixture(scope="module")
def mix(spark):
    return mix_sources(make_documents_df(spark, ROWS), (5, 2, 1), block_words=10)


@pytest.fixture(scope="module")
def pieces(mix):
    return sorted(mix.texts().collect())


@pytest.mark.parametrize("count", [1, 8, 77])
def test_ranks_match_van_der_corput_order(spark, count):
    points = [
        sum(
            int(bit) / 2**position for position, bit in enumerate(f"{index:b}"[::-1], 1)
        )
        for index in range(count)
    ]
    ranks = [
        row[0]
        for row in spark.range(count).select(van_der_corput_rank("id", count)).collect()
    ]
    assert ranks == [sorted(points).index(point) for point in points]


def test_each_source_meets_its_capped_target(mix):
    usage = mix.usage().collect()
    sampled_words = Counter()
    for row in usage:
        sampled_words[row.source] += row.taken
        assert (
            row.target == pytest.approx(TARGETS[row.source])
            and row.taken <= 3 * row.size
        )
    assert sampled_words == Counter(TARGETS) and len(usage) == len(ROWS)
    assert {row.source: row.weight for row in mix.sources().collect()} == {
        "B": 5,
        "a": 2,
        "b": 1,
        "é": 5,
        None: 2,
    }
    assert not re.search(
        "Python|Cartesian|NestedLoop|SinglePartition", get_executed_plan(mix.usage())
    )


def test_text_join_shuffles_each_side_once(mix):
    assert (
        len(
            re.findall(
                r"Exchange hashpartitioning\((cast\()?row#",
                get_executed_plan(mix.texts()),
            )
        )
        == 2
    )


def test_slots_are_fully_packed_and_text_matches_word_offsets(pieces):
    words = {doc_id: re.findall(WORD, text) for doc_id, text, _ in ROWS}
    slot_sizes = defaultdict(int)
    for piece in pieces:
        assert piece.position == slot_sizes[piece.slot]
        assert (
            piece.text.split()
            == words[piece.doc_id][piece.first_word : piece.first_word + piece.words]
        )
        slot_sizes[piece.slot] += piece.words
    assert slot_sizes == dict.fromkeys(range(600), 10)
    assert (
        "".join(
            piece.text for piece in pieces if (piece.doc_id, piece.epoch) == (200, 0)
        )
        == ROWS[-1][1]
    )


def test_every_schedule_prefix_approximates_target_weights(pieces):
    slot_counts = Counter()
    for prefix_length, source in enumerate(
        {piece.slot: piece.source for piece in pieces}.values(), 1
    ):
        slot_counts[source] += 1
        assert all(
            abs(slot_counts[name] - prefix_length * target / 6000) < 4
            for name, target in TARGETS.items()
        )


def test_schedule_matches_cumulative_weight_reference(mix, pieces):
    ranked_slots = sorted(range(600), key=lambda slot: f"{slot:010b}"[::-1])
    expected_sources = [
        source for source, target in TARGETS.items() for _ in range(target // 10)
    ]
    assert {piece.slot: piece.source for piece in pieces} == dict(
        zip(ranked_slots, expected_sources, strict=True)
    )
    first_slots = {piece.doc_id: piece.slot for piece in reversed(pieces)}
    assert all(
        row.first_slot == first_slots.get(row.doc_id) for row in mix.usage().collect()
    )


def test_documents_are_reshuffled_each_epoch(pieces):
    orders = [
        [
            p.doc_id
            for p in pieces
            if (p.source, p.epoch, p.first_word) == ("a", epoch, 0)
        ]
        for epoch in range(3)
    ]
    assert (
        all(sorted(order) == list(range(10, 20)) for order in orders)
        and len(set(map(tuple, orders))) == 3
    )


def test_mix_is_independent_of_row_order(spark, pieces):
    reordered_mix = mix_sources(
        make_documents_df(spark, ROWS[::-1]).repartition(3), (5, 2, 1), block_words=10
    )
    assert sorted(map(tuple, reordered_mix.schedule().collect())) == [
        piece[:-1] for piece in pieces
    ]


def test_edge_case_rows_are_counted_and_unlisted_sources_are_not_sampled(spark):
    docs_df = with_extra_columns(
        make_documents_df(spark, [*EDGE_CASE_ROWS, (1, prose(1, 29), "unnamed")]),
        "size",
        "taken",
        "row",
    )
    usage = mix_sources(docs_df, {None: 1}).usage().collect()
    assert sorted((row.size, row.taken) for row in usage) == [
        *[(0, 0)] * 3,
        (5, 10),
        *[(6, 12)] * 4,
        (29, 0),
    ]


def test_salted_join_attaches_text_to_every_duplicate_row(spark, no_broadcast):
    mixed_df = mix_sources(
        make_documents_df(spark, [(1, "a b")] * 3000 + [(2, "c")]),
        [1],
        block_words=10**6,
    ).texts()
    assert Counter(piece.text for piece in mixed_df.collect()) == {"a b": 3000, "c": 1}
    assert "_salt" in get_executed_plan(mixed_df)


def test_handles_empty_input(spark):
    assert mix_sources(make_documents_df(spark, []), [1]).usage().collect() == []


def test_hot_key_rows_are_interleaved_independently_of_partitioning(spark):
    rows = [(None, prose("hot", 10))] * 1500 + [
        (doc_id, prose(doc_id, 10)) for doc_id in range(3000)
    ]
    docs_df = make_documents_df(spark, rows)
    original_mix, repartitioned_mix = (
        mix_sources(df, [1], block_words=1500)
        for df in (docs_df, docs_df.repartition(7))
    )
    pieces = original_mix.texts().toPandas()
    hot_key_fraction = pieces.doc_id.isna().groupby(pieces.slot).mean()
    assert (
        len(pieces) == len(rows)
        and pieces.doc_id.isna().sum() == 1500
        and hot_key_fraction.between(0.15, 0.55).all()
    )
    assert rows_of(original_mix.schedule()) == rows_of(repartitioned_mix.schedule())
