"""The insults and their obfuscated variants are synthetic test data."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tabsift.llm.folding import fold
from tabsift.llm.toxic_words import EXCEPTIONS, INSULTS
from tabsift.llm.toxicity import LexiconMatcher, ToxicityModel
from tabsift.runtime import create_small_dataframe
from tests.checks import get_executed_plan, rows_of
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents_df,
    prose,
    with_extra_columns,
)

LABEL_SCHEMA = "doc_id bigint, toxic int"
MATCHER = LexiconMatcher(INSULTS, EXCEPTIONS)
FRAGMENTS = [
    *"trash can idiot idiots proof shut up pond scum jerk hell asshol".split(),
    "take out the",
    "go to",
]


@pytest.mark.parametrize(
    "disguise",
    ["IDIOT!!", "1d10t", "id!ot", "m0r0n$$$", "KI11\nyourself"]
    + ["іdіоt", "ｉｄｉｏｔ", "𝐢𝐝𝐢𝐨𝐭", "ídíót", "id\u200bi\u0336ot"],
)
def test_matches_obfuscated_terms(disguise):
    assert MATCHER.match(f"you, {disguise} there")[0] == 1


@pytest.mark.parametrize(
    "text",
    [
        "an oxymoron",
        "a trash can",
        "soap SCUM, pond-scum",
        "closer",
        "5 7 1 0",
        "trashy",
    ],
)
def test_ignores_substrings_and_exception_phrases(text):
    assert MATCHER.match(text)[0] == 0


def test_exceptions_apply_only_to_their_span_and_words_count_once():
    assert MATCHER.match("trash in a trash can, worthle$$ trash")[:2] == (
        pytest.approx(0.6 + 0.7 + 0.6),
        7,
    )
    matcher = LexiconMatcher({"gra*": 0.5, "grab": 0.75, "coño": 2}, [])
    assert [
        matcher.match(text)[0] for text in ("gra", "grab grau", "cono", "COÑO")
    ] == [0, 1.25, 0, 2]
    assert fold("In 2024, $5!") == "in 2024 5"


@pytest.mark.parametrize(
    ("text", "weight"),
    [
        ("What an idiot. Proof is below.", 1),
        ("You are trash! Can you leave?", 0.6),
        ("It was shut. Up we went.", 0),
    ],
)
def test_phrases_do_not_match_across_sentence_boundaries(text, weight):
    assert MATCHER.match(text)[:2] == (weight, 6)


def reference_lexicon_weight(words):
    """Compute a sentence's lexicon weight by brute force, checking every entry at every word position."""

    def matches_at(phrase, position):
        remainder = " ".join(words[position:]) + " "
        if phrase.endswith("*"):
            return (
                remainder.startswith(phrase[:-1]) and remainder[len(phrase) - 1] != " "
            )
        return remainder.startswith(phrase + " ")

    positions = range(len(words))
    exception_spans = [
        range(i, i + len(phrase.split()))
        for i in positions
        for phrase in EXCEPTIONS
        if matches_at(phrase, i)
    ]
    candidates = (
        i for i in positions if not any(i in span for span in exception_spans)
    )
    return sum(
        max(
            (weight for entry, weight in INSULTS.items() if matches_at(entry, i)),
            default=0,
        )
        for i in candidates
    )


@settings(max_examples=500)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS), max_size=8).map(" ".join), max_size=4)
)
def test_automaton_matches_brute_force_reference(sentences):
    weight, word_count, _ = MATCHER.match(
        ". ".join(sentences).replace("o", "0").upper()
    )
    assert weight == pytest.approx(
        sum(reference_lexicon_weight(sentence.split()) for sentence in sentences)
    )
    assert word_count == len(" ".join(sentences).split())


def test_same_match_scores_lower_in_longer_text(spark):
    texts = [
        "you idiot",
        f"{prose(1, 100)} idiot",
        f"{prose(1, 100_000)} idiot",
        prose(1),
    ]
    rows = ToxicityModel().score(make_documents_df(spark, enumerate(texts))).collect()
    assert rows[0].score > rows[1].score > 0.5 > rows[2].score > rows[3].score
    assert [row.toxic_terms for row in rows] == [["idiot"]] * 3 + [[]]


def test_fit_learns_new_stems_but_ignores_rare_words_in_duplicates(spark, tmp_path):
    def make_toxic_text(seed, suffix):
        return f"{prose(seed, 30)} zorg{suffix} {prose(-seed, 30)} zorg{suffix}{suffix}"

    texts = [make_toxic_text(n, "abcdefgh"[n % 8]) for n in range(30)] + [
        make_toxic_text(99, "a") + " quux"
    ] * 30
    rows = list(enumerate([*texts, *(prose(n) + " zorg" for n in range(200, 600))]))
    labels_df = create_small_dataframe(
        spark, [(doc_id, int(doc_id < len(texts))) for doc_id, _ in rows], LABEL_SCHEMA
    )
    ToxicityModel().fit(
        make_documents_df(spark, rows + EDGE_CASE_ROWS), labels_df
    ).save(spark, f"{tmp_path}/model.json")
    model = ToxicityModel.load(spark, f"{tmp_path}/model.json")
    unseen_texts = [
        make_toxic_text(1000, "x"),
        f"{prose(1001)} quux quux zorg",
        "what a stupid moron",
    ]
    scored_rows = model.score(
        make_documents_df(spark, enumerate(unseen_texts))
    ).collect()
    assert [row.score >= 0.5 for row in scored_rows] == [
        True,
        False,
        True,
    ] and scored_rows[1].toxic_terms == []
    with pytest.raises(ValueError, match="raise max_entries"):
        ToxicityModel().fit(make_documents_df(spark, rows), labels_df, max_entries=1)


def test_drop_toxic_preserves_edge_case_rows(spark):
    clean_df = with_extra_columns(
        make_documents_df(spark, EDGE_CASE_ROWS), "score", "found"
    )
    filtered_df = ToxicityModel().drop_toxic(
        clean_df.union(
            with_extra_columns(make_documents_df(spark, [(904, "scum")]), "x", "y")
        )
    )
    assert rows_of(filtered_df) == rows_of(
        clean_df
    ) and "Exchange" not in get_executed_plan(filtered_df)
    assert (
        len(
            {
                (row.score, row.found)
                for row in ToxicityModel().score(clean_df).collect()
            }
        )
        == 1
    )


def test_fit_is_noop_without_both_classes(spark):
    labels_df = create_small_dataframe(
        spark, [(901, 0), (902, None), (None, 1), (904, 0), (904, 1)], LABEL_SCHEMA
    )
    for df in (make_documents_df(spark, EDGE_CASE_ROWS), make_documents_df(spark, [])):
        assert ToxicityModel().fit(df, labels_df) == ToxicityModel()
    assert ToxicityModel().score(make_documents_df(spark, [])).collect() == []
