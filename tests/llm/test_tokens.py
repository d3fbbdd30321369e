import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models, pre_tokenizers

from tabsift.llm.tokens import (
    COUNT_COLUMNS,
    LongestMatchAutomaton,
    TokenCounter,
    Vocabulary,
    with_token_counts,
)
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents_df, with_extra_columns

VOCABULARIES = st.frozensets(st.text("ab", min_size=1, max_size=5), max_size=12)


def count_greedy_tokens(vocabulary, word):
    count, subwords = 0, vocabulary.initial
    while word:
        if not (
            length := max(
                (len(subword) for subword in subwords if word.startswith(subword)),
                default=0,
            )
        ):
            return None
        count, word, subwords = count + 1, word[length:], vocabulary.continuing
    return count


@settings(max_examples=500)
@given(VOCABULARIES, VOCABULARIES, st.text("ab", min_size=1, max_size=14))
def test_automaton_count_matches_greedy_tokenization(initial, continuing, word):
    for vocabulary in (
        Vocabulary(initial, continuing),
        Vocabulary(initial | {"a", "b"}, continuing | {"a", "b"}),
    ):
        assert LongestMatchAutomaton(vocabulary).pieces(word) == count_greedy_tokens(
            vocabulary, word
        )


@settings(max_examples=200)
@given(
    VOCABULARIES,
    VOCABULARIES,
    st.lists(st.text("ab, ", max_size=60), max_size=6),
    st.integers(1, 8),
)
def test_cache_eviction_bounds_memory_without_changing_counts(
    initial, continuing, texts, max_cache_size
):
    vocabulary = Vocabulary(initial, continuing)
    counter = TokenCounter(vocabulary, max_cache_size)
    for text in [*texts, "ab" * 40, *texts]:
        token_counts = [
            count_greedy_tokens(vocabulary, word)
            for word in re.findall("[ab]+|,", text)
        ]
        assert counter.count(text) == (
            len(token_counts),
            sum(count or 1 for count in token_counts),
            token_counts.count(None),
        )
        assert len(counter) <= max_cache_size and "ab" * 40 not in counter


def test_counts_match_wordpiece_tokenizer(spark, small, tmp_path):
    vocabulary = Vocabulary.read()
    subwords = {
        "[UNK]",
        *(p for p in vocabulary.initial if "##" not in p),
        *(f"##{p}" for p in vocabulary.continuing),
    }
    tokenizer = Tokenizer(
        models.WordPiece(
            {subword: n for n, subword in enumerate(subwords)}, unk_token="[UNK]"
        )
    )
    tokenizer.pre_tokenizer = pre_tokenizers.BertPreTokenizer()
    docs_df = spark.read.parquet(f"{small.folder}/documents.parquet")
    for row in with_token_counts(docs_df, vocabulary).collect():
        assert row.n_tokens == len(tokenizer.encode(row.text))
    tokenizer.save(str(tmp_path / "tokenizer.json"))
    assert (
        Vocabulary.read(str(tmp_path / "tokenizer.json")).continuing
        == vocabulary.continuing
    )


def test_handles_edge_case_rows_and_long_words(spark, tmp_path):
    (tmp_path / "vocab.txt").write_text("a\nt\nte\n##xt\n##a\n##aaab\n!\n")
    vocabulary = Vocabulary.read(str(tmp_path / "vocab.txt"))
    docs_df = with_extra_columns(
        make_documents_df(spark, [*EDGE_CASE_ROWS, (1, "a" * 300_000 + "!?")]),
        "counts",
        "N_TOKENS",
    )
    counts_df = with_token_counts(docs_df, vocabulary)
    expected = [
        (5, 6, 3),
        *[(0, 0, 0)] * 3,
        (6, 6, 6),
        (6, 6, 6),
        (6, 7, 5),
        (8, 8, 7),
        (3, 300_002, 1),
    ]
    assert [
        tuple(row) for row in counts_df.select(*COUNT_COLUMNS).collect()
    ] == expected
    assert counts_df.first().counts == "extra"
    assert with_token_counts(make_documents_df(spark, []), vocabulary).collect() == []


def test_rejects_vocabulary_without_continuation_tokens(tmp_path):
    (tmp_path / "plain.json").write_text('{"model": {"vocab": {"a": 0}}}')
    with pytest.raises(ValueError, match="continue a word"):
        Vocabulary.read(str(tmp_path / "plain.json"))
