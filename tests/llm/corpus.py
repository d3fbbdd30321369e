"""Small, fully synthetic text corpora for tests."""

import random
from itertools import product

from tabsift.runtime import create_small_dataframe

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
WORDS = [
    "".join(parts)
    for parts in product(
        ["ba", "de", "fi", "go", "hu", "ka", "me", "no", "ru", "ze"], repeat=3
    )
]

# Null IDs and text, empty and whitespace-only text, a duplicate row, a duplicate ID, and 1- to 4-byte UTF-8 characters.
EDGE_CASE_ROWS = [
    (None, "a text without an id"),
    (901, None),
    (902, ""),
    (903, " \t\r\n\x0b\x0c"),
    (904, "the very same row twice over"),
    (904, "the very same row twice over"),
    (904, "another text under the same id"),
    (905, "ÄÖ 漢字 😀 a\u00a0b \x00 İ"),
]


def prose(seed, words=60):
    return " ".join(random.Random(seed).choices(WORDS, k=words))


def make_documents_df(spark, rows):
    """Create a documents DataFrame from (id, text) or (id, text, source) tuples."""
    docs = [
        (key, text, None, *(source or [None]), None if text is None else len(text))
        for key, text, *source in rows
    ]
    return create_small_dataframe(spark, docs, DOCUMENT_SCHEMA)


def with_extra_columns(df, *names):
    return df.selectExpr("*", *(f"'extra' AS `{name}`" for name in ("a.b", *names)))
