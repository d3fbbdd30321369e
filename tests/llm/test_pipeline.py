import pytest

import corpus_pipeline
from tabsift.runtime import create_small_dataframe, stage
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents_df,
    prose,
    with_extra_columns,
)

BENCHMARK_ITEM = prose("item", 30)
# One synthetic test case per pipeline stage, plus clean documents.
ROWS = [
    (1, f"{prose(1, 20)} you stupid 1d10t", "a"),
    (2, prose(2, 5000), "a"),
    (3, prose(2, 5000) + " and a little more", "a"),
    (4, f"{prose(4)} {BENCHMARK_ITEM}", "b"),
    (5, f"{prose(5)} ann@example.org", "a"),
    (6, prose(6, 50_000), "b"),
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("corpus")
    make_documents_df(spark, ROWS).write.parquet(f"{path}/documents.parquet")
    create_small_dataframe(
        spark, [(1, BENCHMARK_ITEM)], "item_id bigint, text string"
    ).write.parquet(f"{path}/benchmark.parquet")
    create_small_dataframe(
        spark, [], "doc_id bigint, quality int, toxic int"
    ).write.parquet(f"{path}/labels.parquet")
    return str(path)


def test_each_stage_cleans_target_rows_without_altering_edge_case_rows(spark, folder):
    docs_df = input_df = with_extra_columns(
        make_documents_df(spark, ROWS + EDGE_CASE_ROWS),
        "score",
        "row",
        "matches",
        "original",
        "slot",
    )
    ids_by_stage = {}
    for name, transform in corpus_pipeline.STAGES[:-1]:
        docs_df = stage(transform(spark, docs_df, folder))
        assert docs_df.dtypes == input_df.dtypes
        ids_by_stage[name] = sorted(row.doc_id or 0 for row in docs_df.collect())
    assert ids_by_stage == {
        "toxicity": [0, 2, 3, 4, 5, 6, 901, 902, 903, 904, 904, 904, 905],
        "near_duplicates": [0, 2, 4, 5, 6, 901, 904, 904, 905],
        "decontamination": [0, 2, 5, 6, 901, 904, 904, 905],
        "personal_data": [0, 2, 5, 6, 901, 904, 904, 905],
    }
    (redacted_row,) = set(docs_df.collect()) - set(input_df.collect())
    assert (redacted_row.text, redacted_row.n_chars) == (
        f"{prose(5)} [EMAIL]",
        len(prose(5)) + 8,
    )
    mixed_df = corpus_pipeline.mix_to_weights(spark, docs_df, folder)
    assert {row.doc_id for row in mixed_df.collect()} == {None, 2, 5, 6, 904, 905}


def test_end_to_end_run_returns_mix_of_cleaned_texts(spark, folder):
    pieces = corpus_pipeline.run(spark, folder).collect()
    assert {piece.doc_id for piece in pieces} == {2, 5, 6}
    assert sum("[EMAIL]" in piece.text for piece in pieces) == 3 and not any(
        "@" in piece.text for piece in pieces
    )


@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES))
def test_stage_handles_empty_input(spark, folder, name):
    assert (
        dict(corpus_pipeline.STAGES)[name](
            spark, make_documents_df(spark, []), folder
        ).collect()
        == []
    )


def test_redaction_requires_only_text_column(spark, folder):
    texts_df = make_documents_df(spark, [(1, "ann@example.org")]).select("text")
    assert corpus_pipeline.redact_personal_data(spark, texts_df, folder).collect() == [
        ("[EMAIL]",)
    ]
