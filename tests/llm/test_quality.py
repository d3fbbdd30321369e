import random
import re

import pytest

from tabsift.llm.quality import CoTraining, QualityModel, extract_document_features
from tabsift.llm.quality_views import FUNCTION_WORDS
from tabsift.llm.rows import draw
from tabsift.runtime import create_small_dataframe
from tabsift.sources.parquet import read_table
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents_df,
    prose,
    with_extra_columns,
)

LABEL_SCHEMA = "doc_id bigint, quality int"


def good(seed):
    return "\n".join(
        f"The {prose(10 * seed + n, 12)} of the {prose(seed + n, 9)}."
        for n in range(2 + seed % 4)
    )


# Two kinds of synthetic low-quality document, similar in layout but not in content.
def shouting(seed):
    return "\n".join(prose(seed, 20).upper().split())


def numbers(seed):
    return "\n".join(f"the {seed * n}." for n in range(20))


def test_view_learns_low_quality_pattern_from_other_views_pseudo_labels(
    spark, tmp_path
):
    doc_types = [(good, "news"), (good, "news"), (shouting, "farm"), (numbers, "farm")]
    features_df = extract_document_features(
        make_documents_df(
            spark,
            [(n, doc_types[n % 4][0](n), doc_types[n % 4][1]) for n in range(800)],
        )
    )
    labels_df = create_small_dataframe(
        spark, [(n, int(n % 4 < 2)) for n in range(120) if n % 4 != 3], LABEL_SCHEMA
    )
    baseline, co_trained = (
        CoTraining(exchanges=rounds).fit(features_df, labels_df) for rounds in (0, 2)
    )
    before, after = (
        model.score(features_df).toPandas().set_index("id").sort_index()
        for model in (baseline, co_trained)
    )
    co_trained.save(spark, f"{tmp_path}/model.json")
    assert QualityModel.load(spark, f"{tmp_path}/model.json") == co_trained
    assert min(co_trained.pseudo_labels.values()) > 0
    assert after.content_score[3::4].mean() < min(
        0.1, before.content_score[3::4].mean() / 2
    )
    assert ((after.score >= 0.5) == (after.index % 4 < 2)).all()


def test_weak_view_does_not_degrade_accuracy(spark, medium):
    docs_df, labels_df = (
        read_table(spark, medium.folder, name) for name in ("documents", "labels")
    )
    features_df = extract_document_features(docs_df)
    held_out_df = labels_df.where("doc_id % 2 = 0").withColumnRenamed("doc_id", "id")
    models = (
        CoTraining(exchanges=rounds).fit(features_df, labels_df.where("doc_id % 2 = 1"))
        for rounds in (0, 3)
    )
    baseline_correct_df, co_trained_correct_df = (
        m.score(features_df)
        .join(held_out_df, "id")
        .where("INT(score >= 0.5) = quality")
        for m in models
    )
    assert co_trained_correct_df.count() >= baseline_correct_df.count()


def as_gibberish(text):
    """Replace content words with random consonants, preserving layout, case and function words."""

    def corrupt_word(word):
        letters = random.Random(word).choices("bcdfghjklmnpqrstvwxz", k=len(word))
        return "".join(
            new.upper() if old.isupper() else new for old, new in zip(word, letters)
        )

    return re.sub(
        r"[^\W\d]+",
        lambda match: (
            match[0] if match[0].lower() in FUNCTION_WORDS else corrupt_word(match[0])
        ),
        text,
    )


def test_well_formatted_gibberish_scores_low(spark, medium):
    docs_df, labels_df = (
        read_table(spark, medium.folder, name) for name in ("documents", "labels")
    )
    model = CoTraining().fit(
        extract_document_features(docs_df), labels_df.where("doc_id % 4 != 0")
    )
    held_out = docs_df.join(
        labels_df.where("doc_id % 4 = 0 AND quality = 1"), "doc_id"
    ).toPandas()
    input_dfs = (
        spark.createDataFrame(held_out.assign(text=held_out.text.map(transform)))
        for transform in (str, as_gibberish)
    )
    original_pass_rate, gibberish_pass_rate = (
        (model.score(extract_document_features(df)).toPandas().score >= 0.5).mean()
        for df in input_dfs
    )
    assert original_pass_rate > 0.95 and gibberish_pass_rate < 0.05


def test_learns_vocabulary_not_captured_by_character_statistics(spark):
    def make_text(doc_id):
        return good(doc_id // 2).replace(
            " of ", " buy cheap pills of " if doc_id % 2 else " see later notes of "
        )

    features_df = extract_document_features(
        make_documents_df(spark, [(n, make_text(n)) for n in range(400)])
    )
    model = CoTraining(exchanges=1).fit(
        features_df,
        create_small_dataframe(
            spark, [(n, 1 - n % 2) for n in range(200)], LABEL_SCHEMA
        ),
    )
    assert all(
        (row.score >= 0.5) == (row.id % 2 == 0)
        for row in model.score(features_df).collect()
    )


@pytest.mark.parametrize(
    ("labels", "score"),
    [
        ([], 0.5),
        (
            [
                (901, 1),
                (902, 1),
                (902, 1),
                (903, 0),
                (903, 1),
                (904, None),
                (None, 0),
                (905, 7),
            ],
            0.75,
        ),
    ],
)
def test_score_is_constant_when_a_class_is_missing(spark, labels, score):
    features_df = extract_document_features(
        with_extra_columns(
            make_documents_df(spark, EDGE_CASE_ROWS), "id", "label", "content"
        )
    )
    scored_df = (
        CoTraining()
        .fit(features_df, create_small_dataframe(spark, labels, LABEL_SCHEMA))
        .score(features_df)
    )
    assert [row.score for row in scored_df.collect()] == pytest.approx(
        [score] * len(EDGE_CASE_ROWS)
    )


def test_scores_edge_cases_and_long_texts_with_only_two_labels(spark):
    features_df = extract_document_features(
        make_documents_df(spark, [*EDGE_CASE_ROWS, (1, good(1)), (2, good(2) * 3000)])
    )
    model = CoTraining(exchanges=1).fit(
        features_df, create_small_dataframe(spark, [(1, 1), (902, 0)], LABEL_SCHEMA)
    )
    scores = {row.id: row.score for row in model.score(features_df).collect()}
    assert scores[901] == scores[902] < 0.5 < scores[1] and all(
        0 <= score <= 1 for score in scores.values()
    )


def test_handles_empty_input(spark):
    features_df = extract_document_features(make_documents_df(spark, []))
    assert (
        CoTraining()
        .fit(features_df, create_small_dataframe(spark, [(1, 1)], LABEL_SCHEMA))
        .score(features_df)
        .collect()
        == []
    )


def test_samples_are_bounded_and_deterministic(spark):
    input_df = spark.range(30_000).selectExpr(
        "greatest(id, 10000) AS id", "INT(id >= 29990) AS rare"
    )
    samples = [
        draw(df, "id", [100, 50], "rare") for df in (input_df, input_df.repartition(3))
    ]
    assert samples[0] == samples[1]
    assert [(len(stratum), len(stratum["id"].unique())) for stratum in samples[0]] == [
        (100, 100),
        (10, 10),
    ]
