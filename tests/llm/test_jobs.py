"""Test the corpus jobs against the provided datasets."""

import hashlib
import re
import zlib

import pytest

from tabsift.llm import jobs
from tabsift.llm.pii import CERTAIN_KINDS
from tabsift.runtime import create_small_dataframe
from tabsift.sources.parquet import read_table
from tests.llm.brute_force import (
    groups_by_all_pairs,
    reference_certain_spans,
    plain_simhash,
)


def collect_column_by_id(spark, dataset, table_name, column):
    return {
        row[0]: row[column]
        for row in read_table(spark, dataset.folder, table_name).collect()
    }


def find_additional_sensitive_spans(text, certain_spans):
    """Yield the test data's PII beyond the high-confidence spans: card numbers next to other digits, and access tokens."""
    for number in re.finditer(r"\b[0-9]{16}\b", text):
        is_disjoint = all(
            end <= number.start() or start >= number.end()
            for _, start, end in certain_spans
        )
        if is_disjoint and reference_certain_spans(number[0]):
            yield f"payment_number:{number.start()}:{number.end()}"
    for token in re.finditer(r"\b[0-9a-fA-F]{40}\b", text):
        yield f"secret:{token.start()}:{token.end()}"


def test_contamination_flags_all_verbatim_matches_with_few_false_positives(
    spark, medium
):
    texts = collect_column_by_id(spark, medium, "documents", "text")
    items = collect_column_by_id(spark, medium, "benchmark", "text")
    verbatim_ids = {
        doc_id
        for doc_id, text in texts.items()
        if any(item in text for item in items.values())
    }
    flagged_ids = {
        row.doc_id
        for row in jobs.benchmark_contamination(spark, medium.folder).collect()
        if row.contaminated
    }
    assert (
        verbatim_ids
        and verbatim_ids <= flagged_ids
        and len(flagged_ids) <= 1.1 * len(verbatim_ids)
    )


def test_near_duplicate_groups_match_brute_force(spark, small):
    fingerprints = {
        doc_id: plain_simhash(text)
        for doc_id, text in collect_column_by_id(
            spark, small, "documents", "text"
        ).items()
    }
    groups = groups_by_all_pairs(fingerprints)
    expected = sorted(
        (doc_id, f"{fingerprint:016x}", groups[doc_id])
        for doc_id, fingerprint in fingerprints.items()
    )
    assert sorted(jobs.near_duplicate_groups(spark, small.folder).collect()) == expected


def test_pii_digests_cover_high_confidence_spans(spark, medium):
    texts = collect_column_by_id(spark, medium, "documents", "text")
    results = jobs.personal_data(spark, medium.folder).collect()
    for row in results:
        spans = reference_certain_spans(texts[row.doc_id])
        serialized = ",".join(
            f"{CERTAIN_KINDS[kind].name}:{start}:{end}" for kind, start, end in spans
        )
        assert row.base_sha256 == hashlib.sha256(
            serialized.encode()
        ).hexdigest() and row.spans.startswith(serialized)
        assert list(row[1:5]) == [
            sum(span[0] == kind for span in spans) for kind in range(4)
        ]
        assert row.spans.removeprefix(serialized).strip(",") == ",".join(
            find_additional_sensitive_spans(texts[row.doc_id], spans)
        )
    assert len(results) == len(texts)


@pytest.mark.parametrize(
    ("job", "label"),
    [(jobs.quality_scores, "quality"), (jobs.toxicity_scores, "toxic")],
)
def test_predicts_held_out_labels_without_leakage(spark, medium, tmp_path, job, label):
    true_labels = collect_column_by_id(spark, medium, "labels", label)
    held_out_ids = [
        doc_id for doc_id in true_labels if zlib.crc32(str(doc_id).encode()) % 5 == 0
    ]
    predictions = {row.doc_id: row for row in job(spark, medium.folder).collect()}
    assert [
        doc_id for doc_id in true_labels if predictions[doc_id].held_out
    ] == held_out_ids
    assert sum(
        predictions[doc_id].predicted == true_labels[doc_id] for doc_id in held_out_ids
    ) >= 0.95 * len(held_out_ids)

    (tmp_path / "documents.parquet").symlink_to(f"{medium.folder}/documents.parquet")
    flipped_label_expr = (
        f"IF(doc_id IN {tuple(held_out_ids)}, 1 - {label}, {label}) AS {label}"
    )
    read_table(spark, medium.folder, "labels").selectExpr(
        "doc_id", flipped_label_expr
    ).write.parquet(f"{tmp_path}/labels.parquet")
    assert {
        row.doc_id: row for row in job(spark, str(tmp_path)).collect()
    } == predictions


def test_source_mix_size_matches_corpus_size(spark, small):
    usage = jobs.source_mix(spark, small.folder).toPandas()
    sources = usage.groupby("source").agg({"taken": "sum", "target": "first"})
    assert (sources.taken - sources.target).abs().max() <= 0.5
    assert sources.target.sum() == pytest.approx(usage["size"].sum())


def test_every_word_has_at_least_one_token(spark, small):
    counts = jobs.token_counts(spark, small.folder).toPandas()
    assert (
        len(counts) == 200
        and (counts.n_tokens >= counts.n_words).all()
        and (counts.n_words > 0).all()
    )


def test_identical_documents_have_identical_fingerprints(spark, small):
    texts = collect_column_by_id(spark, small, "documents", "text")
    sketches = {}
    results = jobs.document_fingerprints(spark, small.folder).collect()
    for row in results:
        words = texts[row.doc_id].lower().split()
        shingles = {
            tuple(words[start : start + 5]) for start in range(max(1, len(words) - 4))
        }
        assert sketches.setdefault(texts[row.doc_id], row.sketch) == row.sketch
        assert row.distinct_shingles == pytest.approx(len(shingles), rel=0.4)
    assert len(results) == len(texts)


def test_files_inherit_repository_license(spark, tmp_path):
    rows = [
        (1, "r", "LICENSE", "Released under the MIT License."),
        (2, "r", "src/a.py", ""),
        (3, "s", "a.py", ""),
    ]
    files_df = create_small_dataframe(
        spark, rows, "file_id bigint, repository string, path string, text string"
    )
    files_df.write.parquet(f"{tmp_path}/files.parquet")
    assert [
        row.license
        for row in sorted(jobs.file_licenses(spark, str(tmp_path)).collect())
    ] == ["MIT", "MIT", None]
