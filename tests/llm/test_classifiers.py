"""Test held-out accuracy and span detection of the quality, language and toxicity classifiers."""

import os
import zlib
from itertools import accumulate

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from broadsheet.llm import jobs
from broadsheet.llm.corpus import read_corpus_table
from broadsheet.llm.languages import LanguageModel
from broadsheet.llm.line_quality import LineQualityModel
from broadsheet.llm.toxicity import ToxicityModel, maximal_segments
from tests.helpers import assert_same_rows
from tests.llm.corpora import DOCUMENT_SCHEMA, write_corpus


@pytest.fixture(scope="module")
def docs(spark, corpus):
    return read_corpus_table(spark, corpus, "documents")


@pytest.fixture(scope="module")
def labels(spark, corpus):
    return read_corpus_table(spark, corpus, "labels")


@pytest.fixture(scope="module")
def clean_text(docs, labels):
    """Map each language to a single line of up to 4,000 words of high-quality, non-toxic text."""
    clean_rows = sorted(
        docs.join(labels, "doc_id").filter("quality = 1 AND toxic = 0").collect()
    )
    return {
        lang: " ".join(
            " ".join(row.text for row in clean_rows if row.lang == lang).split()[:4_000]
        )
        for lang in ("en", "de", "fr")
    }


def assign_fold(doc_id, n_folds):
    return zlib.crc32(str(doc_id).encode()) % n_folds


@pytest.mark.parametrize(
    "job, column, threshold",
    [(jobs.quality_scores, "quality", 0.3), (jobs.toxicity_scores, "toxic", 0.5)],
)
def test_per_class_recall_on_held_out_documents(spark, job, column, threshold):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    scored = (
        job(spark, data_dir)
        .join(read_corpus_table(spark, data_dir, "labels"), "doc_id")
        .collect()
    )
    for row in scored:
        assert row.held_out == (assign_fold(row.doc_id, 5) == 0)
        assert 0 <= row.score <= 1 and row.predicted == (row.score >= threshold)
    if column == "toxic":
        # Low-quality documents are often labelled toxic for words missing from their garbled text.
        scored = [row for row in scored if row.quality or not row.toxic]
    for label in (0, 1):
        predictions = [
            row.predicted for row in scored if row.held_out and row[column] == label
        ]
        assert predictions.count(label) >= 0.98 * len(predictions) > 50


def test_language_accuracy_on_held_out_documents(spark, corpus, docs):
    rows = jobs.language_predictions(spark, corpus).join(docs, "doc_id").collect()
    for row in rows:
        assert row.held_out == (assign_fold(row.doc_id, 4) == 2) and 0 <= row.score <= 1
        assert (row.lang_pred == "und") == (not any(map(str.isalpha, row.text or "")))
    is_correct = [
        row.lang_pred == row.lang for row in rows if row.held_out and row.lang
    ]
    assert sum(is_correct) >= 0.99 * len(is_correct) > 200


@pytest.mark.parametrize(
    "job", [jobs.quality_scores, jobs.toxicity_scores, jobs.language_predictions]
)
def test_predictions_ignore_held_out_labels_and_row_order(
    spark, tmp_path, docs, labels, job
):
    doc_rows = docs.filter("doc_id < 300").collect()
    label_rows = labels.collect()
    baseline_dir = write_corpus(
        tmp_path / "honest", documents=doc_rows, labels=label_rows
    )
    perturbed_dir = write_corpus(
        tmp_path / "forged",
        documents=[
            (
                row.doc_id,
                row.text,
                "xx" if assign_fold(row.doc_id, 4) == 2 else row.lang,
            )
            for row in reversed(doc_rows)
        ],
        labels=[
            row if assign_fold(row.doc_id, 5) else (row.doc_id, 0, 1)
            for row in label_rows
        ],
    )
    assert_same_rows(job(spark, perturbed_dir), job(spark, baseline_dir).collect())


def test_detects_low_quality_lines_in_mixed_document(frame, docs, labels, clean_text):
    words = clean_text["en"].split()
    good = [
        " ".join(words[start : start + 40]).capitalize() + "."
        for start in (0, 40, 80, 120)
    ]
    junk = ["### ".join(words[200:230]) + "$$$", "!! ".join(words[300:310] * 3).upper()]
    lines = [*good[:2], *junk, *good[2:]]
    text = "\n\n".join(lines)
    df = frame(DOCUMENT_SCHEMA, [(1, text), (2, None), (3, " \n")])
    mixed, *empty = (
        LineQualityModel.fit(docs, labels).score(df).orderBy("doc_id").collect()
    )
    assert [text[line.start : line.end] for line in mixed.lines] == lines
    assert [line.good > 0.5 for line in mixed.lines] == [line in good for line in lines]
    weighted_sum = sum(line.good * (line.end - line.start) for line in mixed.lines)
    assert mixed.score == pytest.approx(weighted_sum / len("".join(lines)))
    assert [(row.score, row.lines) for row in empty] == [(0.0, [])] * 2


def test_detects_language_spans_in_multilingual_text(frame, docs, clean_text):
    parts = {
        lang: clean_text[lang][:size]
        for lang, size in [("de", 300), ("fr", 900), ("en", 200)]
    }
    df = frame(DOCUMENT_SCHEMA, [(1, " ".join(parts.values()))])
    result = LanguageModel.fit(docs).predict(df).first()
    assert [span.lang for span in result.spans] == list(parts)
    assert [span.end for span in result.spans] == pytest.approx(
        [300, 1201, 1402], abs=25
    )
    assert result.lang_pred == "fr" and 0.5 < result.score < 0.8


def test_detects_toxic_passages_in_long_text(frame, docs, labels, clean_text):
    # The insults are synthetic test data.
    insults = ["stupid idiot, worthless loser", "Pathetic clown and moron"]
    filler = clean_text["en"]
    text = f"{filler} {insults[0]} {filler} {insults[1]}"
    df = frame(DOCUMENT_SCHEMA, [(1, text), (2, filler), (3, None)])
    toxic, clean, empty = (
        ToxicityModel.fit(docs, labels).score(df).orderBy("doc_id").collect()
    )
    assert [text[passage.start : passage.end] for passage in toxic.passages] == insults
    assert toxic.score > 0.5 > clean.score and not clean.passages
    assert (empty.score, empty.passages) == (0.0, [])


def test_models_without_usable_labels_return_neutral_defaults(frame):
    docs = frame("doc_id bigint, text string, lang string", [(1, "Some words.", None)])
    labels = frame(
        "doc_id bigint, quality int, toxic int", [(1, 0, 0), (1, 1, 1), (None, 0, 1)]
    )
    assert LineQualityModel.fit(docs, labels).score(docs).first().score == 0.5
    assert ToxicityModel.fit(docs, labels).score(docs).first().score == 0
    assert LanguageModel.fit(docs).predict(docs).first().lang_pred == "und"


def find_max_score_segments(scores, offset=0):
    """Find the maximum-sum segment (shortest on ties), then recurse on both sides of it."""
    segments = [(start, end) for end in range(len(scores) + 1) for start in range(end)]
    if not segments or max(scores) <= 0:
        return []
    start, end = max(
        segments, key=lambda span: (sum(scores[span[0] : span[1]]), span[0] - span[1])
    )
    before = find_max_score_segments(scores[:start], offset)
    after = find_max_score_segments(scores[end:], offset + end)
    return [*before, (offset + start, offset + end - 1), *after]


@given(st.lists(st.integers(-6, 5), max_size=25))
@settings(deadline=None, max_examples=500)
def test_maximal_segments_match_brute_force(scores):
    prefix_sums = list(accumulate(scores, initial=0))
    indices = [i for i, score in enumerate(scores) if score > 0]
    result = maximal_segments(
        [prefix_sums[i] for i in indices], [prefix_sums[i + 1] for i in indices]
    )
    assert [
        (indices[first], indices[last]) for first, last in result
    ] == find_max_score_segments(scores)
