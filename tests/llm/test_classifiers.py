"""Held-out accuracy and edge-case tests for language identification and the quality classifier."""

import pytest

from firmbook.llm import queries
from firmbook.llm.language_id import identify_language, fit_language_profiles
from firmbook.llm.quality_classifier import fit_quality_model, quality_score
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    stored,
    with_edge_case_rows,
)
from tests.support import make_df, records, collect_sorted_tuples

LANG_SCHEMA = "lang string, text string"
LABELS_SCHEMA = "doc_id bigint, quality int"


def predict_languages(spark, training_rows, texts):
    profiles = fit_language_profiles(documents(spark, training_rows, LANG_SCHEMA))
    docs = documents(spark, enumerate(texts))
    predictions = docs.select("doc_id", identify_language(profiles)).collect()
    return [tuple(prediction) for _, prediction in sorted(predictions)]


def test_language_id_accuracy_on_held_out_documents(spark, small_dir):
    labels = dict(stored(small_dir, "documents", "doc_id", "lang"))
    rows = records(queries.language_id(spark, small_dir))
    correct = [
        row["lang_pred"] == labels[row["doc_id"]] for row in rows if row["held_out"]
    ]
    assert len(rows) == len(labels) and all(0 <= row["score"] <= 1 for row in rows)
    assert sum(correct) / len(correct) > 0.98


def test_language_id_handles_edge_cases_and_ties(spark):
    latin = "the cat sat on the mat"
    cyrillic = "кошка сидит на ковре"
    training_rows = [
        ("b", latin),
        ("a", latin),
        ("ru", cyrillic),
        (None, "nobody"),
        ("none", None),
    ]
    mostly_cyrillic = "the cat " * 100 + "кошка сидит " * 100_000
    texts = [latin.upper(), cyrillic, mostly_cyrillic, "中文", None, "", "12 #!"]
    predictions = predict_languages(spark, training_rows, texts)
    assert predictions[:2] == [("a", 1.0), ("ru", 1.0)]
    assert predictions[2][0] == "ru"
    assert predictions[3:] == [("a", 0.0), ("und", 0.0), ("und", 0.0), ("und", 0.0)]


def test_language_score_is_matching_fraction_of_profile(spark):
    # "a" yields four n-grams (a, _a, a_ and _a_); the n-grams of "b" are not in any profile.
    ((_, score),) = predict_languages(spark, [("x", "a")], ["a a b"])
    assert score == 0.5


def test_language_is_undetermined_without_training_data(spark):
    assert predict_languages(spark, [], ["some text"]) == [("und", 0.0)]
    assert predict_languages(spark, [("x", "a")], []) == []


def test_quality_classifier_recall_on_held_out_documents(spark, small_dir):
    labels = dict(stored(small_dir, "labels", "doc_id", "quality"))
    rows = [
        row
        for row in records(queries.quality_classifier(spark, small_dir))
        if row["held_out"]
    ]
    for label in (0, 1):
        correct = [
            row["predicted"] == label
            for row in rows
            if labels.get(row["doc_id"]) == label
        ]
        assert sum(correct) / len(correct) > 0.9


def test_quality_model_fits_bounded_sample_with_edge_cases(spark):
    rows = with_edge_case_rows(
        [generate_text(n, 60).replace(" ", " " if n % 2 else "$$$ ") for n in range(80)]
    )
    labels = [(n, n % 2) for n in range(70)] + [
        (0, 1),
        (None, 1),
        (71, None),
        (1000, 0),
    ]
    model = fit_quality_model(
        documents(spark, rows), make_df(spark, LABELS_SCHEMA, *labels), 40
    )
    long_text = generate_text("long", 200_000)
    texts = [generate_text("new", 60), long_text.replace(" ", "$$$ "), *EDGE_CASE_TEXTS]
    scored = documents(spark, enumerate(texts)).select("doc_id", quality_score(model))
    good_score, bad_score, null_score, empty_score, *other_scores = (
        score for _, score in collect_sorted_tuples(scored)
    )
    assert bad_score < 0.5 < good_score and null_score == empty_score
    assert all(0 <= score <= 1 for score in (null_score, *other_scores))


def test_quality_score_is_one_half_without_labels(spark):
    empty_docs = documents(spark, [])
    score = quality_score(fit_quality_model(empty_docs, make_df(spark, LABELS_SCHEMA)))
    assert collect_sorted_tuples(documents(spark, [(1, "text")]).select(score)) == [
        (pytest.approx(0.5),)
    ]
    assert collect_sorted_tuples(empty_docs.select(score)) == []
