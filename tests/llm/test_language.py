"""Test language identification on synthetic languages with different alphabets and on held-out sample rows."""

import zlib

import numpy as np
import pytest

from scanledger.llm import jobs
from scanledger.llm.language import (
    Landmarks,
    fit_language_model,
    identify_languages,
    hash_ngrams,
)
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    assert_extra_columns_preserved,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import read_rows, collect_sorted_rows

ALPHABETS = {"aa": "abcdefgh", "bb": "efghijkl", "el": "αβγδεζ"}
TRAINING_SAMPLES = [
    (generate_text((lang, i), 30, letters), lang)
    for lang, letters in ALPHABETS.items()
    for i in range(12)
]


def make_labelled_df(spark, rows):
    return with_conflicting_columns(
        spark.createDataFrame(rows, "text string, lang string"), "priority", "rank"
    )


def kernel(left_text: str, right_text: str) -> float:
    left, right = (
        {text[i : i + n] for n in range(1, 5) for i in range(len(text) + 1 - n)}
        for text in (f" {left_text.lower()} ", f" {right_text.lower()} ")
    )
    return len(left & right) / (len(left) * len(right)) ** 0.5


def test_batched_kernel_matches_ngram_cosine_similarity():
    texts = [text for text, _ in TRAINING_SAMPLES] + ["A", "ABC abc 中文"]
    actual = Landmarks([hash_ngrams(text) for text in texts[::4]]).kernel(
        [hash_ngrams(text) for text in texts]
    )
    assert actual == pytest.approx(
        np.array([[kernel(a, b) for b in texts[::4]] for a in texts]), abs=0.01
    )


def test_matches_exact_kernel_ridge_regression_when_all_texts_are_landmarks(spark):
    train_texts = [text for text, _ in TRAINING_SAMPLES]
    test_texts = [generate_text(i, 8, "cdefghij") for i in range(5)]
    gram, test_kernel = (
        np.array([[kernel(a, b) for b in train_texts] for a in texts])
        for texts in (train_texts, test_texts)
    )
    targets = np.array(
        [[lang == name for name in ALPHABETS] for _, lang in TRAINING_SAMPLES]
    )
    expected_scores = test_kernel @ np.linalg.solve(
        gram + 0.01 * np.eye(len(gram)), targets
    )
    predictions_df = identify_languages(
        documents(spark, enumerate(test_texts)),
        fit_language_model(make_labelled_df(spark, TRAINING_SAMPLES)),
    )
    assert collect_sorted_rows(predictions_df, "doc_id", "lang_pred", "score") == [
        (i, list(ALPHABETS)[scores.argmax()], pytest.approx(scores.max(), abs=0.01))
        for i, scores in enumerate(expected_scores)
    ]


def test_edge_cases_with_class_imbalance_and_small_training_sample(spark):
    majority_rows = [(generate_text(i, 30, ALPHABETS["aa"]), "aa") for i in range(300)]
    edge_cases = [
        (None, "xx"),
        ("123", "xx"),
        (generate_text(0, 30), None),
        *TRAINING_SAMPLES[:1] * 50,
    ]
    model = fit_language_model(
        make_labelled_df(spark, TRAINING_SAMPLES + majority_rows + edge_cases),
        max_training_rows=24,
        landmark_count=12,
    )
    assert model.languages == list(ALPHABETS)

    mostly_greek = f"{generate_text(1, 100, ALPHABETS['aa'][:3])} {generate_text(2, 50_000, ALPHABETS['el'])}"
    rows = identify_languages(
        documents(spark, [*EDGE_CASE_DOCUMENTS, (1, mostly_greek)], "score"), model
    ).collect()
    assert len(rows) == len(EDGE_CASE_DOCUMENTS) + 1 and all(
        0 <= row.score <= 1 for row in rows
    )
    assert {(row.doc_id, row.score) for row in rows if row.lang_pred == "und"} == {
        (901 + i, 0) for i in range(4)
    }
    assert [row.lang_pred for row in rows if row.doc_id == 1] == ["el"]
    assert_extra_columns_preserved(rows)


def test_empty_training_set_and_empty_input(spark):
    model = fit_language_model(make_labelled_df(spark, []))
    assert collect_sorted_rows(
        identify_languages(documents(spark, [(1, "word")]), model), "lang_pred", "score"
    ) == [("und", 0)]
    assert identify_languages(documents(spark, []), model).collect() == []


def test_held_out_accuracy_without_label_leakage(spark, medium, tmp_path):
    true_labels = {row["doc_id"]: row["lang"] for row in read_rows(medium, "documents")}
    corrupted_label_expr = "if(crc32(string(doc_id)) % 5 = 0, 'xx', lang) AS lang"
    sample_df = spark.read.parquet(f"{medium}/documents.parquet")
    sample_df.selectExpr("doc_id", "text", corrupted_label_expr).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    rows = jobs.document_languages(spark, str(tmp_path)).collect()
    assert {row.doc_id: row.held_out for row in rows} == {
        doc_id: zlib.crc32(b"%d" % doc_id) % 5 == 0 for doc_id in true_labels
    }
    assert (
        np.mean(
            [row.lang_pred == true_labels[row.doc_id] for row in rows if row.held_out]
        )
        >= 0.98
    )
