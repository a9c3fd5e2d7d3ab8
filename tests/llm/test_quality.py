"""Test rule statistics against a pure Python reference, and the isolation forest on held-out low-quality documents."""

import re
from collections import Counter

import numpy as np
import pytest

from scanledger.llm import jobs
from scanledger.llm.isolation_forest import IsolationForest, average_path_length
from scanledger.llm.quality import best_threshold, drop_low_quality, score_quality
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    assert_extra_columns_preserved,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import sort_rows, read_rows, collect_sorted_rows

BASE_COLUMNS = (
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)
WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")
EIGHT_WORDS = generate_text("eight", 8)


def reference_statistics(text: str | None) -> tuple:
    words = WORD_PATTERN.findall(text or "")
    lines = [line for line in (text or "").split("\n") if WORD_PATTERN.search(line)]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    counts = Counter(ngrams)
    n_repeated = len(
        {
            i + offset
            for i, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for offset in range(8)
        }
    )
    n_symbols, failed = len(re.findall("[#*$%&|<>]", text or "")), len(
        words
    ) < 20 or 100 * n_repeated > 30 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated,
        failed,
    )


def labels(spark, rows):
    return with_conflicting_columns(
        spark.createDataFrame(rows, "doc_id long, quality int"), "n_words"
    )


def test_statistics_match_reference_for_edge_cases_and_rule_boundaries(spark):
    nine_words = generate_text("nine", 9)
    boundary_texts = [
        generate_text(0, 19),
        generate_text(0, 20),
        f"{nine_words} {generate_text(1, 42)} {nine_words}",
        f"{nine_words} {generate_text(1, 41)}\n{nine_words}",
        f"{EIGHT_WORDS} {EIGHT_WORDS.upper()}",
        EIGHT_WORDS,
        EIGHT_WORDS,
        "a " * 9,
        "a\n\n \n \na\na\r\na\n#*$%&|<>+",
    ]
    rows = [*EDGE_CASE_DOCUMENTS, *enumerate(boundary_texts)]
    scored_df = score_quality(
        documents(spark, rows, "n_words", "kept"), labels(spark, [])
    )
    assert collect_sorted_rows(scored_df, *BASE_COLUMNS) == sort_rows(
        (doc_id, *reference_statistics(text)) for doc_id, text in rows
    )
    assert [reference_statistics(text)[-1] for text in boundary_texts[:4]] == [
        True,
        False,
        False,
        True,
    ]
    assert all(
        kept != failed
        for kept, failed in collect_sorted_rows(scored_df, "kept", "base_failed")
    )


def test_sample_statistics_match_reference(spark, small):
    expected = [
        (row["doc_id"], *reference_statistics(row["text"]))
        for row in read_rows(small, "documents")
    ]
    assert collect_sorted_rows(
        jobs.document_quality(spark, small), *BASE_COLUMNS
    ) == sort_rows(expected)


def test_per_class_recall_on_held_out_documents(spark, medium):
    sample_df, labels_df = (
        spark.read.parquet(f"{medium}/{name}.parquet")
        for name in ("documents", "labels")
    )
    scored_df = score_quality(sample_df, labels_df.filter("doc_id % 2 = 0")).filter(
        "NOT base_failed AND doc_id % 2 = 1"
    )
    confusion_matrix = Counter(
        collect_sorted_rows(scored_df.join(labels_df, "doc_id"), "quality", "kept")
    )
    assert (
        confusion_matrix[0, False] >= 9 * confusion_matrix[0, True]
        and confusion_matrix[0, False] > 5
    )
    assert confusion_matrix[1, True] >= 99 * confusion_matrix[1, False]


def test_filter_preserves_valid_rows_despite_noisy_labels(spark):
    valid_rows = [(i, generate_text(i, 60)) for i in range(100)]
    # Synthetic low-quality documents.
    low_quality_rows = [
        (100 + i, generate_text(i, 60).replace(" ", "### | ")) for i in range(6)
    ]
    noisy_labels = [
        *((i, 1) for i in range(50)),
        (100, 0),
        (100, 0),
        (101, 0),
        (7, 0),
        (102, None),
        (None, 0),
        (555, 1),
    ]
    docs_df = documents(
        spark,
        [
            *valid_rows,
            valid_rows[0],
            (None, valid_rows[1][1]),
            *low_quality_rows,
            (200, None),
        ],
        "kept",
        "n_words",
    )
    filtered_df = drop_low_quality(docs_df, labels(spark, noisy_labels))
    assert filtered_df.columns == docs_df.columns
    actual = filtered_df.collect()
    assert Counter(row.doc_id for row in actual) == Counter([None, 0, *range(100)])
    assert_extra_columns_preserved(actual)


@pytest.mark.parametrize("rows", [[], [(1, None)], [(1, generate_text(0, 40))] * 3])
def test_empty_null_or_constant_input(spark, rows):
    assert collect_sorted_rows(
        score_quality(documents(spark, rows), labels(spark, [(1, 1)])), "kept"
    ) == [(text is not None,) for _, text in rows]


def test_threshold_minimizes_errors_and_prefers_higher_value_on_ties():
    assert best_threshold({0.4: 9, 0.5: -1, 0.6: 2, 0.8: -5}) == 0.7
    assert best_threshold({0.4: 9, 0.5: -1, 0.6: 1}) == best_threshold({}) == 1.0
    assert best_threshold({0.8: -1}) == 0.4


def test_outlier_is_isolated_by_first_split():
    points = np.array([[0.0, 1.0]] * 15 + [[1.0, 1.0]])
    inlier_score, outlier_score = IsolationForest(
        points, trees=5, tree_rows=16, height=4
    ).scores(points[-2:])
    assert outlier_score == pytest.approx(2 ** (-1 / average_path_length(16)))
    assert inlier_score == pytest.approx(
        2 ** -((1 + average_path_length(15)) / average_path_length(16))
    )
