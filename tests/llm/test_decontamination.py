"""Test benchmark decontamination against a pure Python sliding-window search. Benchmark items are synthetic."""

import hashlib
import re
from collections import defaultdict

import numpy as np
import pytest

from scanledger.llm import jobs
from scanledger.llm.decontamination import (
    BenchmarkIndex,
    remove_contaminated_spans,
    drop_contaminated,
    find_contamination,
)
from scanledger.llm.words import ALPHANUMERIC, TokenizedTexts
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    assert_extra_columns_preserved,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import sort_rows, read_rows, collect_sorted_rows

QUESTION = generate_text("question", 15).split()
ITEMS = [
    (10, " ".join(QUESTION)),
    (9, " ".join(QUESTION[:10])),
    *[(3, "Short Été item")] * 2,
    (3, "other wording"),
    (None, "nameless"),
    (4, None),
    (5, "?!"),
]
CONTAMINATION_DOCUMENTS = [
    (1, f"Before, {' - '.join(QUESTION[:12]).upper()}; after"),
    (2, " ".join(QUESTION[:9])),
    (3, " ".join(QUESTION[9:])),
    (4, "é short_Été ITEM and OTHER\nwording, but not short été item"),
    (5, "nameless"),
    (6, f"{generate_text(6, 60_000)} {' '.join(QUESTION[5:])}"),
]


def benchmark(spark, rows):
    return with_conflicting_columns(
        spark.createDataFrame(rows, "item_id long, text string"), "doc_id"
    )


def reference_contamination(rows, items):
    def tokenize(text):
        return tuple(
            re.findall(
                rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
            )
        )

    ngram_index = defaultdict(set)
    for item_id, words in ((item_id, tokenize(text)) for item_id, text in items):
        for i in range(max(len(words) - 9, 1) if words else 0):
            ngram_index[words[i : i + 10]].add(item_id)
    ngram_sizes = set(map(len, ngram_index))
    for doc_id, words in ((doc_id, tokenize(text)) for doc_id, text in rows):
        spans = [
            (i, i + n)
            for n in ngram_sizes
            for i in range(len(words) + 1 - n)
            if words[i : i + n] in ngram_index
        ]
        item_ids = {
            str(item_id)
            for start, end in spans
            for item_id in ngram_index[words[start:end]] - {None}
        }
        yield doc_id, len(words), len(
            {i for start, end in spans for i in range(start, end)}
        ), sorted(item_ids)


@pytest.mark.parametrize("max_broadcast_bytes", [1 << 20, 300])
def test_edge_cases_match_reference_with_single_or_multiple_broadcasts(
    spark, max_broadcast_bytes
):
    docs_df = documents(
        spark,
        EDGE_CASE_DOCUMENTS + CONTAMINATION_DOCUMENTS,
        "spans",
        "item_ids",
        "n_hit",
    )
    rows = find_contamination(
        docs_df, benchmark(spark, ITEMS), max_broadcast_bytes=max_broadcast_bytes
    ).collect()
    actual = sort_rows(
        (row.doc_id, row.n_words, row.n_hit, row.item_ids) for row in rows
    )
    assert actual == sort_rows(
        reference_contamination(EDGE_CASE_DOCUMENTS + CONTAMINATION_DOCUMENTS, ITEMS)
    )
    assert (1, 14, 12, ["10", "9"]) in actual and (5, 1, 1, []) in actual
    matched_texts = [
        row.text[span.start : span.end]
        for row in rows
        if row.doc_id == 4
        for span in row.spans
    ]
    assert matched_texts == ["short_Été ITEM", "OTHER\nwording"]
    assert_extra_columns_preserved(rows)


def test_sample_matches_reference_without_shuffle(spark, medium, capsys):
    rows, items = (
        [(row[id_column], row["text"]) for row in read_rows(medium, table_name)]
        for table_name, id_column in (("documents", "doc_id"), ("benchmark", "item_id"))
    )
    expected = [
        (
            doc_id,
            n_words,
            n_hit,
            len(item_ids),
            hashlib.sha256(",".join(item_ids).encode()).hexdigest(),
            n_hit > 0,
        )
        for doc_id, n_words, n_hit, item_ids in reference_contamination(rows, items)
    ]
    result_df = jobs.benchmark_overlap(spark, medium)
    assert collect_sorted_rows(result_df.drop("spans")) == sort_rows(expected) and any(
        row[-1] for row in expected
    )
    result_df.explain()
    assert "Exchange" not in capsys.readouterr().out


def test_hash_collisions_do_not_cause_false_positives(monkeypatch):
    monkeypatch.setattr(
        "scanledger.llm.words.word_hashes",
        lambda data, starts, ends: np.ones(len(starts), np.uint64),
    )
    is_hit, item_ids = BenchmarkIndex(["1", "2"], [b"a b", b"c d"], 10).scan(
        TokenizedTexts([b"x c d y"], ALPHANUMERIC)
    )
    assert (is_hit.tolist(), item_ids) == ([False, True, True, False], [{"2"}])


def test_removes_contaminated_documents_or_spans(spark):
    docs_df = documents(
        spark, [*CONTAMINATION_DOCUMENTS[:2], (7, "other nameless wording"), (8, None)]
    )
    items_df = benchmark(spark, ITEMS)
    filtered_df = drop_contaminated(docs_df, items_df)
    cleaned_df = remove_contaminated_spans(docs_df, items_df)
    assert filtered_df.columns == cleaned_df.columns == docs_df.columns
    assert collect_sorted_rows(filtered_df, "doc_id", "text") == [
        CONTAMINATION_DOCUMENTS[1],
        (8, None),
    ]
    assert collect_sorted_rows(cleaned_df, "doc_id", "text") == [
        (1, "Before, ; after"),
        CONTAMINATION_DOCUMENTS[1],
        (8, None),
    ]


def test_empty_tables(spark):
    assert (
        find_contamination(documents(spark, []), benchmark(spark, ITEMS)).collect()
        == []
    )
    assert drop_contaminated(
        documents(spark, CONTAMINATION_DOCUMENTS), benchmark(spark, [])
    ).count() == len(CONTAMINATION_DOCUMENTS)
