"""Test substring deduplication against a pure Python comparison of all paragraphs and sliding windows."""

from collections import defaultdict
from itertools import combinations
from random import Random

import pytest

from scanledger.llm import jobs
from scanledger.llm.frames import keyed_texts, store
from scanledger.llm.paragraphs import SimilarityConfig, find_duplicate_paragraphs
from scanledger.llm.substring_dedup import remove_repeated_text
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    assert_extra_columns_preserved,
    find_connected_components,
    documents,
    replace_words,
    generate_text,
)
from tests.support import sort_rows, read_rows, collect_sorted_rows

PARAGRAPH = generate_text("paragraph", 100)
PASSAGE = generate_text("passage", 50)
SHORT_LINES = "\n".join(generate_text(("line", i), 12) for i in range(5))
OVERLAPPING_DOCUMENTS = [
    (
        1,
        f"{PARAGRAPH}\n{generate_text(1, 80)} {PASSAGE} {generate_text(2, 80)}\n{SHORT_LINES}",
    ),
    (2, f"Über uns\n{replace_words(PARAGRAPH, 30, 65).upper()}\nthe end"),
    (3, replace_words(PARAGRAPH, 10, 30, 65, 85)),
    (4, replace_words(PARAGRAPH, 20, 45, 75, word="other")),
    (5, f"{generate_text(3, 200)} {PASSAGE} {generate_text(4, 200)}"),
    (6, f"{generate_text(5, 30)} {PASSAGE.rpartition(' ')[0]} {generate_text(6, 30)}"),
    *[(7, f"top\n{SHORT_LINES}")] * 2,
    (
        8,
        f"{generate_text(7, 60)}\n{generate_text(7, 60)}\n{SHORT_LINES.splitlines()[0]}",
    ),
    (9, f"{generate_text(8, 60_000)} {PASSAGE}"),
    (909, PASSAGE),
    (None, PARAGRAPH),
]


def reference_source_ids(paragraphs: list[tuple[int, list[bytes]]]) -> list[int]:
    """Return the lowest document ID in each paragraph's cluster. Only pairs without a common shingle are skipped."""
    sets = [set(zip(*(words[i:] for i in range(5)))) for _, words in paragraphs]
    inverted_index = defaultdict(list)
    for i, shingles in enumerate(sets):
        for shingle in shingles:
            inverted_index[shingle].append(i)
    candidates = {
        pair
        for postings in set(map(tuple, inverted_index.values()))
        for pair in combinations(postings, 2)
    }
    edges = [
        (a, b)
        for a, b in candidates
        if 5 * len(sets[a] & sets[b]) >= 4 * len(sets[a] | sets[b])
    ]
    return [
        min(paragraphs[i][0] for i in cluster)
        for cluster in find_connected_components(range(len(sets)), edges).values()
    ]


def reference_remaining_words(
    rows: list[tuple[int, str]],
) -> list[tuple[int, list[bytes]]]:
    paragraphs = []
    spans = []
    removed_positions = defaultdict(set)
    first_doc_by_window = {}
    for doc_id, text in sorted(rows):
        words = []
        for line in (line.split() for line in text.encode().lower().split(b"\n")):
            if len(line) >= 50:
                paragraphs.append((doc_id, line))
                spans.append(range(len(words), len(words) + len(line)))
            words += line
        for i in range(len(words) - 49):
            if (
                first_doc_by_window.setdefault(b" ".join(words[i : i + 50]), doc_id)
                < doc_id
            ):
                removed_positions[doc_id].update(range(i, i + 50))
    for (doc_id, _), span, source_id in zip(
        paragraphs, spans, reference_source_ids(paragraphs)
    ):
        removed_positions[doc_id].update(span if source_id < doc_id else ())
    return [
        (
            doc_id,
            [
                word
                for i, word in enumerate(text.encode().split())
                if i not in removed_positions[doc_id]
            ],
        )
        for doc_id, text in rows
    ]


@pytest.fixture(scope="module")
def cleaned(spark):
    return remove_repeated_text(
        documents(
            spark,
            OVERLAPPING_DOCUMENTS + EDGE_CASE_DOCUMENTS,
            "removed_spans",
            "n_words",
        )
    ).collect()


def test_removes_duplicate_spans_and_records_their_sources(cleaned):
    assert sort_rows(
        (row.doc_id, row.text, row.duplicate_of)
        for row in cleaned
        if row.n_removed_words
    ) == [
        (2, "Über uns\nthe end", [1]),
        (3, "", [1, 2]),
        (5, f"{generate_text(3, 200)} {generate_text(4, 200)}", [1]),
        *[(7, "top", [1])] * 2,
        (9, generate_text(8, 60_000), [1]),
        (909, "", [1]),
    ]
    (span,) = (span for row in cleaned if row.doc_id == 2 for span in row.removed_spans)
    assert tuple(span) == (9, len(OVERLAPPING_DOCUMENTS[1][1]) - 8, 2, 100)


def test_documents_without_removed_words_are_unchanged(cleaned):
    unchanged = [row for row in cleaned if not row.n_removed_words]
    expected = [
        row for row in OVERLAPPING_DOCUMENTS if row[0] in (1, 4, 6, 8, None)
    ] + EDGE_CASE_DOCUMENTS
    assert sort_rows((row.doc_id, row.text) for row in unchanged) == sort_rows(expected)
    assert all(row.removed_spans == row.duplicate_of == [] for row in unchanged)
    assert_extra_columns_preserved(cleaned)


def test_sample_matches_reference(spark, medium):
    rows = [(row["doc_id"], row["text"]) for row in read_rows(medium, "documents")]
    actual = collect_sorted_rows(
        jobs.deduplicated_texts(spark, medium), "doc_id", "text"
    )
    assert [(doc_id, text.encode().split()) for doc_id, text in actual] == sorted(
        reference_remaining_words(rows)
    )
    assert actual != sorted(rows)


def test_finds_all_duplicates_in_skewed_buckets(spark):
    rng = Random(0)
    variants = [
        replace_words(PARAGRAPH, *rng.sample(range(5, 100, 6), rng.randint(2, 6)))
        for _ in range(150)
    ]
    rows = list(enumerate(variants + variants[:1] * 75))
    source_ids = reference_source_ids(
        [(doc_id, text.encode().split()) for doc_id, text in rows]
    )
    duplicates_df = find_duplicate_paragraphs(
        keyed_texts(documents(spark, rows)),
        SimilarityConfig(),
        store,
        block_weight=1500,
    )
    assert collect_sorted_rows(duplicates_df, "doc_id", "source_id") == [
        pair for pair in enumerate(source_ids) if pair[0] != pair[1]
    ]
    assert 5 < len(set(source_ids)) < 120


def test_templated_paragraphs_have_no_false_positives_or_negatives(spark):
    def make_variants(count: int, *positions: int) -> list[str]:
        return [
            replace_words(PARAGRAPH, *positions, word=f"own{i}at{positions[0]}")
            for i in range(count)
        ]

    similar = make_variants(30, 20, 60)
    dissimilar = make_variants(120, 10, 40, 70)
    # These fall below the similarity threshold with each other, but all meet it with the original paragraph.
    extended = [f"{PARAGRAPH} {generate_text(('tail', i), 20)}" for i in range(60)]
    rows = list(
        enumerate([*dissimilar, *dissimilar[:12], *similar, *extended, PARAGRAPH])
    )
    source_ids = reference_source_ids(
        [(doc_id, text.encode().split()) for doc_id, text in rows]
    )
    duplicates_df = find_duplicate_paragraphs(
        keyed_texts(documents(spark, rows)), SimilarityConfig(), store, block_weight=512
    )
    assert collect_sorted_rows(duplicates_df, "doc_id", "source_id") == [
        pair for pair in enumerate(source_ids) if pair[0] != pair[1]
    ]
    assert len(set(source_ids)) == len(dissimilar) + 1


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "short"), (3, "short")]])
def test_input_without_paragraphs_is_unchanged(spark, rows):
    assert (
        collect_sorted_rows(
            remove_repeated_text(documents(spark, rows)), "doc_id", "text"
        )
        == rows
    )
