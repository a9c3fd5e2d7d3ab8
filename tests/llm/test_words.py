"""Check the vectorized tokenization, window, span and edge operations against plain Python implementations."""

import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from scanledger.llm.clusters import find_clusters, reduce_to_star_edges
from scanledger.llm.frames import scratch_tables
from scanledger.llm.minhash import Banding, sliding_minima
from scanledger.llm.tasks import chunk_slices
from scanledger.llm.words import LOWER_CASE, HashSet, TokenizedTexts, remove_spans
from scanledger.sources.filesystem import Files
from tests.llm.support import find_connected_components
from tests.support import collect_sorted_rows

TEXT_FRAGMENTS = ["a", "A", "é", "😀", "\x00", "abcdefgh", " ", " ", "\n", "\t", "\xa0"]
TEXTS = st.lists(
    st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=30).map("".join), max_size=5
)


@given(TEXTS, st.integers(1, 4))
def test_window_hashes_match_iff_tokens_match(texts, width):
    token_lists = [text.encode().lower().split() for text in texts]
    expected = [
        tuple(tokens[i : i + width])
        for tokens in token_lists
        for i in range(len(tokens) + 1 - width)
    ]
    tokenized = TokenizedTexts([text.encode() for text in texts], LOWER_CASE)
    starts, hashes = tokenized.windows(width)
    assert [
        tuple(tokenized.spelled(start, start + width)) for start in starts
    ] == expected
    assert len(set(hashes)) == len(set(expected)) == len(set(zip(hashes, expected)))


@given(TEXTS, st.randoms())
def test_remove_spans_keeps_exactly_the_unmasked_tokens(texts, random):
    tokenized = TokenizedTexts([text.encode() for text in texts], LOWER_CASE)
    mask = np.array([random.random() < 0.5 for _ in range(len(tokenized))], bool)
    spans = tokenized.spans(mask)
    assert (tokenized.marked_by(spans) == mask).all()
    for text, text_spans, text_mask in zip(
        texts, spans, np.split(mask, tokenized.bounds[1:])
    ):
        expected = [
            token
            for token, is_masked in zip(re.findall(r"[^ \t\n]+", text), text_mask)
            if not is_masked
        ]
        assert re.findall(r"[^ \t\n]+", remove_spans(text, text_spans)) == expected


def test_remove_spans_collapses_adjacent_whitespace_and_keeps_line_breaks():
    text = "one two three\nfour\nfive  six\n"
    assert (
        remove_spans(text, [{"start": 4, "end": 7}, {"start": 14, "end": 18}])
        == "one three\nfive  six\n"
    )
    assert remove_spans(text, [{"start": 0, "end": 28}]) == ""


def test_chunk_slices_cover_all_rows_and_split_after_long_text():
    assert list(chunk_slices(pa.array([b"a", b"b" * 900, b"c"]), 1000)) == [
        slice(0, 2),
        slice(2, 3),
    ]
    assert list(chunk_slices(pa.array([], pa.binary()))) == []


def test_hash_set_distinguishes_hashes_with_same_leading_bits():
    matches = HashSet(np.array([7, 5, 7], np.uint64)).find(
        np.array([6, 7, 1 << 63, 5], np.uint64)
    )
    assert [(index, entries.tolist()) for index, entries in matches] == [
        (1, [0, 2]),
        (3, [1]),
    ]


@given(st.lists(st.integers(0, 99)), st.integers(1, 9))
def test_sliding_minima(values, width):
    expected = [min(values[i : i + width]) for i in range(len(values) + 1 - width)]
    assert sliding_minima(np.array(values), width).tolist() == expected


@pytest.mark.parametrize("shared", [30, 50, 80])
def test_lsh_collision_rate_matches_tuned_probability(shared):
    banding = Banding.tuned(0.8, 0.999)
    offset = (100 - shared) // 2
    union = np.random.default_rng(0).integers(0, 1 << 63, (4000, 100), np.uint64)
    left, right = (
        banding.keys(subset, lambda x: x.min(axis=1))
        for subset in (union[:, offset:], union[:, :-offset])
    )
    assert banding.collision_probability(0.8) >= 0.999
    expected = banding.collision_probability(shared / 100)
    assert (left == right).any(axis=0).mean() == pytest.approx(
        expected, abs=0.002 if shared == 80 else 0.03
    )


@given(st.lists(st.tuples(st.integers(-20, 20), st.integers(-20, 20))))
def test_star_edges_connect_each_node_to_component_minimum(edges):
    components = find_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    star_edges = reduce_to_star_edges(*np.array(edges, np.int64).reshape(-1, 2).T)
    assert dict(zip(*star_edges)) == {
        node: min(members)
        for node, members in components.items()
        if node != min(members)
    }


def test_find_clusters_merges_chain_split_across_tasks(spark):
    edges_df = spark.range(1, 200).selectExpr(
        "id * 37 % 200 AS node", "(id - 1) * 37 % 200 AS other"
    )
    assert collect_sorted_rows(find_clusters(edges_df, links_per_task=60)) == [
        (node, 0) for node in range(1, 200)
    ]


def test_scratch_tables_are_deleted_on_context_exit(spark):
    with scratch_tables(spark) as materialize:
        (path,) = materialize(spark.range(3, numPartitions=1)).inputFiles()
        assert Files(spark).exists(path)
    assert not Files(spark).exists(path)
