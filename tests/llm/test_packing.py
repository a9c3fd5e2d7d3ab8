"""Packing stores every token exactly once, contiguously, in a near-minimal number of sequences."""

import zlib
from collections import defaultdict
from itertools import accumulate, pairwise

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from scanledger.llm import jobs
from scanledger.llm.packing import (
    PackingConfig,
    assemble_sequences,
    best_fit_decreasing,
    pack_documents,
)
from scanledger.llm.tokenizer import DocumentEncoder, vocabulary_file
from tests.llm.support import (
    BYTE_VOCABULARY,
    EDGE_CASE_DOCUMENTS,
    documents,
    reference_token_ids,
)
from tests.support import sort_rows, read_rows


@pytest.fixture(scope="module")
def encoder():
    return DocumentEncoder(vocabulary_file(BYTE_VOCABULARY), end_id=2)


def make_text_of_length(n_tokens: int) -> str:
    """Return text that encodes to `n_tokens` tokens, including the end-of-document token."""
    return " a" * (n_tokens - 1)


def reference_chunks(rows, capacity: int):
    for doc_id, text in rows:
        token_ids = reference_token_ids(BYTE_VOCABULARY, text, 2)
        boundaries = [0, *reversed(range(len(token_ids), 0, -capacity))]
        for chunk_index, (start, end) in enumerate(pairwise(boundaries)):
            yield doc_id, chunk_index, start, end - start, np.array(
                token_ids[start:end], "<u4"
            ).tobytes()


def group_and_validate_sequences(chunks, capacity: int) -> dict[int, list]:
    """Group chunks by sequence in offset order, asserting that each sequence is contiguous and within capacity."""
    sequences = defaultdict(list)
    for chunk in sorted(chunks, key=lambda chunk: chunk.offset):
        sequences[chunk.sequence_id].append(chunk)
    for sequence in sequences.values():
        *offsets, total = accumulate((chunk.length for chunk in sequence), initial=0)
        assert [chunk.offset for chunk in sequence] == offsets and total <= capacity
    return sequences


@given(st.lists(st.integers(1, 30)))
def test_best_fit_decreasing_matches_linear_scan(sizes):
    loads = []
    for size in sorted(sizes, reverse=True):
        best_load = max((load for load in loads if load + size <= 30), default=0)
        loads = [*loads, 0] if not best_load else loads
        loads[loads.index(best_load)] += size
    bins, _ = best_fit_decreasing(np.array(sizes, np.int64), 30)
    assert sorted(np.bincount(bins, sizes)) == sorted(loads)


def test_edge_cases_and_capacity_boundaries(spark, encoder):
    rows = [
        *EDGE_CASE_DOCUMENTS,
        *(
            (length, make_text_of_length(length))
            for length in (255, 256, 257, 512, 513)
        ),
    ]
    packed_df = pack_documents(
        documents(spark, rows, "ids", "offset", "length"),
        encoder,
        PackingConfig(capacity=256),
    )
    chunks = packed_df.collect()
    assert sort_rows(chunk[:5] for chunk in chunks) == sort_rows(
        reference_chunks(rows, 256)
    )
    assert {
        row.sequence_id: row[1:] for row in assemble_sequences(packed_df).collect()
    } == {
        seq_id: (
            b"".join(chunk.ids for chunk in seq),
            [chunk.doc_id for chunk in seq],
            [chunk.length for chunk in seq],
        )
        for seq_id, seq in group_and_validate_sequences(chunks, 256).items()
    }


@pytest.mark.parametrize(
    ("lengths", "packing", "sequences"),
    [
        ([10] * 20, PackingConfig(100, node_pieces=20), 2),
        ([4] * 20, PackingConfig(100, node_pieces=19, fan_in=2), 1),
        ([60] * 10 + [40] * 10, PackingConfig(100), 10),
        ([60] * 20, PackingConfig(100, node_pieces=4, fan_in=2), 20),
    ],
)
def test_tree_merge_repacks_underfilled_sequences_across_partitions(
    spark, encoder, lengths, packing, sequences
):
    rdd = spark.sparkContext.parallelize(
        [(i, make_text_of_length(length)) for i, length in enumerate(lengths)], 10
    )
    chunks = pack_documents(
        rdd.toDF("doc_id long, text string"), encoder, packing
    ).collect()
    assert sorted(chunk.doc_id for chunk in chunks) == list(range(len(lengths)))
    assert sequences <= len(group_and_validate_sequences(chunks, 100)) <= sequences + 1


def test_sample_packing_is_near_optimal(spark, small):
    rows = [(row["doc_id"], row["text"]) for row in read_rows(small, "documents")]
    chunks = jobs.packed_pieces(spark, small).collect()
    expected = [
        (*chunk[:4], zlib.crc32(chunk[4])) for chunk in reference_chunks(rows, 1024)
    ]
    assert sort_rows(chunk[:5] for chunk in chunks) == sort_rows(expected)
    assert (
        len(group_and_validate_sequences(chunks, 1024))
        <= 1.02 * sum(chunk.length for chunk in chunks) / 1024
    )


def test_empty_input_produces_no_sequences(spark, encoder):
    assert (
        assemble_sequences(pack_documents(documents(spark, []), encoder)).collect()
        == []
    )
