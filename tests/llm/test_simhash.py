"""Test SimHash fingerprints and near-duplicate clusters against a brute-force Python reference."""

import re
from itertools import combinations
from random import Random

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from scanledger.llm import jobs
from scanledger.llm.frames import store
from scanledger.llm.golay import GolayCode
from scanledger.llm.simhash import (
    link_similar_fingerprints,
    drop_near_duplicates,
    near_duplicate_groups,
)
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    assert_extra_columns_preserved,
    find_connected_components,
    documents,
    replace_words,
    generate_text,
)
from tests.support import sort_rows, read_rows, collect_sorted_rows

ORIGINAL = generate_text("original", 3000)
NEAR_DUPLICATE_DOCUMENTS = [
    (3, ORIGINAL),
    (2, ORIGINAL.upper()),
    (1, replace_words(ORIGINAL, 9)),
    (None, ORIGINAL),
    (4, "a b c d"),
    (5, "a b"),
]


def reference_fingerprint(text: str | None) -> int:
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    hashes = [
        xxh64_intdigest(b" ".join(words[i : i + 3]), 42)
        for i in range(max(len(words) - 2, 1))
        if words
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def reference_clusters(fingerprints, max_distance: int = 2) -> dict[int, set[int]]:
    pairs = combinations(set(fingerprints), 2)
    return find_connected_components(
        fingerprints,
        [(a, b) for a, b in pairs if ((a ^ b) % 2**64).bit_count() <= max_distance],
    )


def reference_rows(rows) -> list[tuple]:
    fingerprints = [reference_fingerprint(text) for _, text in rows]
    clusters = reference_clusters(fingerprints)
    docs_with_ids = [
        (doc_id, fp)
        for (doc_id, _), fp in zip(rows, fingerprints)
        if doc_id is not None
    ]
    component_ids = [
        min(
            (doc_id for doc_id, other_fp in docs_with_ids if other_fp in clusters[fp]),
            default=None,
        )
        for fp in fingerprints
    ]
    return sort_rows(
        (doc_id, f"{fp:016x}", component_id)
        for (doc_id, _), fp, component_id in zip(rows, fingerprints, component_ids)
    )


def test_golay_code_is_perfect():
    codewords, on_boundary, _ = GolayCode().decode(
        np.arange(0, 1 << 23, dtype=np.int32)
    )
    assert set(np.bincount(codewords)) == {2048} and set(
        np.bincount(codewords[on_boundary])
    ) == {1771}


@pytest.mark.parametrize("max_distance", [2, 4])
def test_fingerprints_within_max_distance_share_a_bucket_key(max_distance):
    code, rng = GolayCode(), Random(0)
    flipped_bits = [*combinations(range(64), 1), *combinations(range(64), 2)]
    flipped_bits += [rng.sample(range(64), max_distance) for _ in range(3000)]
    masks = np.array(
        [sum(1 << bit for bit in bits) for bits in flipped_bits], np.uint64
    ).view(np.int64)
    for fingerprint in (0, -1, *(rng.getrandbits(64) - 2**63 for _ in range(30))):
        query_keys, _ = code.keys(np.array([fingerprint]), max_distance)
        neighbor_keys, neighbors = code.keys(masks ^ fingerprint, max_distance)
        assert len(set(query_keys)) == len(query_keys) <= 33
        assert set(neighbors[np.isin(neighbor_keys, query_keys)]) == set(
            masks ^ fingerprint
        )


@pytest.mark.parametrize(
    ("max_distance", "crowded"), [(0, 16), (1, 2), (2, 4), (2, 1000), (3, 8)]
)
def test_skewed_buckets_preserve_connected_components(spark, max_distance, crowded):
    rng, bits = Random(max_distance), range(0, 63, 3)
    masks = (
        sum(1 << bit for bit in rng.sample(bits, rng.randint(0, 7))) for _ in range(250)
    )
    nodes = sorted({-0x123456789ABCDEF ^ mask for mask in masks})
    fingerprints_df = spark.createDataFrame(list(zip(nodes)), "fingerprint long")
    edges_df = link_similar_fingerprints(fingerprints_df, max_distance, store, crowded)
    assert find_connected_components(
        nodes, collect_sorted_rows(edges_df)
    ) == reference_clusters(nodes, max_distance)


def test_edge_cases_match_reference(spark):
    groups_df = near_duplicate_groups(
        documents(
            spark,
            NEAR_DUPLICATE_DOCUMENTS + EDGE_CASE_DOCUMENTS,
            "fingerprint",
            "component_id",
        )
    )
    actual = [
        (row.doc_id, f"{row.fingerprint % 2**64:016x}", row.component_id)
        for row in groups_df.collect()
    ]
    assert sort_rows(actual) == reference_rows(
        NEAR_DUPLICATE_DOCUMENTS + EDGE_CASE_DOCUMENTS
    )
    assert {(3, 1), (2, 1), (None, 1), (None, None), (903, 901)} <= {
        (doc_id, component_id) for doc_id, _, component_id in actual
    }


def test_deduplication_keeps_one_row_per_group(spark, like_a_cluster):
    docs_df = documents(
        spark, NEAR_DUPLICATE_DOCUMENTS + EDGE_CASE_DOCUMENTS, "is_first"
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    actual = deduplicated_df.collect()
    duplicates = {
        *NEAR_DUPLICATE_DOCUMENTS[:2],
        NEAR_DUPLICATE_DOCUMENTS[3],
        *EDGE_CASE_DOCUMENTS[1:3],
    }
    assert sort_rows(row[:2] for row in actual) == sort_rows(
        {*NEAR_DUPLICATE_DOCUMENTS, *EDGE_CASE_DOCUMENTS} - duplicates
    )
    assert deduplicated_df.columns == docs_df.columns
    assert_extra_columns_preserved(actual)


def test_sample_matches_reference(spark, small):
    rows = [(row["doc_id"], row["text"]) for row in read_rows(small, "documents")]
    assert collect_sorted_rows(jobs.simhash_groups(spark, small)) == reference_rows(
        rows
    )


def test_empty_input_and_unsupported_max_distance(spark):
    assert drop_near_duplicates(documents(spark, [])).collect() == []
    with pytest.raises(ValueError, match="max_distance"):
        near_duplicate_groups(documents(spark, []), max_distance=5)
