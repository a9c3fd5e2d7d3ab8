"""Group near-duplicate documents by the Hamming distance between SimHash fingerprints (Charikar, 2002).

Words are split on ASCII whitespace, with A-Z lowercased. Each shingle of ``shingle_words`` consecutive
words is joined with spaces and hashed with XXH64 (seed 42); a shorter text is a single shingle. Each
fingerprint bit is a majority vote over the shingle hashes, with ties resolving to 0. Null and blank
texts have fingerprint zero and are matched like any other. Empty input produces empty output.

Fingerprints are deduplicated before comparison, and candidate pairs come from a join on Golay bucket keys.
"""

from collections.abc import Iterator
from functools import partial
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    coalesce,
    col,
    count,
    explode,
    isnull,
    lit,
    struct,
    when,
)
from xxhash import xxh64_intdigest

from scanledger.llm.clusters import find_clusters
from scanledger.llm.frames import (
    DOCUMENT_KEY,
    Store,
    join_results,
    document_key,
    keyed_texts,
    scratch_tables,
    store,
    temp_column_name,
)
from scanledger.llm.golay import GolayCode
from scanledger.llm.tasks import apply_text_udf
from scanledger.operators.joins import skew_aware_join

SHINGLE_WORDS = 3
MAX_DISTANCE = 2

# Buckets up to this size are compared pairwise. Larger buckets use a linear-time algorithm.
LARGE_BUCKET_THRESHOLD = 16

_SEED = 42
_BITS_OF_BYTE = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(
    np.float64
)
_BYTE_OFFSETS = np.arange(8) * 256


def simhash(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Compute the SimHash fingerprint of a UTF-8 text as a signed 64-bit integer."""
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(*(words[offset:] for offset in range(min(shingle_words, len(words))))),
    )
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(_SEED)), "<u8")
    byte_counts = np.bincount(
        (hashes.view(np.uint8).reshape(-1, 8) + _BYTE_OFFSETS).ravel(),
        minlength=8 * 256,
    )
    bit_counts = byte_counts.reshape(8, 256) @ _BITS_OF_BYTE
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes)), "little", signed=True
    )


def fingerprint(shingle_words: int = SHINGLE_WORDS) -> Column:
    """Return a column expression that computes the `simhash` of the ``text`` column."""
    result = apply_text_udf(
        lambda texts: {"bits": [simhash(text, shingle_words) for text in texts]},
        "bits long",
    )
    return result["bits"]


def near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return ``doc_id``, ``version`` (text hash), ``fingerprint``, ``component_id`` and ``is_first`` for each row.

    Fingerprints are linked if their Hamming distance is at most ``max_distance`` (0 to 4). ``component_id``
    is the smallest non-null id in the connected component, and ``is_first`` flags that document, one per
    group. Duplicate input rows are preserved.
    """
    fingerprints = store(
        keyed_texts(documents).select(
            *DOCUMENT_KEY, fingerprint(shingle_words).alias("fingerprint")
        )
    )
    sort_key = struct(isnull("doc_id").alias("is_unnamed"), *DOCUMENT_KEY)
    with scratch_tables(documents.sparkSession) as materialize:
        distinct_fingerprints = materialize(
            fingerprints.groupBy("fingerprint").agg(F.min(sort_key).alias("first"))
        )
        roots = find_clusters(
            materialize(
                link_similar_fingerprints(
                    distinct_fingerprints, max_distance, materialize
                )
            )
        ).toDF("fingerprint", "root")
        clustered = materialize(
            distinct_fingerprints.join(roots, "fingerprint", "left").withColumn(
                "root", coalesce("root", "fingerprint")
            )
        )
        representatives = clustered.groupBy("root").agg(F.min("first").alias("first"))
        groups = store(
            skew_aware_join(clustered.drop("first"), representatives, "root").drop(
                "root"
            )
        )
    return fingerprints.join(groups, "fingerprint").select(
        *DOCUMENT_KEY,
        "fingerprint",
        col("first.doc_id").alias("component_id"),
        (col("first") == sort_key).alias("is_first"),
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return exactly one unchanged row per group from `near_duplicate_groups`: the one with the smallest id."""
    groups = near_duplicate_groups(documents, shingle_words, max_distance)
    representatives = store(groups.filter("is_first").groupBy(*DOCUMENT_KEY).count())
    unique_rows = join_results(
        documents, representatives.filter("count = 1"), document_key(), "left_semi"
    )
    duplicate_keys = representatives.filter("count > 1")
    if duplicate_keys.isEmpty():
        return unique_rows
    duplicate_rows = join_results(
        documents, duplicate_keys, document_key(), "left_semi"
    )
    key_column = temp_column_name()
    return unique_rows.union(
        duplicate_rows.withColumn(key_column, struct(*document_key().values()))
        .dropDuplicates([key_column])
        .drop(key_column)
    )


def link_similar_fingerprints(
    distinct_fingerprints: DataFrame,
    max_distance: int,
    materialize: Store,
    large_bucket_threshold: int = LARGE_BUCKET_THRESHOLD,
) -> DataFrame:
    """Build edges between distinct ``fingerprint`` values within Hamming distance ``max_distance``.

    The edges produce the same connected components as an all-pairs comparison. Bucket size is bounded
    by the fixed number of fingerprints that decode to the bucket's key.
    """
    if not 0 <= max_distance <= 4:
        raise ValueError(f"max_distance must be from 0 to 4, not {max_distance}")
    bucketed = distinct_fingerprints.select("fingerprint").mapInArrow(
        partial(_generate_bucket_keys, GolayCode(), max_distance), "key long, node long"
    )
    candidates = materialize(
        bucketed.withColumn("size", count("*").over(Window.partitionBy("key"))).filter(
            "size > 1"
        )
    )
    small_buckets = candidates.filter(col("size") <= large_bucket_threshold).drop(
        "size"
    )
    candidate_pairs = small_buckets.join(
        small_buckets.toDF("key", "other"), "key"
    ).filter(col("node") > col("other"))
    verified_pairs = candidate_pairs.filter(
        bit_count(col("node").bitwiseXOR(col("other"))) <= max_distance
    )
    large_bucket_nodes = (
        candidates.filter(col("size") > large_bucket_threshold)
        .select("node")
        .distinct()
    )
    return (
        verified_pairs.select("node", "other")
        .union(_link_at_midpoints(large_bucket_nodes, max_distance))
        .distinct()
    )


def _generate_bucket_keys(
    code: GolayCode, max_distance: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield pa.record_batch(
            list(code.keys(batch["fingerprint"].to_numpy(), max_distance)),
            ["key", "node"],
        )


def _link_at_midpoints(nodes: DataFrame, max_distance: int) -> DataFrame:
    """Link the fingerprints in large buckets without pairwise comparison.

    Any two fingerprints within ``max_distance`` share a midpoint, found by flipping up to half that many
    bits (rounded up). A fingerprint within half the distance (rounded down) of a midpoint is within
    ``max_distance`` of all others that share it, so one such hub connects them all.
    """
    flip_masks = [
        sum(1 << bit for bit in bits)
        for n_flips in range((max_distance + 1) // 2 + 1)
        for bits in combinations(range(64), n_flips)
    ]
    midpoints = nodes.withColumn(
        "flip", explode(lit(np.array(flip_masks, np.uint64).view(np.int64)))
    )
    midpoints = midpoints.select(
        "node", col("node").bitwiseXOR(col("flip")).alias("midpoint")
    )
    is_hub_candidate = (
        bit_count(col("node").bitwiseXOR(col("midpoint"))) <= max_distance // 2
    )
    hub = F.min(when(is_hub_candidate, col("node"))).over(
        Window.partitionBy("midpoint")
    )
    return midpoints.select("node", hub.alias("other")).filter("node != other")
