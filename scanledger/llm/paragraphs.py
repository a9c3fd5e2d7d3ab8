"""Find exact and near duplicates of paragraphs from earlier documents using MinHash LSH.

Identical paragraphs are collapsed first. Distinct paragraphs are bucketed by band key and linked if the
exact Jaccard similarity of their shingles meets the threshold. Each bucket, whatever its size, is first
compared with a single hub, which resolves most members in linear time. Only members that do not match
the hub are then compared with the others, in tiles of bounded size that return a spanning forest instead
of pairs. If there are many such members, `scanledger.llm.crowds` first splits the bucket by rare shingles.
Every edge is verified, and similar pairs that share a band key always end up in the same connected component.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    greatest,
    isnotnull,
    least,
    lit,
    md5,
    monotonically_increasing_id,
    pmod,
    sequence,
    size,
    sort_array,
    struct,
    unhex,
    when,
    xxhash64,
    zeroifnull,
)
from xxhash import xxh3_128_digest

from scanledger.llm.clusters import find_clusters, reduce_to_star_edges
from scanledger.llm.crowds import (
    group_by_shared_shingles,
    rare_shingle_buckets,
    link_to_representatives,
)
from scanledger.llm.frames import DOCUMENT_KEY, Store, prefilter_by_doc_ids
from scanledger.llm.minhash import Banding
from scanledger.llm.tasks import Columns, map_texts
from scanledger.llm.words import LOWER_CASE, TokenizedTexts
from scanledger.operators.joins import skew_aware_join

# Target weight per block; a tile compares two blocks. A paragraph's weight is its word count, at least `_MIN_WEIGHT`.
BLOCK_WEIGHT = 1 << 18

# Each block of unresolved members costs a pass over its bucket, so buckets with more such blocks than this are split.
LARGE_BUCKET_BLOCKS = 4

_MIN_WEIGHT = 256
_SHINGLES_PER_MATMUL = 2048


@dataclass(frozen=True)
class SimilarityConfig:
    """Thresholds for duplicate paragraphs, and the target recall for pairs at the similarity threshold."""

    min_words: int = 50
    shingle_words: int = 5
    similarity: float = 0.8
    recall: float = 0.999

    def __post_init__(self):
        if not 1 <= self.shingle_words <= self.min_words:
            raise ValueError("shingle_words must be from 1 to min_words")


def find_duplicate_paragraphs(
    texts: DataFrame,
    likeness: SimilarityConfig,
    materialize: Store,
    block_weight: int = BLOCK_WEIGHT,
) -> DataFrame:
    """Return the duplicate paragraphs that occur outside the earliest document of their cluster.

    Each row has the document key, ``first_word``, ``n_words`` and ``source_id``, the ID of that earliest document.
    """
    banding = Banding.tuned(likeness.similarity, likeness.recall)
    schema = "doc_id long, version int, first_word long, n_words long, digest binary, keys array<long>"
    paragraphs = materialize(
        map_texts(texts, partial(_compute_signatures, likeness, banding), schema)
    )
    distinct = paragraphs.groupBy("digest", "n_words", "keys").agg(
        count("*").alias("copies"), F.min("doc_id").alias("source_id")
    )
    distinct = materialize(distinct.withColumn("node", monotonically_increasing_id()))

    band_keys = distinct.select(explode("keys"), "node", "n_words", "copies").toDF(
        "key", "node", "weight", "centrality"
    )
    members = materialize(
        skew_aware_join(
            band_keys,
            band_keys.groupBy("key").count().filter("count > 1").select("key"),
            "key",
        )
    )
    candidates = materialize(
        distinct.join(members.select("node").distinct(), "node").select(
            "digest", "source_id", "node"
        )
    )
    # Re-read the texts instead of materializing them, since few paragraphs have a band key collision.
    source_docs = prefilter_by_doc_ids(texts, candidates.select("source_id"))
    paragraph_texts = map_texts(
        source_docs,
        partial(_extract_paragraph_texts, likeness),
        "digest binary, source_id long, text string",
    )
    paragraph_texts = (
        paragraph_texts.join(candidates, ["digest", "source_id"])
        .select("node", "text")
        .distinct()
    )
    shingles = materialize(
        map_texts(
            paragraph_texts,
            partial(_shingle_sets, likeness),
            "node long, shingles array<long>",
        )
    )

    roots = find_clusters(
        materialize(
            link_similar_members(
                members, shingles, likeness.similarity, materialize, block_weight
            )
        )
    )
    clustered = distinct.join(roots.toDF("node", "root"), "node", "left")
    clustered = materialize(
        clustered.select(
            "digest", "source_id", "copies", coalesce("root", "node").alias("root")
        )
    )
    cluster_stats = clustered.groupBy("root").agg(
        F.min("source_id").alias("source_id"), F.sum("copies").alias("copies")
    )
    sources = skew_aware_join(
        clustered.select("digest", "root"), cluster_stats.filter("copies > 1"), "root"
    ).select("digest", "source_id")
    duplicates = paragraphs.join(sources, "digest").filter("doc_id > source_id")
    return duplicates.select(*DOCUMENT_KEY, "first_word", "n_words", "source_id")


def link_similar_members(
    members: DataFrame,
    shingles: DataFrame,
    similarity: float,
    materialize: Store,
    block_weight: int,
) -> DataFrame:
    """Return (``node``, ``other``) edges with the same connected components as all similar pairs within buckets.

    Members have a bucket ``key``, ``node``, ``weight`` and ``centrality``. A bucket's hub has the highest centrality.
    """
    edges, spokes = _compare_with_hubs(members, shingles, similarity, materialize)
    buckets = materialize(_unresolved_buckets(spokes, block_weight))
    is_large = col("open") > LARGE_BUCKET_BLOCKS
    edges = edges.union(
        _compare_in_tiles(
            _assign_tiles(spokes, buckets.filter(~is_large)), shingles, similarity
        )
    )
    if buckets.filter(is_large).isEmpty():
        return edges

    large_bucket_nodes = (
        spokes.join(buckets.filter(is_large), "key").select("node").distinct()
    )
    shingle_groups = group_by_shared_shingles(
        shingles.join(large_bucket_nodes, "node"), materialize
    )
    hub_edges, spokes = _compare_with_hubs(
        rare_shingle_buckets(shingle_groups, similarity, materialize),
        shingles,
        similarity,
        materialize,
    )
    tiles = _assign_tiles(spokes, _unresolved_buckets(spokes, block_weight))
    large_bucket_edges = materialize(
        hub_edges.union(_compare_in_tiles(tiles, shingles, similarity))
    )
    return edges.union(large_bucket_edges).union(
        link_to_representatives(shingle_groups, large_bucket_edges, similarity)
    )


def _compare_with_hubs(
    members: DataFrame, shingles: DataFrame, similarity: float, materialize: Store
) -> tuple[DataFrame, DataFrame]:
    """Return the edges to bucket hubs, and the non-hub members flagged as ``settled`` if they match their hub."""
    hubs = members.groupBy("key").agg(
        F.max(struct("centrality", "node"))["node"].alias("other")
    )
    spokes = materialize(skew_aware_join(members, hubs, "key").filter("node != other"))
    pairs = spokes.select("node", "other").distinct().join(shingles, "node")
    pairs = pairs.join(shingles.toDF("other", "other_shingles"), "other")
    intersection_size = size(array_intersect("shingles", "other_shingles"))
    is_similar = (
        intersection_size
        / (size("shingles") + size("other_shingles") - intersection_size)
        >= similarity
    )
    hub_edges = materialize(pairs.filter(is_similar).select("node", "other"))

    flagged = spokes.join(
        hub_edges.withColumn("settled", lit(True)), ["node", "other"], "left"
    )
    return hub_edges, materialize(
        flagged.select("key", "node", "weight", isnotnull("settled").alias("settled"))
    )


def _compare_in_tiles(
    tiles: DataFrame, shingles: DataFrame, similarity: float
) -> DataFrame:
    members_agg = collect_list(struct("node", "shingles")).alias("members")
    tile_members = (
        tiles.join(shingles, "node").groupBy("tile").agg(members_agg).drop("tile")
    )
    return tile_members.mapInArrow(
        partial(_link_tiles, similarity), "node long, other long"
    )


def _unresolved_buckets(spokes: DataFrame, block_weight: int) -> DataFrame:
    """Return buckets with pending comparisons and their unresolved (``open``) and resolved (``closed``) block counts."""
    weight = greatest("weight", lit(_MIN_WEIGHT))
    is_resolved = col("settled")
    unresolved_blocks, resolved_blocks = (
        ceil(zeroifnull(F.sum(when(condition, weight))) / block_weight)
        for condition in (~is_resolved, is_resolved)
    )
    buckets = spokes.groupBy("key").agg(
        unresolved_blocks.alias("open"),
        resolved_blocks.alias("closed"),
        count("*").alias("size"),
    )
    return buckets.filter("open > 0 AND size > 1")


def _assign_tiles(spokes: DataFrame, buckets: DataFrame) -> DataFrame:
    """Split each bucket into tiles so that every unresolved member shares a tile with every other member.

    Blocks of unresolved members are numbered first, and a tile is a pair of blocks whose lower-numbered block
    is unresolved. Buckets from different bands often have the same members, so identical tiles are deduplicated.
    """
    node_hash = xxhash64("node")
    is_resolved = col("settled")
    block = when(is_resolved, col("open") + pmod(node_hash, "closed")).otherwise(
        pmod(node_hash, "open")
    )
    partner_blocks = sequence(
        lit(0), col("open") + when(is_resolved, 0).otherwise(col("closed")) - 1
    )
    assignments = skew_aware_join(spokes, buckets, "key")
    assignments = assignments.select(
        "key", "node", block.alias("block"), explode(partner_blocks).alias("partner")
    )
    # Group by a single array to force a shuffle by tile; Spark would otherwise keep a whole bucket in one task.
    tiles = assignments.groupBy(
        array("key", least("block", "partner"), greatest("block", "partner"))
    )
    tiles = (
        tiles.agg(sort_array(collect_list("node")).alias("nodes"))
        .select("nodes")
        .distinct()
    )
    tiles_with_id = tiles.withColumn("tile", unhex(md5(col("nodes").cast("string"))))
    return tiles_with_id.select("tile", explode("nodes").alias("node"))


def find_similar_pairs(
    sizes: np.ndarray, shingles: np.ndarray, similarity: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return index pairs of sets that meet the Jaccard threshold, given their sizes and concatenated elements."""
    _, column, frequencies = np.unique(
        shingles, return_inverse=True, return_counts=True
    )
    is_shared = frequencies[column] > 1
    row = np.repeat(np.arange(len(sizes)), sizes)[is_shared]
    column = (np.cumsum(frequencies > 1) - 1)[column[is_shared]]
    intersection_sizes = np.zeros((len(sizes), len(sizes)))
    num_columns = int(np.count_nonzero(frequencies > 1))
    for start in range(0, num_columns, _SHINGLES_PER_MATMUL):
        presence = np.zeros(
            (len(sizes), min(_SHINGLES_PER_MATMUL, num_columns - start)), np.float32
        )
        in_chunk = (column >= start) & (column < start + _SHINGLES_PER_MATMUL)
        presence[row[in_chunk], column[in_chunk] - start] = 1
        intersection_sizes += presence @ presence.T
    return np.nonzero(
        np.triu(
            intersection_sizes / (sizes[:, None] + sizes - intersection_sizes)
            >= similarity,
            1,
        )
    )


def _link_tiles(
    similarity: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        edges = [np.empty((2, 0), np.int64)]
        for tile in batch["members"]:
            nodes, shingle_sets = tile.values.flatten()
            pairs = find_similar_pairs(
                shingle_sets.value_lengths().to_numpy(),
                shingle_sets.flatten().to_numpy(),
                similarity,
            )
            edges.append(nodes.to_numpy()[np.array(reduce_to_star_edges(*pairs))])
        yield pa.record_batch(list(np.hstack(edges)), ["node", "other"])


def _extract_paragraphs(
    words: TokenizedTexts, min_words: int
) -> tuple[np.ndarray, np.ndarray, list[bytes]]:
    """Return the start and end word positions and a digest of the words for each line of at least ``min_words``."""
    starts, ends = words.lines()
    has_min_words = ends - starts >= min_words
    starts, ends = starts[has_min_words], ends[has_min_words]
    return (
        starts,
        ends,
        [
            xxh3_128_digest(words.hashes[start:end])
            for start, end in zip(starts.tolist(), ends.tolist())
        ],
    )


def _compute_signatures(
    likeness: SimilarityConfig,
    banding: Banding,
    texts: list[bytes],
    rows: pa.RecordBatch,
) -> Columns:
    words = TokenizedTexts(texts, LOWER_CASE)
    starts, ends, digests = _extract_paragraphs(words, likeness.min_words)
    # Every second range is a gap between paragraphs. A sentinel shingle keeps the last gap's start index in bounds.
    ranges = np.column_stack([starts, ends + 1 - likeness.shingle_words]).ravel()
    shingles = np.append(words.sliding_hashes(likeness.shingle_words), np.uint64(0))
    keys = banding.keys(
        shingles, lambda values: np.minimum.reduceat(values, ranges)[::2]
    ).view(np.int64)
    doc_indices = words.owner[starts]
    return {
        **{name: rows[name].take(doc_indices) for name in DOCUMENT_KEY},
        "first_word": starts - words.bounds[doc_indices],
        "n_words": ends - starts,
        "digest": digests,
        "keys": pa.ListArray.from_arrays(
            np.arange(len(starts) + 1) * banding.bands, keys.T.ravel()
        ),
    }


def _extract_paragraph_texts(
    likeness: SimilarityConfig, texts: list[bytes], rows: pa.RecordBatch
) -> Columns:
    words = TokenizedTexts(texts, LOWER_CASE)
    starts, ends, digests = _extract_paragraphs(words, likeness.min_words)
    byte_ranges = zip(words.starts[starts].tolist(), words.ends[ends - 1].tolist())
    paragraph_texts = [words.raw[start:end] for start, end in byte_ranges]
    return {
        "digest": digests,
        "source_id": rows["doc_id"].take(words.owner[starts]),
        "text": paragraph_texts,
    }


def _shingle_sets(
    likeness: SimilarityConfig, texts: list[bytes], rows: pa.RecordBatch
) -> Columns:
    words = TokenizedTexts(texts, LOWER_CASE)
    hashes = words.sliding_hashes(likeness.shingle_words).view(np.int64)
    ranges = zip(
        words.bounds.tolist(), (words.bounds[1:] + 1 - likeness.shingle_words).tolist()
    )
    return {
        "node": rows["node"],
        "shingles": [list(set(hashes[start:end].tolist())) for start, end in ranges],
    }
