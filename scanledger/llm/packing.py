"""Pack tokenized documents into training sequences of bounded length, splitting only oversized documents.

Each task packs the pieces it has just tokenized using best-fit decreasing (Ding et al., 2024). Nearly
full sequences are finalized immediately, so their token IDs are never shuffled. Underfull sequences are
repacked as items, without their token IDs, in a tree of best-fit passes until they too are nearly full.
"""

from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    lit,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from scanledger.llm.frames import store
from scanledger.llm.tasks import CachedBroadcast, batch_by_size, to_utf8
from scanledger.llm.tokenizer import TOKEN_ID_DTYPE, DocumentEncoder
from scanledger.llm.words import concat_ranges
from scanledger.operators.joins import union_all

PIECE_COLUMNS = ("doc_id", "piece", "start", "length", "ids", "sequence_id", "offset")

_PLACEMENT_SCHEMA = "sequence_id long, offset long, is_open boolean"
_INITIAL_PLACEMENT_COLUMNS = ["first_sequence", "first_offset"]


@dataclass(frozen=True)
class PackingConfig:
    """Packing settings. Sequences hold ``capacity`` tokens and are underfull below the fill ratio ``min_fill``.

    Each task packs ``leaf_bytes`` of pieces at a time. Each node of the merge tree packs about
    ``node_pieces`` pieces from ``fan_in`` child nodes.
    """

    capacity: int = 1024
    min_fill: float = 0.995
    leaf_bytes: int = 16 << 20
    node_pieces: int = 200_000
    fan_in: int = 8

    def __post_init__(self):
        if self.capacity < 1 or self.fan_in < 2:
            raise ValueError("capacity must be at least 1 and fan_in at least 2")


def best_fit_decreasing(
    sizes: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Assign items, largest first, to the fullest bin they fit in. Return each item's zero-based bin and offset."""
    bins, offsets = np.zeros((2, len(sizes)), np.int64)
    free_spaces = []
    bins_by_free_space = defaultdict(list)
    num_bins = 0
    order = np.argsort(-sizes, kind="stable")
    for item_idx, size in zip(order.tolist(), sizes[order].tolist()):
        i = bisect_left(free_spaces, size)
        if i == len(free_spaces):
            free_space = capacity
            bin_id = num_bins
            num_bins = num_bins + 1
        else:
            free_space = free_spaces[i]
            bin_id = bins_by_free_space[free_space].pop()
            if not bins_by_free_space[free_space]:
                del free_spaces[i]
        bins[item_idx], offsets[item_idx] = bin_id, capacity - free_space
        if remaining := free_space - size:
            if not bins_by_free_space[remaining]:
                insort(free_spaces, remaining)
            bins_by_free_space[remaining].append(bin_id)
    return bins, offsets


def pack_documents(
    documents: DataFrame,
    encoder: DocumentEncoder,
    packing: PackingConfig = PackingConfig(),
) -> DataFrame:
    """Tokenize and pack documents, returning one `PIECE_COLUMNS` row per piece. ``ids`` are little-endian uint32.

    A document that exceeds the capacity is split into a first piece holding the remainder, then full pieces.
    ``start`` is the piece's token offset in its document, and ``offset`` in its sequence, which has no gaps.

    Null or empty texts produce only the end token. All rows are packed, including duplicates and rows with a
    null ``doc_id``. Pieces of equal length are packed in input order. Empty input gives empty output.
    """
    texts = documents.select(col("doc_id").cast("long"), to_utf8().alias("text"))
    schema = f"doc_id long, piece int, start long, length long, ids binary, {_PLACEMENT_SCHEMA}"
    pieces = store(
        texts.mapInArrow(
            partial(
                _pack_leaves, CachedBroadcast(documents.sparkSession, encoder), packing
            ),
            schema,
        )
    )
    underfull = pieces.filter("is_open").withColumnsRenamed(
        dict(zip(("sequence_id", "offset"), _INITIAL_PLACEMENT_COLUMNS))
    )
    repacked = underfull.join(
        _merge_underfull(
            underfull.select(*_INITIAL_PLACEMENT_COLUMNS, "length"), packing
        ),
        _INITIAL_PLACEMENT_COLUMNS,
    )
    return (
        pieces.filter("NOT is_open")
        .select(*PIECE_COLUMNS)
        .union(repacked.select(*PIECE_COLUMNS))
    )


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Return one row per sequence with its ``ids``, plus per-piece ``doc_ids`` and ``lengths`` for attention masks."""
    sorted_pieces = sort_array(
        collect_list(struct("offset", "doc_id", "length", "ids"))
    )
    return (
        pieces.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .select(
            "sequence_id",
            aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
                "ids"
            ),
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.length").alias("lengths"),
        )
    )


def _split_documents(
    doc_ids: pa.Array, token_ids: np.ndarray, token_counts: np.ndarray, capacity: int
) -> pa.RecordBatch:
    piece_counts = -(-token_counts // capacity)
    doc_idx = np.repeat(np.arange(len(token_counts)), piece_counts)
    piece_idx = concat_ranges(np.zeros_like(piece_counts), piece_counts)
    end = token_counts[doc_idx] - (piece_counts[doc_idx] - 1 - piece_idx) * capacity
    length = np.minimum(end, capacity)
    byte_offsets = (np.append(0, length.cumsum()) * TOKEN_ID_DTYPE.itemsize).astype(
        np.int32
    )
    token_bytes = pa.Array.from_buffers(
        pa.binary(),
        len(length),
        [None, pa.py_buffer(byte_offsets), pa.py_buffer(token_ids)],
    )
    columns = [
        doc_ids.take(doc_idx),
        piece_idx.astype(np.int32),
        end - length,
        length,
        token_bytes,
    ]
    return pa.record_batch(columns, list(PIECE_COLUMNS[: len(columns)]))


def _pack_leaves(
    encoder: CachedBroadcast[DocumentEncoder],
    packing: PackingConfig,
    batches: Iterator[pa.RecordBatch],
) -> Iterator:
    piece_batches = (
        _split_documents(
            batch["doc_id"][rows], token_ids, token_counts, packing.capacity
        )
        for batch in batches
        for rows, token_ids, token_counts in encoder.value.encode(batch["text"])
    )
    next_id = TaskContext.get().partitionId() << 32
    for leaf_batches in batch_by_size(
        piece_batches, packing.leaf_bytes, lambda batch: batch.nbytes
    ):
        leaf = pa.Table.from_batches(leaf_batches)
        lengths = leaf["length"].to_numpy()
        bins, offsets = best_fit_decreasing(lengths, packing.capacity)
        is_open = np.bincount(bins, lengths)[bins] < packing.min_fill * packing.capacity
        yield from _with_placement(leaf, bins + next_id, offsets, is_open).to_batches()
        next_id += int(bins.max()) + 1


def _merge_underfull(pieces: DataFrame, packing: PackingConfig) -> DataFrame:
    """Merge underfull sequences, mapping each piece's initial placement to its final ``sequence_id`` and ``offset``."""
    num_nodes = pieces.count() // packing.node_pieces + 1
    pending = pieces.withColumns(
        {
            "sequence_id": col("first_sequence"),
            "offset": col("first_offset"),
            "node": pmod(xxhash64("first_sequence"), num_nodes),
        }
    )
    schema = f"first_sequence long, first_offset long, length long, node long, {_PLACEMENT_SCHEMA}"
    finalized = []
    while True:
        merged = store(
            pending.groupBy("node").applyInArrow(
                lambda node: _merge_node(node, packing), schema
            )
        )
        if num_nodes == 1:
            return union_all([*finalized, merged]).select(
                *_INITIAL_PLACEMENT_COLUMNS, "sequence_id", "offset"
            )
        finalized.append(merged.filter("NOT is_open"))
        num_nodes = -(-num_nodes // packing.fan_in)
        pending = merged.filter("is_open").withColumn("node", col("node") % num_nodes)


def _merge_node(pieces: pa.Table, packing: PackingConfig) -> pa.Table:
    pieces = pieces.sort_by(
        [(name, "ascending") for name in _INITIAL_PLACEMENT_COLUMNS]
    )
    lengths = pieces["length"].to_numpy()
    min_tokens = packing.min_fill * packing.capacity
    sequence_ids, sequence_idx = np.unique(
        pieces["sequence_id"].to_numpy(), return_inverse=True
    )
    sequence_bins, sequence_offsets = best_fit_decreasing(
        np.bincount(sequence_idx, lengths).astype(np.int64), packing.capacity
    )
    bins = sequence_bins[sequence_idx]
    offsets = sequence_offsets[sequence_idx] + pieces["offset"].to_numpy()

    # Sequences more than half full never fit together, so also try repacking underfull bins piece by piece.
    is_underfull = np.bincount(bins, lengths)[bins] < min_tokens
    underfull_bins, (new_bins, new_offsets) = np.unique(
        bins[is_underfull]
    ), best_fit_decreasing(lengths[is_underfull], packing.capacity)
    if new_bins.max(initial=-1) + 1 < len(underfull_bins):
        bins[is_underfull], offsets[is_underfull] = (
            underfull_bins[new_bins],
            new_offsets,
        )

    # Promote only as many of the emptiest bins as the parent node's size limit allows. Finalize the rest as is.
    token_counts = np.bincount(bins, lengths)
    piece_counts = np.bincount(bins)
    sorted_bins = np.argsort(token_counts, kind="stable")
    fits_in_parent = (
        piece_counts[sorted_bins].cumsum() * packing.fan_in <= packing.node_pieces
    )
    promoted_bins = sorted_bins[
        fits_in_parent & (token_counts[sorted_bins] < min_tokens)
    ]
    return _with_placement(
        pieces.select([*_INITIAL_PLACEMENT_COLUMNS, "length", "node"]),
        sequence_ids[bins],
        offsets,
        np.isin(bins, promoted_bins),
    )


def _with_placement(
    pieces: pa.Table, sequence_ids: np.ndarray, offsets: np.ndarray, is_open: np.ndarray
) -> pa.Table:
    names = [*pieces.column_names, "sequence_id", "offset", "is_open"]
    return pa.table([*pieces.columns, sequence_ids, offsets, is_open], names)
