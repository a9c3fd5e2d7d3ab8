"""Compressed storage for a tokenized corpus, with random access to any token.

Token ids are concatenated in ascending ``doc_id`` order across shards of bounded size. Each shard ranks
its token ids by frequency and stores the ranks as directly addressable codes (DAC), using about
11 bits per token. The file layout is little-endian, with sizes in bytes:

    header: "TOKENDAC", document count, distinct token id count (8 each)
    per document: doc_id (8), null flag (1), end offset in tokens (8)
    per rank: token id (4)
    the encoded ranks, as described in `scanledger.llm.dac`
"""

import struct
from collections.abc import Iterator
from functools import cached_property, partial
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, sequence, shiftright

from scanledger.llm import dac
from scanledger.llm.frames import DOCUMENT_KEY, keyed_texts, store
from scanledger.llm.shards import (
    ShardFolder,
    read_partitioned_manifest,
    create_shard_folder,
    read_manifest,
    write_manifest,
)
from scanledger.llm.tasks import CachedBroadcast, batch_by_size, to_utf8
from scanledger.llm.tokenizer import TOKEN_ID_DTYPE, DocumentEncoder
from scanledger.operators.ranking import running_totals

SHARD_TOKENS = 1 << 22

_MAGIC = b"TOKENDAC"
_HEADER_FORMAT = "<8sQQ"
_HEADER_BYTES = struct.calcsize(_HEADER_FORMAT)
_DOCUMENT_DTYPE = np.dtype([("doc_id", "<i8"), ("is_null", "?"), ("end", "<i8")])
_TOKENS_PER_READ = 1 << 19
_POSITION_RANGE_BITS = 20


class ShardReader:
    """Reader for a single open shard file in a token store."""

    def __init__(self, file: pa.NativeFile):
        self._read = file.read_at
        magic, self._n_documents, self._n_ids = struct.unpack(
            _HEADER_FORMAT, self._read(_HEADER_BYTES, 0)
        )
        if magic != _MAGIC:
            raise ValueError("This file is not a token shard")
        self._ids_at = _HEADER_BYTES + self._n_documents * _DOCUMENT_DTYPE.itemsize
        self._ranks = dac.DacReader(
            self._read, self._ids_at + self._n_ids * TOKEN_ID_DTYPE.itemsize
        )

    def documents(self) -> np.ndarray:
        """Read the shard's document index."""
        return np.frombuffer(
            self._read(self._n_documents * _DOCUMENT_DTYPE.itemsize, _HEADER_BYTES),
            _DOCUMENT_DTYPE,
        )

    def tokens(self, start: int, end: int) -> np.ndarray:
        """Read the token ids in ``[start, end)``, with offsets relative to the shard."""
        return self._id_of_rank.take(self._ranks.values(start, end))

    @cached_property
    def _id_of_rank(self) -> np.ndarray:
        return np.frombuffer(
            self._read(self._n_ids * TOKEN_ID_DTYPE.itemsize, self._ids_at),
            TOKEN_ID_DTYPE,
        )


def write_tokens(
    documents: DataFrame,
    folder: str,
    encoder: DocumentEncoder,
    shard_tokens: int = SHARD_TOKENS,
) -> DataFrame:
    """Write a new token store and return its manifest: ``file``, ``start``, ``n_tokens`` and ``n_documents``.

    A null or empty text is encoded as just the end token, and a document is never split across shards.
    Every row is written: null ids sort first, and rows with the same id are ordered by text hash.
    Empty input produces a store with no shards.
    """
    shards = create_shard_folder(documents.sparkSession, folder)
    sorted_texts = (
        keyed_texts(documents)
        .repartitionByRange(*DOCUMENT_KEY)
        .sortWithinPartitions(*DOCUMENT_KEY)
    )
    shard_metadata = sorted_texts.select("doc_id", to_utf8().alias("text")).mapInArrow(
        partial(
            _write_shards,
            shards,
            CachedBroadcast(documents.sparkSession, encoder),
            shard_tokens,
        ),
        "file string, place long, n_tokens long, n_documents long",
    )
    shard_offsets = running_totals(
        store(shard_metadata), ["place"], {"end": col("n_tokens")}
    )
    start = (col("end") - col("n_tokens")).alias("start")
    return write_manifest(
        shard_offsets.select("file", start, "n_tokens", "n_documents"), folder
    )


def read_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Read one row per document: ``doc_id``, ``start`` (global token offset), ``n_tokens`` and little-endian 32-bit ``ids``."""
    read_partition = partial(_read_shards, ShardFolder(spark, folder))
    return read_partitioned_manifest(spark, folder).mapInArrow(
        read_partition, "doc_id long, start long, n_tokens long, ids binary"
    )


def lookup_tokens(positions: DataFrame, folder: str) -> DataFrame:
    """Look up the ``token`` at each ``position`` in the store by random access. Out-of-range positions are dropped."""
    spark = positions.sparkSession
    end = col("start") + col("n_tokens")
    range_bins = sequence(
        shiftright("start", _POSITION_RANGE_BITS),
        shiftright(end - 1, _POSITION_RANGE_BITS),
    )
    files = read_manifest(spark, folder).withColumn("stretch", explode(range_bins))
    lookups = positions.select(col("position").cast("long"))
    lookups = lookups.withColumn(
        "stretch", shiftright("position", _POSITION_RANGE_BITS)
    )
    matched = lookups.join(files, "stretch").filter(
        col("position").between(col("start"), end - 1)
    )
    fetch_partition = partial(_fetch_tokens, ShardFolder(spark, folder))
    return matched.sortWithinPartitions("position").mapInArrow(
        fetch_partition, "position long, token long"
    )


def _write_shards(
    shards: ShardFolder,
    encoder: CachedBroadcast[DocumentEncoder],
    limit: int,
    batches: Iterator,
) -> Iterator:
    encoded = (
        (batch["doc_id"][row_slice].to_pylist(), ids, counts)
        for batch in batches
        for row_slice, ids, counts in encoder.value.encode(batch["text"])
    )
    first_ordinal = TaskContext.get().partitionId() << 32
    for ordinal, chunks in enumerate(
        batch_by_size(encoded, limit, lambda chunk: len(chunk[1])), first_ordinal
    ):
        doc_ids, ids, counts = zip(*chunks)
        doc_ids = pa.chunked_array(doc_ids, pa.int64())
        end_offsets = np.concatenate(counts).cumsum()
        doc_index = np.rec.fromarrays(
            [
                doc_ids.fill_null(0).to_numpy(),
                doc_ids.is_null().to_numpy(),
                end_offsets,
            ],
            _DOCUMENT_DTYPE,
        )
        ids_by_rank, ranks = _rank_by_frequency(ids)
        name, stream = shards.create(".dac")
        with stream:
            stream.write(
                struct.pack(_HEADER_FORMAT, _MAGIC, len(doc_index), len(ids_by_rank))
                + doc_index.tobytes()
                + ids_by_rank.tobytes()
            )
            stream.write(dac.encode(ranks))
        yield pa.record_batch(
            {
                "file": [name],
                "place": [ordinal],
                "n_tokens": [len(ranks)],
                "n_documents": [len(doc_index)],
            }
        )


def _rank_by_frequency(chunks: tuple[np.ndarray, ...]) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct token ids in descending frequency order, and each token's rank in that order."""
    vocab_size = max(int(ids.max()) for ids in chunks) + 1
    frequency = sum(np.bincount(ids, minlength=vocab_size) for ids in chunks)
    ids_by_rank = np.argsort(-frequency, kind="stable")
    ranks_by_id = np.argsort(ids_by_rank).astype(np.uint32)
    return ids_by_rank[: np.count_nonzero(frequency)].astype(
        TOKEN_ID_DTYPE
    ), np.concatenate([ranks_by_id.take(ids) for ids in chunks])


def _read_shards(
    shards: ShardFolder, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for entry in (entry for batch in batches for entry in batch.to_pylist()):
        with shards.open(entry["file"]) as file:
            shard = ShardReader(file)
            doc_index, start = shard.documents(), 0
            for chunk in np.split(
                doc_index,
                np.flatnonzero(np.diff(doc_index["end"] // _TOKENS_PER_READ)) + 1,
            ):
                token_offsets = np.append(start, chunk["end"])
                byte_offsets = (
                    (token_offsets - start) * TOKEN_ID_DTYPE.itemsize
                ).astype(np.int32)
                buffers = [
                    None,
                    pa.py_buffer(byte_offsets),
                    pa.py_buffer(shard.tokens(start, int(token_offsets[-1]))),
                ]
                yield pa.record_batch(
                    {
                        "doc_id": pa.array(
                            chunk["doc_id"].copy(), mask=chunk["is_null"].copy()
                        ),
                        "start": entry["start"] + token_offsets[:-1],
                        "n_tokens": np.diff(token_offsets),
                        "ids": pa.Array.from_buffers(pa.binary(), len(chunk), buffers),
                    }
                )
                start = int(token_offsets[-1])


def _fetch_tokens(
    shards: ShardFolder, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        tokens = []
        for name, lookups in groupby(batch.to_pylist(), lambda row: row["file"]):
            with shards.open(name) as file:
                shard, offsets = ShardReader(file), (
                    row["position"] - row["start"] for row in lookups
                )
                tokens += [
                    int(shard.tokens(offset, offset + 1)[0]) for offset in offsets
                ]
        yield pa.record_batch(
            {"position": batch["position"], "token": pa.array(tokens, pa.int64())}
        )
