"""Concatenate part files of any size into one file without routing the data through a single process.

On a shared file system, tasks copy blocks to their offsets in the output file. On S3, tasks split the
parts into fixed-size blocks that are merged by a multipart upload. HDFS and similar stores concatenate
the parts natively. In each case the merged file replaces the target atomically.
"""

import os
import posixpath
from collections.abc import Callable, Iterator, Mapping
from functools import partial
from typing import BinaryIO

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import SparkSession

from scanledger.sources.filesystem import S3_SCHEMES, Files, resolve_task_filesystem
from scanledger.sources.s3 import MAX_PARTS, S3

# Ordered mapping of path to size. The files must be non-empty and in the same temporary directory.
Parts = Mapping[str, int]

# Number of bytes copied per task.
BLOCK_BYTES = 128 << 20

_BUFFER_BYTES = 4 << 20


def get_assembler(spark: SparkSession, path: str) -> Callable[[Parts, str], None]:
    """Return the ``(parts, target)`` concatenation function for the file system of ``path``."""
    files = Files(spark)
    if files.scheme(path) == "file":
        return partial(_write_at_offsets, spark)
    if files.scheme(path) in S3_SCHEMES:
        return partial(join_in_s3, spark)
    if files.joins_in_place(path):
        return partial(relink, files)
    raise ValueError(
        f"The store of {path} cannot make one file of parts; export a folder of parts to it instead"
    )


def relink(files: Files, parts: Parts, target: str) -> None:
    """Merge the parts with the native concat operation of a file system such as HDFS."""
    merged_path = f"{_get_parts_folder(parts)}/whole"
    files.concatenate(list(parts), merged_path)
    files.replace(merged_path, target)


def join_in_s3(spark: SparkSession, parts: Parts, target: str) -> None:
    """Split the parts into blocks sized for an S3 multipart upload and merge them server-side."""
    store, folder = resolve_task_filesystem(spark, _get_parts_folder(parts))
    block_bytes = max(BLOCK_BYTES, -(-sum(parts.values()) // MAX_PARTS))

    def write_block(block_index: int, copy_to: Callable[[BinaryIO], None]) -> None:
        # Closing a stream commits the object even after an error, so use a temporary key until the block is complete.
        attempt_path = f"{folder}/attempt-{os.urandom(16).hex()}"
        with store.open_output_stream(attempt_path) as stream:
            copy_to(stream)
        store.copy_file(attempt_path, f"{folder}/block-{block_index}")

    block_paths = [
        f"{folder}/block-{i}"
        for i in range(_copy_blocks(spark, parts, block_bytes, write_block))
    ]
    S3.of(spark).join(block_paths, resolve_task_filesystem(spark, target)[1])


def _write_at_offsets(spark: SparkSession, parts: Parts, target: str) -> None:
    merged_path = f"{_get_parts_folder(parts)}/whole"
    block_bytes = BLOCK_BYTES
    _, local_path = resolve_task_filesystem(spark, merged_path)
    with open(local_path, "wb") as file:
        file.truncate(sum(parts.values()))

    def write_block(block_index: int, copy_to: Callable[[BinaryIO], None]) -> None:
        # Task retries are idempotent: they write the same bytes at the same offset.
        with open(local_path, "r+b") as stream:
            stream.seek(block_index * block_bytes)
            copy_to(stream)

    _copy_blocks(spark, parts, block_bytes, write_block)
    Files(spark).replace(merged_path, target)


def _copy_blocks(
    spark: SparkSession, parts: Parts, block_bytes: int, write: Callable
) -> int:
    """Run one copy task per block of the concatenated parts and return the number of blocks."""
    store, folder = resolve_task_filesystem(spark, _get_parts_folder(parts))
    part_sizes = {
        f"{folder}/{posixpath.basename(path)}": size for path, size in parts.items()
    }
    num_blocks = -(-sum(part_sizes.values()) // block_bytes)

    def copy_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in batch["id"].to_pylist():
                write(
                    i,
                    partial(
                        _copy_range,
                        store,
                        part_sizes,
                        i * block_bytes,
                        (i + 1) * block_bytes,
                    ),
                )
            yield batch

    spark.range(num_blocks, numPartitions=num_blocks).mapInArrow(
        copy_partition, "id long"
    ).write.save(format="noop", mode="append")
    return num_blocks


def _copy_range(
    store: fs.FileSystem, parts: Parts, start: int, end: int, target: BinaryIO
) -> None:
    for path, size in parts.items():
        if start < size and end > 0:
            with store.open_input_file(path) as part:
                for offset in range(max(start, 0), min(end, size), _BUFFER_BYTES):
                    target.write(part.read_at(min(_BUFFER_BYTES, end - offset), offset))
        start, end = start - size, end - size


def _get_parts_folder(parts: Parts) -> str:
    return posixpath.dirname(next(iter(parts)))
