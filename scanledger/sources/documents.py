"""Read files from a directory or bucket as rows of ``object_key``, ``modified_at`` and ``content``.

Spark's file sources silently skip empty files and names that start with an underscore, and keep the
full listing on the driver. A document store has both kinds of file and hundreds of millions of objects,
so this module lists and fetches them on the executors.
"""

import os
import posixpath
from collections.abc import Callable, Iterator
from datetime import datetime, timezone
from functools import partial
from itertools import batched

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, substr

from scanledger.operators.joins import union_all
from scanledger.operators.ocr import select_documents
from scanledger.sources.filesystem import S3_SCHEMES, Files, resolve_task_filesystem
from scanledger.sources.s3 import S3
from scanledger.workspace import stage

LISTING_SCHEMA = "object_key string, modified_at timestamp_ntz, size bigint"

_LISTING_BATCH_ROWS = 10_000
_FETCH_BATCH_BYTES = 32 << 20
_FETCH_TASK_BYTES = 128 << 20

_ENTRY_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "is_folder": pa.bool_(),
        "modified_at": pa.timestamp("us"),
        "size": pa.int64(),
    }
)

# Marker files, checksums and temporary directories that Spark, Hadoop and this library write next to data files.
_NON_DATA_FILE_PATTERN = (
    r"(?:\A|/)(?:(?:_SUCCESS|\.[^/]*\.crc|[^/]*\._COPYING_)\z"
    r"|(?:_temporary|_spark_metadata|_(?:unfinished|replaced)-[0-9a-f]{32})/)"
)


def read_documents(
    spark: SparkSession,
    root: str,
    prefix: str = "",
    suffix: str = ".pdf",
    ignore_case: bool = True,
) -> DataFrame:
    """Read the objects under ``root`` that match the key prefix and suffix. Only matches are downloaded."""
    return fetch_objects(
        select_documents(
            list_objects(spark, root, prefix), prefix, suffix, ignore_case
        ),
        root,
    )


def list_objects(spark: SparkSession, root: str, prefix: str = "") -> DataFrame:
    """Recursively list files whose key (path relative to ``root``) starts with ``prefix``, as `LISTING_SCHEMA` rows.

    Directories outside the prefix are skipped, and those at each depth are listed in parallel. Local
    and S3 listings are streamed, so all the files may be in a single flat directory.
    """
    store, base = resolve_task_filesystem(spark, root)
    scheme = Files(spark).scheme(root)
    listers = {
        "file": _list_local_entries,
        **dict.fromkeys(S3_SCHEMES, S3.of(spark).entries),
    }
    list_entries = listers.get(scheme, partial(_list_store_entries, store))

    start_dir, stem = posixpath.split(f"{base}/{prefix}")
    folders_df = spark.range(1, numPartitions=1).select(lit(start_dir).alias("path"))
    level_dfs = []
    while not level_dfs or not folders_df.isEmpty():
        schema = (
            "path string, is_folder boolean, modified_at timestamp_ntz, size bigint"
        )
        level_dfs.append(
            stage(
                folders_df.mapInArrow(
                    partial(_list_folders, list_entries, stem), schema
                )
            )
        )
        folders_df = (
            level_dfs[-1]
            .filter("is_folder")
            .select("path")
            .repartition(spark.sparkContext.defaultParallelism)
        )
        stem = ""
    object_key = substr("path", lit(len(base) + 2)).alias("object_key")
    return (
        union_all(level_dfs)
        .filter("NOT is_folder")
        .select(object_key, "modified_at", "size")
    )


def filter_data_files(listing_df: DataFrame) -> DataFrame:
    """Remove writers' metadata and temporary files from a listing. All other files are kept."""
    return listing_df.filter(~col("object_key").rlike(_NON_DATA_FILE_PATTERN))


def fetch_objects(
    listing_df: DataFrame, root: str, compression: str | None = None
) -> DataFrame:
    """Download the objects in a batch or streaming listing. For a batch, the task count scales with total size.

    Content is returned as is, or decompressed according to the file extension if ``compression`` is "detect".
    """
    spark = listing_df.sparkSession
    total_bytes = (
        0 if listing_df.isStreaming else listing_df.agg(F.sum("size")).first()[0] or 0
    )
    num_partitions = max(
        spark.sparkContext.defaultParallelism, total_bytes // _FETCH_TASK_BYTES
    )
    return listing_df.repartition(num_partitions, "object_key").mapInArrow(
        partial(_fetch_batches, *resolve_task_filesystem(spark, root), compression),
        "object_key string, modified_at timestamp_ntz, content binary",
    )


def _list_local_entries(folder: str, stem: str) -> Iterator[dict]:
    if not os.path.isdir(folder):
        return
    with os.scandir(folder) as entries:
        for entry in entries:
            if entry.name.startswith(stem) and (entry.is_file() or entry.is_dir()):
                status = entry.stat()
                mtime = datetime.fromtimestamp(status.st_mtime, timezone.utc)
                yield {
                    "path": entry.path,
                    "is_folder": entry.is_dir(),
                    "modified_at": mtime,
                    "size": status.st_size,
                }


def _list_store_entries(store: fs.FileSystem, folder: str, stem: str) -> Iterator[dict]:
    for entry in store.get_file_info(fs.FileSelector(folder, allow_not_found=True)):
        if entry.base_name.startswith(stem) and entry.type in (
            fs.FileType.File,
            fs.FileType.Directory,
        ):
            yield {
                "path": entry.path,
                "is_folder": not entry.is_file,
                "modified_at": entry.mtime,
                "size": entry.size,
            }


def _list_folders(
    entries_of: Callable, stem: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    entries = (
        entry
        for batch in batches
        for folder in batch["path"].to_pylist()
        for entry in entries_of(folder, stem)
    )
    for entry_batch in batched(entries, _LISTING_BATCH_ROWS):
        yield pa.RecordBatch.from_pylist(entry_batch, _ENTRY_SCHEMA)


def _fetch_batches(
    store: fs.FileSystem, base: str, compression: str | None, batches: Iterator
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        contents, buffered_bytes = [], 0
        for num_fetched, key in enumerate(batch["object_key"].to_pylist(), start=1):
            with store.open_input_stream(f"{base}/{key}", compression) as stream:
                contents.append(stream.read())
            buffered_bytes += len(contents[-1])
            if buffered_bytes >= _FETCH_BATCH_BYTES or num_fetched == len(batch):
                metadata = batch.select(["object_key", "modified_at"])[
                    num_fetched - len(contents) : num_fetched
                ]
                yield metadata.append_column("content", pa.array(contents, pa.binary()))
                contents, buffered_bytes = [], 0
