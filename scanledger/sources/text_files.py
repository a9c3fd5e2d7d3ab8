"""Parallel, order-preserving readers for OCR dumps and other text files.

A ``path`` is a file or a folder. Folders are read recursively regardless of file names, skipping only
writers' marker and temporary files. Compressed files are detected by extension and read by one task each.
"""

import posixpath
from codecs import BOM_UTF8
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    concat,
    explode,
    lit,
    monotonically_increasing_id,
    regexp_replace,
    sequence,
    sort_array,
    struct,
    substr,
    when,
)

from scanledger.functions.text import java_pattern, normalize_line_endings
from scanledger.operators.pages import (
    MARKER_PATTERN,
    format_dump_block,
    assign_document_blocks,
    read_block,
    split_pages,
)
from scanledger.operators.ranking import running_totals
from scanledger.sources.documents import filter_data_files, fetch_objects, list_objects
from scanledger.sources.filesystem import Files, resolve_task_filesystem
from scanledger.workspace import stage

# Dumps up to this size are read as a single value, so their pages can be numbered without a shuffle.
WHOLE_DUMP_BYTES = 32 << 20
# Input split size for all other files.
SPLIT_BYTES = 32 << 20

_MARKER_START = "===== "
_ROW_NUMBER_BITS = 33
_READ_BYTES = 4 << 20
_COMPRESSED = r"\.(?:gz|bz2|zst|lz4)\z"


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the files under ``path`` as one row per line: ``file_name``, 1-based ``line_no`` and ``line``.

    Lines end at LF or CRLF. A lone CR is part of its line.
    """
    return _read_numbered_records(*_list_path(spark, path), "\n").select(
        col("source").alias("file_name"),
        col("record_no").cast("int").alias("line_no"),
        regexp_replace("value", r"\r\z", "").alias("line"),
    )


def read_whole_dumps(spark: SparkSession, path: str) -> DataFrame:
    """Read the files under ``path`` as one row per file: ``source``, ``written_at`` and ``content``."""
    return fetch_dumps(*_list_path(spark, path))


def fetch_dumps(listing: DataFrame, root: str) -> DataFrame:
    """Read the files in ``listing`` as one row per dump."""
    return _with_source(
        fetch_objects(listing, root, compression="detect"), root
    ).select("source", "written_at", col("content").cast("string"))


def read_text_dump(
    spark: SparkSession, path: str, whole_bytes: int = WHOLE_DUMP_BYTES
) -> DataFrame:
    """Read the dumps under ``path`` into a page table. Dumps larger than ``whole_bytes`` are split across tasks."""
    return fetch_pages(*_list_path(spark, path), whole_bytes)


def fetch_pages(
    listing: DataFrame, root: str, whole_bytes: int = WHOLE_DUMP_BYTES
) -> DataFrame:
    """Read the dumps in ``listing`` into a page table."""
    is_large = col("size") > whole_bytes
    pages = split_pages(fetch_dumps(listing.filter(~is_large), root))
    if listing.filter(is_large).isEmpty():
        return pages
    return pages.unionByName(
        _assemble_pages(
            _read_numbered_records(listing.filter(is_large), root, f"\n{_MARKER_START}")
        )
    )


def write_text_dump(pages: DataFrame, folder: str, in_order: bool = False) -> None:
    """Overwrite ``folder`` with dump files, with pages grouped by document and sorted by page number.

    Set ``in_order`` to skip the shuffle if pages are already ordered, as when taken directly from whole documents.
    """
    block = format_dump_block(col("doc_id"), col("page_no"), col("text"))
    # The LF that Spark writes after each row serves as the leading LF of the next block.
    is_first_row = (
        monotonically_increasing_id().bitwiseAND((1 << _ROW_NUMBER_BITS) - 1) == 0
    )
    ordered = (
        pages
        if in_order
        else pages.repartition("doc_id").sortWithinPartitions("doc_id", "page_no")
    )
    ordered.select(
        when(is_first_row, block).otherwise(substr(block, lit(2)))
    ).write.mode("overwrite").text(folder)


def _list_path(spark: SparkSession, path: str) -> tuple[DataFrame, str]:
    """Return the listing of a file or folder, and the root that its object keys are relative to."""
    fs_client = Files(spark)
    if fs_client.is_folder(path):
        return filter_data_files(list_objects(spark, path)), path
    if not fs_client.exists(path):
        raise FileNotFoundError(path)
    root, name = posixpath.split(fs_client.qualified(path))
    return list_objects(spark, root, name).filter(col("object_key") == name), root


def _with_source(rows: DataFrame, root: str) -> DataFrame:
    source = concat(lit(f"{Files(rows.sparkSession).qualified(root)}/"), "object_key")
    return rows.withColumns({"source": source, "written_at": col("modified_at")})


def _read_numbered_records(listing: DataFrame, root: str, separator: str) -> DataFrame:
    """Read delimited records. ``record_no`` is the position in a split plus the record count of earlier splits."""
    spark = listing.sparkSession
    is_compressed = col("object_key").rlike(_COMPRESSED)
    split_starts = sequence(
        lit(0), when(is_compressed, 0).otherwise(col("size") - 1), lit(SPLIT_BYTES)
    )
    splits = listing.filter("size > 0").withColumn("split", explode(split_starts))
    splits = splits.withColumn("length", when(~is_compressed, SPLIT_BYTES))
    num_partitions = max(
        spark.sparkContext.defaultParallelism,
        (listing.agg(F.sum("size")).first()[0] or 0) // SPLIT_BYTES,
    )
    records = stage(
        splits.repartition(num_partitions).mapInArrow(
            partial(
                _read_splits, *resolve_task_filesystem(spark, root), separator.encode()
            ),
            "object_key string, modified_at timestamp_ntz, split bigint, place bigint, value binary",
        )
    )
    preceding_count = F.sum("count").over(
        Window.partitionBy("object_key").orderBy("split")
    ) - col("count")
    record_offsets = (
        records.groupBy("object_key", "split")
        .count()
        .withColumn("earlier", preceding_count)
    )
    return _with_source(
        records.join(record_offsets, ["object_key", "split"]), root
    ).select(
        "source",
        "written_at",
        (col("earlier") + col("place")).alias("record_no"),
        col("value").cast("string"),
    )


def _read_splits(
    store: fs.FileSystem, base: str, separator: bytes, batches: Iterator
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for index, split in enumerate(batch.to_pylist()):
            path = f"{base}/{split['object_key']}"
            start = split["split"]
            records_read = 0
            with (
                store.open_input_file(path) if start else store.open_input_stream(path)
            ) as stream:
                if start:
                    stream.seek(start)
                for values in _read_split_records(
                    stream, separator, start == 0, split["length"]
                ):
                    rows = batch.select(["object_key", "modified_at", "split"]).take(
                        np.full(len(values), index)
                    )
                    rows = rows.append_column(
                        "place", pa.array(np.arange(len(values)) + records_read + 1)
                    )
                    yield rows.append_column("value", pa.array(values, pa.binary()))
                    records_read += len(values)


def _read_split_records(
    stream: pa.NativeFile, separator: bytes, is_first_split: bool, length: int | None
) -> Iterator[list]:
    """Yield batches of records whose leading separator starts within ``length`` bytes.

    The first split also yields the file's first record, which has no leading separator.
    """
    buffer, position = b"", 0
    while length is None or position - len(separator) < length:
        chunk = stream.read(max(_READ_BYTES, len(buffer)))
        *records, buffer = (
            (buffer + chunk).split(separator)
            if chunk
            else (buffer, b"") if buffer else (b"",)
        )
        split_records = []
        for record in records:
            if position == 0:
                split_records += (
                    [record.removeprefix(BOM_UTF8)] if is_first_split else []
                )
            elif length is None or position - len(separator) < length:
                split_records.append(record)
            position += len(record) + len(separator)
        yield split_records
        has_no_record_start = (
            position == 0
            and not is_first_split
            and len(buffer) >= length + len(separator)
        )
        if not chunk or has_no_record_start:
            return


def _assemble_pages(records: DataFrame) -> DataFrame:
    """Reassemble pages from a dump split at every line with the marker prefix, including false positives."""
    restored = when(col("record_no") == 1, col("value")).otherwise(
        concat(lit(_MARKER_START), "value")
    )
    fragments = records.select(
        "source",
        "written_at",
        "record_no",
        normalize_line_endings(concat(restored, lit("\n"))).alias("piece"),
    )
    starts_with_marker = (
        col("piece").rlike(java_pattern(rf"\A{MARKER_PATTERN}\n")).cast("int")
    )
    sorted_fragments = sort_array(collect_list(struct("record_no", "piece")))
    blocks = (
        running_totals(
            fragments, ["record_no"], {"block_no": starts_with_marker}, by=["source"]
        )
        .filter("block_no > 0")
        .groupBy("source", "written_at", col("block_no").cast("int").alias("block_no"))
        .agg(array_join(sorted_fragments["piece"], "").alias("block"))
        .withColumn("page", read_block(col("block")))
    )
    return assign_document_blocks(
        stage(blocks.select("source", "written_at", "block_no", "page.*"))
    )
