"""Persist OCR results incrementally, since they are too expensive to recompute after an interruption."""

import time
import uuid
from collections.abc import Iterator
from functools import partial

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from scanledger.operators.ocr import OCR_RESULT_SCHEMA, Recognizer, recognize_batch
from scanledger.sources.filesystem import Files, resolve_task_filesystem

_VERSION_COLUMNS = ["doc_id", "modified_at"]
_MAX_BUFFERED_DOCUMENTS = 5000


class OcrJournal:
    """A directory to which each task flushes its OCR results periodically, on completion and on failure."""

    def __init__(self, spark: SparkSession, folder: str, save_every_seconds: float):
        self._spark = spark
        self._folder = folder
        self._interval = save_every_seconds
        Files(spark).make_folder(folder)

    def recognize(self, scans_df: DataFrame, recognizer: Recognizer) -> None:
        """Run OCR on rows of ``object_key``, ``modified_at`` and ``content``, appending the results to the journal."""
        process_partition = partial(
            _recognize_and_journal,
            *resolve_task_filesystem(self._spark, self._folder),
            recognizer,
            self._interval,
        )
        documents_df = scans_df.withColumnRenamed("object_key", "doc_id").select(
            *_VERSION_COLUMNS, "content"
        )
        documents_df.mapInArrow(process_partition, "doc_id string").write.save(
            format="noop", mode="append"
        )

    def versions(self) -> DataFrame:
        """Return ``object_key`` and ``modified_at`` for each journal entry."""
        return (
            self._entries()
            .select(*_VERSION_COLUMNS)
            .withColumnRenamed("doc_id", "object_key")
        )

    def documents(self) -> DataFrame:
        """Return the saved documents, deduplicated by version because task retries may write them twice."""
        return self._entries().dropDuplicates(_VERSION_COLUMNS)

    def _entries(self) -> DataFrame:
        schema = f"doc_id string, modified_at timestamp_ntz, {OCR_RESULT_SCHEMA}"
        return self._spark.read.schema(schema).parquet(self._folder)


def _recognize_and_journal(
    store: fs.FileSystem,
    folder: str,
    recognizer: Recognizer,
    interval: float,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    buffer, last_flush_time = [], time.monotonic()
    try:
        for batch in batches:
            for i in range(len(batch)):
                buffer.append(recognize_batch(recognizer, batch.take([i])))
                if (
                    len(buffer) >= _MAX_BUFFERED_DOCUMENTS
                    or time.monotonic() - last_flush_time >= interval
                ):
                    _write_journal_file(store, folder, buffer)
                    buffer, last_flush_time = [], time.monotonic()
            yield batch.select(["doc_id"])
    finally:
        if buffer:
            _write_journal_file(store, folder, buffer)


def _write_journal_file(
    store: fs.FileSystem, folder: str, documents: list[pa.RecordBatch]
) -> None:
    # Spark ignores underscore-prefixed files, so the file stays hidden until it is renamed.
    file_name = f"{uuid.uuid4().hex}.parquet"
    pq.write_table(
        pa.Table.from_batches(documents).combine_chunks(),
        f"{folder}/_{file_name}",
        filesystem=store,
    )
    store.move(f"{folder}/_{file_name}", f"{folder}/{file_name}")
