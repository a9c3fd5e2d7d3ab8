"""Run a caller-supplied OCR recognizer on scanned documents and reassemble pages into documents."""

from collections.abc import Callable, Iterable, Mapping
from functools import partial
from typing import Literal

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_size,
    assert_true,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    count_if,
    lit,
    lower,
    posexplode_outer,
    regexp_extract,
    sort_array,
    struct,
    when,
    zeroifnull,
)

# Takes a document's bytes and returns the text of each page. Any exception fails the whole document.
Recognizer = Callable[..., Iterable[str]]
# Keyword arguments for a recognizer, such as its language.
Settings = Mapping[str, object] | None
FailurePolicy = Literal["skip", "keep", "fail"]

# Prepended to the recognizer's error message to form a failed document's placeholder text.
FAILURE_PREFIX = "Erreur: "

OCR_RESULT_SCHEMA = "pages array<string>, error string"


class RecognizerUnavailable(RuntimeError):
    """Raised when the OCR engine cannot run. Aborts the job instead of failing every document in turn."""


def format_error_or_raise(error: Exception) -> str:
    """Return the error message to record for a document, re-raising environment errors."""
    if isinstance(error, RecognizerUnavailable | ImportError | MemoryError):
        raise error
    return str(error) or type(error).__name__


def read_text_pages(content: bytes) -> list[str]:
    """Decode UTF-8 content and split it into pages on form feeds. This is the recognizer for plain text."""
    try:
        text = content.decode("utf-8")
    except UnicodeDecodeError:
        text = ""
    if not text:
        raise ValueError("unreadable")
    return text.split("\f")


def select_documents(
    files: DataFrame, prefix: str = "", suffix: str = ".pdf", ignore_case: bool = True
) -> DataFrame:
    """Filter objects by key prefix and suffix. The suffix match is case-insensitive by default."""
    key = col("object_key")
    has_suffix = (
        lower(key).endswith(suffix.lower()) if ignore_case else key.endswith(suffix)
    )
    return files.filter(key.startswith(prefix) & has_suffix)


def recognize_documents(
    files: DataFrame,
    recognizer: Recognizer = read_text_pages,
    settings: Settings = None,
) -> DataFrame:
    """Run OCR and return one row per document, with its ``doc_id`` and either its ``pages`` or an ``error``.

    ``settings`` are passed to the recognizer as keyword arguments. Columns other than ``content`` are preserved.
    OCR runs in the tasks that read the documents, so their bytes are never shuffled.
    """
    documents = files.withColumnRenamed("object_key", "doc_id")
    recognize = partial(recognize_batch, partial(recognizer, **(settings or {})))
    output_schema = f"{documents.drop('content').schema.toDDL()}, {OCR_RESULT_SCHEMA}"
    return documents.mapInArrow(lambda batches: map(recognize, batches), output_schema)


def recognize_batch(recognizer: Recognizer, batch: pa.RecordBatch) -> pa.RecordBatch:
    """Run OCR on an Arrow batch, replacing ``content`` with the `OCR_RESULT_SCHEMA` columns."""
    results = [
        _try_recognize(recognizer, content.as_py()) for content in batch["content"]
    ]
    pages = pa.array([texts for texts, _ in results], pa.list_(pa.string()))
    errors = pa.array([error for _, error in results], pa.string())
    return (
        batch.drop_columns("content")
        .append_column("pages", pages)
        .append_column("error", errors)
    )


def explode_pages(documents: DataFrame) -> DataFrame:
    """Explode recognized documents, in page order, into rows of 1-based ``page_no``, ``page_count`` and ``text``.

    A failed document produces a single row with ``page_no`` 0, its ``error`` and no text.
    """
    page_count = zeroifnull(array_size("pages")).alias("page_count")
    other_columns = documents.drop("pages", "error").columns
    pages = documents.select(*other_columns, "error", page_count, "pages")
    pages = pages.select(
        *other_columns,
        "error",
        "page_count",
        posexplode_outer("pages").alias("at", "text"),
    )
    return pages.select(
        *other_columns,
        zeroifnull(col("at") + 1).alias("page_no"),
        "page_count",
        "text",
        "error",
    )


def concat_document_pages(documents: DataFrame, separator: str) -> DataFrame:
    """Concatenate each recognized document's pages, matching `assemble_documents` output without a shuffle."""
    return documents.select(
        "doc_id",
        array_join("pages", separator, null_replacement="").alias("text"),
        "error",
    )


def recognize_pages(
    files: DataFrame,
    recognizer: Recognizer = read_text_pages,
    settings: Settings = None,
) -> DataFrame:
    """Run `recognize_documents`, then `explode_pages`, to return one row per page."""
    return explode_pages(recognize_documents(files, recognizer, settings))


def handle_failures(pages: DataFrame, policy: FailurePolicy) -> DataFrame:
    """Apply a failure policy: ``skip`` failed documents, ``keep`` them with the error as text, or ``fail`` the job."""
    error = col("error")
    if policy == "skip":
        return pages.filter(error.isNull())
    if policy == "keep":
        return pages.withColumn("text", coalesce(format_failure_text(error), "text"))
    if policy == "fail":
        message = concat(lit("Could not recognize "), "doc_id", lit(": "), error)
        return pages.filter(assert_true(error.isNull(), message).isNull())
    raise ValueError(f"Unknown policy {policy!r}; choose 'skip', 'keep' or 'fail'")


def format_failure_text(error: Column) -> Column:
    """Return the placeholder text for a failed document, or null if there is no error."""
    return concat(lit(FAILURE_PREFIX), error)


def failed_documents(pages: DataFrame) -> DataFrame:
    """Return the ``doc_id`` and ``error`` of each document that failed OCR."""
    return pages.filter(col("error").isNotNull()).select("doc_id", "error")


def aggregate_page_text(separator: str) -> Column:
    """Return an aggregate expression that concatenates a document's deduplicated pages in order.

    Duplicates are dropped map-side, so the aggregation state is no larger than the resulting text.
    """
    pages = sort_array(collect_set(struct("page_no", "text")))
    return array_join(pages["text"], separator, null_replacement="")


def first_error() -> Column:
    """Return an aggregate expression for the error of a document's first failed page, or null if none failed."""
    return F.min(when(col("error").isNotNull(), struct("page_no", "error")))["error"]


def assemble_documents(
    pages: DataFrame, separator: str, key: str = "doc_id"
) -> DataFrame:
    """Return one row per document with its full ``text``, or with its ``error`` and null text."""
    text = when(first_error().isNull(), aggregate_page_text(separator))
    return pages.groupBy(key).agg(text.alias("text"), first_error().alias("error"))


def extract_top_folder(key: Column) -> Column:
    """Return the part of an object key before its first slash, or an empty string if it has none."""
    return regexp_extract(key, r"\A([^/]*)/", 1)


def build_folder_inventory(listing: DataFrame) -> DataFrame:
    """Aggregate object counts, empty object counts, bytes and last modified time by top-level folder and suffix."""
    key = col("object_key")
    suffix = lower(regexp_extract(key, r"\.([^./]*)\z", 1))
    return listing.groupBy(
        extract_top_folder(key).alias("folder"), suffix.alias("suffix")
    ).agg(
        count("*").alias("object_count"),
        count_if(col("size") == 0).alias("empty_count"),
        F.sum("size").alias("total_bytes"),
        F.max("modified_at").alias("last_modified"),
    )


def compute_daily_counts(pages: DataFrame) -> DataFrame:
    """Count documents, failures and pages by upload date and top-level folder. Also supports streaming input."""
    day = col("modified_at").cast("date")
    return pages.groupBy(
        day.alias("day"), extract_top_folder(col("doc_id")).alias("folder")
    ).agg(
        count_if(col("page_no") <= 1).alias("document_count"),
        count("error").alias("failed_count"),
        count_if(col("page_no") > 0).alias("page_count"),
    )


def _try_recognize(
    recognizer: Recognizer, content: bytes
) -> tuple[list[str] | None, str | None]:
    try:
        texts = list(recognizer(content))
    except Exception as error:
        return None, format_error_or_raise(error)
    return (texts, None) if texts else (None, "no pages")
