"""Parse marker-delimited OCR dumps into pages, documents and lines.

The *page table* used for invoice extraction has these columns:

``source``, ``block_no``
    the source dump and the page's 1-based position in it
``doc_id``, ``page_no``, ``text``
    the values parsed from the page marker, and the stripped text that follows it
``doc_block``, ``doc_pages``
    the first ``block_no`` and the page count of the page's document, which is a maximal sequence of
    consecutive pages with the same ``doc_id`` and increasing ``page_no``
``section``
    the index of the page's chunk of `PAGES_PER_SECTION` pages within its document
"""

from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    coalesce,
    col,
    concat,
    count,
    expr,
    format_string,
    get,
    inline,
    length,
    lit,
    posexplode,
    size,
    split,
    struct,
    substr,
    substring_index,
    transform,
    when,
)

from scanledger.functions.expressions import bind
from scanledger.functions.text import (
    groups,
    java_pattern,
    null_if_empty,
    strip,
    normalize_line_endings,
)
from scanledger.operators.joins import skew_aware_join
from scanledger.operators.ranking import running_totals

# The marker line that starts each page of a dump. Single-file runs omit the file name.
MARKER_PATTERN = r"===== (?:(.+) - )?Page (\d{1,9}) ====="
MARKER_FORMAT = "===== %s - Page %d ====="

PAGES_PER_SECTION = 256

PAGE_KEY = ("source", "block_no")
DOCUMENT_KEY = ("source", "doc_block")
LINE_KEY = ("source", "block_no", "line_no")
LINE_POSITION_COLUMNS = ("source", "block_no", "doc_id", "page_no", "line_no")

Scope = Literal["page", "document"]


def get_partition_columns(scope: Scope) -> tuple[str, ...]:
    """Return the partition key for ``scope``, which identifies a page or a section of a document."""
    if scope not in ("page", "document"):
        raise ValueError(f"Unknown scope {scope!r}; choose 'page' or 'document'")
    # Source paths share a common prefix, so sorting is faster with a numeric column first.
    return (
        ("block_no", "source")
        if scope == "page"
        else ("doc_block", "source", "section")
    )


def format_dump_block(doc_id: Column, page_no: Column, text: Column) -> Column:
    """Format a page as a dump block: a blank line, the marker and the text."""
    return concat(format_string(f"\n\n{MARKER_FORMAT}\n", doc_id, page_no), text)


def split_pages(dumps: DataFrame) -> DataFrame:
    """Split each dump's ``content`` on its markers into a page table, without a shuffle.

    Text before the first marker is dropped. Other columns of ``dumps`` are preserved.
    """
    other_columns = [name for name in dumps.columns if name != "content"]
    blocks = split(
        concat(lit("\n"), normalize_line_endings(col("content"))),
        java_pattern(rf"\n(?={MARKER_PATTERN}(?:\n|\z))"),
    )
    # Block 0 is the text before the first marker, so a page's index equals its block_no.
    parsed = dumps.select(*other_columns, transform(blocks, read_block).alias("pages"))

    pages, starts = col("pages"), col("starts")
    start_indices = transform(
        pages,
        lambda page, i: when((i > 0) & _is_document_start(get(pages, i - 1), page), i),
    )

    def build_document(start: Column, i: Column) -> Column:
        page_count = coalesce(get(starts, i + 1), size(pages)) - start
        page_slice = F.slice(pages, start + 1, page_count)
        return struct(
            start.alias("doc_block"),
            page_count.alias("doc_pages"),
            page_slice.alias("run"),
        )

    return _with_sections(
        parsed.withColumn("starts", array_compact(start_indices))
        .select(*other_columns, inline(transform(starts, build_document)))
        .select(
            *other_columns,
            "doc_block",
            "doc_pages",
            posexplode("run").alias("offset", "page"),
        )
        .select(
            *other_columns,
            "doc_block",
            "doc_pages",
            (col("doc_block") + col("offset")).alias("block_no"),
            "page.*",
        )
    )


def read_block(block: Column) -> Column:
    """Parse a marker line and the text after it into a struct of ``doc_id``, ``page_no`` and ``text``."""

    def build_page(marker: Column) -> Column:
        return struct(
            coalesce(null_if_empty(marker[0]), col("source")).alias("doc_id"),
            null_if_empty(marker[1]).cast("int").alias("page_no"),
            strip(substr(block, length(first_line) + 1)).alias("text"),
        )

    first_line = substring_index(block, "\n", 1)
    return bind(groups(first_line, rf"{MARKER_PATTERN}\z"), build_page)


def assign_document_blocks(pages: DataFrame) -> DataFrame:
    """Add the document and section columns to pages read by different tasks, using only their markers."""
    markers = pages.select(*PAGE_KEY, struct("doc_id", "page_no").alias("page"))
    previous = markers.select(
        "source", (col("block_no") + 1).alias("block_no"), col("page").alias("previous")
    )
    start_flags = markers.join(previous, list(PAGE_KEY), "left").select(
        *PAGE_KEY,
        _is_document_start(col("previous"), col("page")).cast("int").alias("opens"),
    )
    doc_numbers = running_totals(
        start_flags, ["block_no"], {"document": col("opens")}, by=["source"]
    )
    doc_ranges = doc_numbers.groupBy("source", "document").agg(
        F.min("block_no").alias("doc_block"), count("*").cast("int").alias("doc_pages")
    )
    page_to_doc = skew_aware_join(
        doc_numbers, doc_ranges, ["source", "document"]
    ).select(*PAGE_KEY, "doc_block", "doc_pages")
    return _with_sections(pages.join(page_to_doc, list(PAGE_KEY)))


def build_page_table(pages: DataFrame) -> DataFrame:
    """Build a page table directly from recognized pages, treating each scanned file as one document."""
    return _with_sections(
        pages.select(
            col("doc_id").alias("source"),
            col("page_no").alias("block_no"),
            "doc_id",
            "page_no",
            strip(normalize_line_endings(col("text"))).alias("text"),
            lit(1).alias("doc_block"),
            col("page_count").alias("doc_pages"),
        )
    )


def repartition_pages(pages: DataFrame, scope: Scope = "page") -> DataFrame:
    """Repartition pages so that a large dump is not processed entirely by the task that read it."""
    return pages.repartition(*get_partition_columns(scope))


def split_lines(pages: DataFrame, scope: Scope = "page") -> DataFrame:
    """Explode ``text`` into ``line_no`` and ``line``, with one row per line, including blank lines.

    The output is already partitioned for window functions over ``scope``.
    """
    lines = repartition_pages(pages, scope).select(
        "*", posexplode(split("text", "\n")).alias("line_no", "line")
    )
    return lines.withColumn("line_no", col("line_no") + 1).drop("text")


def line_count(text: Column) -> Column:
    """Return the number of lines on a page, or 0 if it is empty."""
    return when(text == "", 0).otherwise(size(split(text, "\n")))


def _is_document_start(previous: Column, page: Column) -> Column:
    """Return whether a page starts a new document, given the previous page (null if there is none)."""
    is_continuation = (page["doc_id"] == previous["doc_id"]) & (
        page["page_no"] > previous["page_no"]
    )
    return ~is_continuation.eqNullSafe(True)


def _with_sections(pages: DataFrame) -> DataFrame:
    return pages.withColumn(
        "section", expr(f"(block_no - doc_block) div {PAGES_PER_SECTION}")
    )
