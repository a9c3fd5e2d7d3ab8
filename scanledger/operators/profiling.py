"""Profiling metrics for reconciling two copies of a table."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    equal_null,
    get,
    length,
    lit,
    posexplode,
    when,
)

from scanledger.functions.aggregates import multiset_fingerprint, total
from scanledger.functions.expressions import exact_column
from scanledger.operators.joins import union_all


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return each table column's row count, and the count, distinct count and total length of its non-empty values."""
    value = col("value")
    row_count = col("rows")
    column_no = col("column_no")
    # Every distinct cell is shuffled, so use a column index instead of table and column names to reduce shuffle size.
    table_names, column_names = zip(
        *((name, column) for name, table in tables.items() for column in table.columns)
    )
    cells = [
        _unpivot_cells(table, table_names.index(name)) for name, table in tables.items()
    ]
    # Add a zero-count placeholder row per column so that empty tables are profiled too.
    column_indices = cells[0].sparkSession.range(len(column_names), numPartitions=1)
    return (
        union_all(
            [*cells, column_indices.selectExpr("int(id) AS column_no", "0 AS rows")]
        )
        .groupBy(column_no, value)
        .agg(F.sum(row_count).alias("rows"))
        .groupBy(
            get(lit(list(table_names)), column_no).alias("table_name"),
            get(lit(list(column_names)), column_no).alias("column_name"),
        )
        .agg(
            total(row_count).alias("row_count"),
            total(when(value != "", row_count)).alias("filled_count"),
            count_if(value != "").alias("distinct_count"),
            total(length(value) * row_count).alias("total_chars"),
        )
    )


def compare_pages(written: DataFrame, read: DataFrame) -> DataFrame:
    """Compare two page tables by ``doc_id``, returning both page counts and whether the pages match (``intact``)."""

    def compute_fingerprints(pages: DataFrame, side: str) -> DataFrame:
        fingerprint = multiset_fingerprint("page_no", "text").alias(side)
        return pages.groupBy("doc_id").agg(
            count("*").alias(f"pages_{side}"), fingerprint
        )

    joined = (
        compute_fingerprints(written, "written")
        .join(compute_fingerprints(read, "read"), "doc_id", "full")
        .fillna(0)
    )
    return joined.select(
        "doc_id",
        "pages_written",
        "pages_read",
        equal_null("written", "read").alias("intact"),
    )


def _unpivot_cells(table: DataFrame, column_offset: int) -> DataFrame:
    """Unpivot a table to one row per cell, numbering the columns from ``column_offset``."""
    string_values = array(
        *(exact_column(name).cast("string") for name in table.columns)
    )
    cells = table.select(posexplode(string_values).alias("place", "value"))
    return cells.select(
        (col("place") + column_offset).alias("column_no"), "value", lit(1).alias("rows")
    )
