"""Clean CSV files that have no declared schema, using each file's header and inferred column types."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    forall,
    get,
    isnull,
    least,
    lit,
    lower,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from scanledger.operators.cleaning import encode_ordinal
from scanledger.operators.csv_lines import infer_columns, split_records
from scanledger.operators.joins import skew_aware_join

# Maps each inferred type to the cell struct field that stores its value.
VALUE_FIELDS = {
    "int": "long_value",
    "bigint": "long_value",
    "double": "double_value",
    "string": "text_value",
}


def infer_file_layouts(
    lines: DataFrame, sep: str, level_columns: Sequence[str]
) -> DataFrame:
    """Return each file's cleaned ``columns`` in order, with a ``fault`` if its header is unusable.

    Level columns are matched case-insensitively, renamed to ``<name>_Level`` and placed last in the given order.
    """
    level = array_position(
        lit([name.lower() for name in level_columns]), lower("column_name")
    )
    level_name = get(
        lit([f"{name}_Level" for name in level_columns]), (level - 1).cast("int")
    )
    column = struct(
        level.alias("level"),
        col("position").alias("field_no"),
        coalesce(level_name, "column_name").alias("column_name"),
        when(level > 0, "int").otherwise(col("inferred_type")).alias("inferred_type"),
    )
    n_unique = least(
        *(
            size(collect_set(lower(name)))
            for name in ("column_name", column["column_name"])
        )
    )
    fault = when(count("column_name") < count("*"), "blank_name").when(
        n_unique < count("*"), "colliding_names"
    )
    headers = infer_columns(lines, sep).groupBy("file_name")
    headers = headers.agg(
        sort_array(collect_list(column)).alias("columns"), fault.alias("fault")
    )
    files = lines.select("file_name").distinct().join(headers, "file_name", "left")
    return files.withColumn(
        "fault", when(isnull("columns"), "no_header").otherwise(col("fault"))
    )


def clean_records(lines: DataFrame, layouts: DataFrame, sep: str) -> DataFrame:
    """Return each file's distinct complete records, with their first ``line_no`` and typed ``cells`` in layout order."""

    def parse_cell(column: Column) -> Column:
        text = get("fields", column["field_no"] - 1)
        dtype = column["inferred_type"]
        integer = when(column["level"] > 0, encode_ordinal(text)).when(
            dtype.endswith("int"), text.try_cast("long")
        )
        return struct(
            integer.alias("long_value"),
            (when(dtype == "double", text.try_cast("double")) + 0).alias(
                "double_value"
            ),
            when(dtype == "string", text).alias("text_value"),
        )

    def has_value(cell: Column) -> Column:
        return (
            cell["long_value"].isNotNull()
            | cell["double_value"].isNotNull()
            | cell["text_value"].isNotNull()
        )

    records = skew_aware_join(
        split_records(lines, sep), layouts.filter(isnull("fault")), "file_name"
    )
    # Use a generator so the cells are parsed once and not re-evaluated by the filter.
    typed = records.select(
        "file_name",
        "line_no",
        explode(array(transform("columns", parse_cell))).alias("cells"),
    )
    complete = typed.filter(forall("cells", has_value))
    return complete.groupBy("file_name", "cells").agg(F.min("line_no").alias("line_no"))


def cells_to_struct(columns: Sequence[Row]) -> Column:
    """Convert the ``cells`` of records that share a layout to a struct with that layout's column names and types."""
    return struct(
        *(
            col("cells")[i][VALUE_FIELDS[dtype]].cast(dtype).alias(name)
            for i, (name, dtype) in enumerate(columns)
        )
    )
