"""Parse CSV files stored as ``file_name``, ``line_no`` and ``line`` rows, preserving each record's position."""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    concat,
    count,
    count_if,
    elt,
    from_csv,
    inline,
    length,
    lit,
    lower,
    posexplode,
    regexp_extract_all,
    replace,
    substr,
    transform,
    trim,
    when,
)

from scanledger.functions.numbers import NUMBER, parse_integer
from scanledger.functions.text import matches, null_if_empty, strip
from scanledger.schemas import to_ddl, build_string_schema

# Candidate types for schema inference, from narrowest to widest.
INFERRED_TYPES = ("int", "bigint", "double", "string")

# Embedded quotes are escaped by doubling. Spark's defaults would treat backslash and NUL as special characters.
QUOTING = {"escape": '"', "charToEscapeQuoteEscaping": '"'}

_QUOTED = r'"[^"]*+(?:""[^"]*+)*+"'


def csv_records(lines: DataFrame, fields: Sequence[str], sep: str) -> DataFrame:
    """Drop headers and empty lines, and add the named fields as untrimmed string columns.

    Empty and missing fields are null, and extra fields are ignored.
    """
    record = from_csv(
        "line", to_ddl(build_string_schema(*fields)), {"sep": sep, **QUOTING}
    )
    # Use a generator so each record is parsed once, regardless of downstream filters on its fields.
    return lines.filter(_is_record()).select("*", inline(array(record)))


def split_records(lines: DataFrame, sep: str) -> DataFrame:
    """Parse records like `csv_records`, but into a variable-length ``fields`` array."""
    return lines.filter(_is_record()).withColumn(
        "fields", transform(_raw_fields(col("line"), sep), _unquote)
    )


def infer_columns(lines: DataFrame, sep: str) -> DataFrame:
    """Return the normalized name, narrowest type, and filled and missing counts of each file's header columns.

    All files are profiled in one pass. Partial aggregation reduces even a large file to one shuffled row
    per task and field.
    """
    field = col("field")
    in_header = col("line_no") == 1
    value = when(~in_header, field)
    type_rank = (
        when(parse_integer(value, "int").isNotNull(), 1)
        .when(parse_integer(value, "bigint").isNotNull(), 2)
        .when(matches(value, NUMBER), 3)
        .when(value.isNotNull(), 4)
    )
    name = when(in_header, null_if_empty(replace(strip(field), lit(" "), lit("_"))))
    # Grouping by the name keeps all aggregates numeric, which avoids a sort-based aggregation of the cells.
    field_stats = (
        lines.filter(in_header | _is_record())
        .select(
            "file_name",
            "line_no",
            posexplode(_raw_fields(col("line"), sep)).alias("place", "field"),
        )
        .withColumn("field", _unquote(field))
        .groupBy(
            "file_name",
            "place",
            in_header.alias("in_header"),
            name.alias("column_name"),
        )
        .agg(
            F.max(type_rank).alias("type_no"),
            count(value).alias("filled"),
            count_if(~in_header).alias("records"),
        )
    )
    inferred_type = coalesce(
        elt(F.max("type_no"), *map(lit, INFERRED_TYPES)), lit("string")
    )
    profile = field_stats.groupBy(
        "file_name", (col("place") + 1).alias("position")
    ).agg(
        bool_or("in_header").alias("in_header"),
        F.max("column_name").alias("column_name"),
        inferred_type.alias("inferred_type"),
        F.sum("filled").alias("filled_count"),
        F.sum("records").alias("records"),
    )
    # Every record has a first field, so the maximum count is the file's record count.
    missing_count = F.max("records").over(Window.partitionBy("file_name")) - col(
        "filled_count"
    )
    return (
        profile.withColumn("missing_count", missing_count)
        .filter("in_header")
        .drop("in_header", "records")
    )


def find_name_collisions(
    columns: DataFrame, file_key: Sequence[str] = ("file_name",)
) -> DataFrame:
    """Return the normalized column names that occur more than once in a file, ignoring case."""
    return (
        columns.filter(col("column_name").isNotNull())
        .groupBy(*file_key, lower("column_name").alias("column_name"))
        .agg(count("*").alias("field_count"))
        .filter("field_count > 1")
    )


def _is_record() -> Column:
    return (col("line_no") != 1) & (trim("line") != "")


def _raw_fields(line: Column, sep: str) -> Column:
    """Split a line into fields, keeping their quotes. ``from_csv`` would need the field count in advance."""
    delim = re.escape(sep)
    return regexp_extract_all(
        concat(lit(sep), line), lit(rf"{delim}({_QUOTED}(?![^{delim}])|[^{delim}]*)"), 1
    )


def _unquote(field: Column) -> Column:
    unquoted = replace(substr(field, lit(2), length(field) - 2), lit('""'), lit('"'))
    return null_if_empty(
        when(field.startswith('"') & matches(field, _QUOTED), unquoted).otherwise(field)
    )
