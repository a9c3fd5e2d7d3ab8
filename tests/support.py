"""Test helpers for building small input tables and comparing results."""

import importlib.util
import math
from collections.abc import Callable, Iterable
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import assert_true, col

from scanledger.cli import JOBS
from scanledger.schemas import ITEM_COLUMNS, TABLE_SCHEMAS

NOON = datetime(2024, 3, 1, 12)

# Disable partition coalescing and broadcast joins so small inputs still exercise multi-partition shuffles.
CLUSTER_LIKE_SETTINGS = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "binary": pa.binary(),
    "timestamp_ntz": pa.timestamp("us"),
    TABLE_SCHEMAS["keyed_invoices"]["items"]: pa.list_(
        pa.struct(dict.fromkeys(ITEM_COLUMNS, pa.string()))
    ),
}


def arrow_table(table_name: str, rows: Iterable[dict]) -> pa.Table:
    """Build an Arrow table from partial rows, defaulting to sequential IDs, `NOON` timestamps and nulls elsewhere."""
    schema = TABLE_SCHEMAS[table_name]
    timestamps = {
        column: NOON for column, dtype in schema.items() if dtype == "timestamp_ntz"
    }
    records = [
        {"id": i, "line_id": i, "batch_id": 1, "line_no": i, **timestamps, **row}
        for i, row in enumerate(rows, 1)
    ]
    return pa.Table.from_pylist(
        records,
        pa.schema({column: _ARROW_TYPES[dtype] for column, dtype in schema.items()}),
    )


def table(spark, table_name: str, rows: Iterable[dict]) -> DataFrame:
    return spark.createDataFrame(arrow_table(table_name, rows))


def write_tables(folder: Path, **tables: Iterable[dict]) -> str:
    """Write each table to `folder` as Parquet and return the directory path."""
    folder.mkdir(parents=True, exist_ok=True)
    for table_name, rows in tables.items():
        pq.write_table(arrow_table(table_name, rows), folder / f"{table_name}.parquet")
    return str(folder)


def read_rows(folder: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{folder}/{table_name}.parquet").to_pylist()


def evaluate(
    spark, column_fn: Callable[[Column], Column], texts: Iterable[str | None]
) -> list:
    """Apply a column function to each input string and collect the results."""
    df = spark.createDataFrame(pa.table({"value": pa.array(list(texts), pa.string())}))
    return [result for (result,) in df.select(column_fn(df.value)).collect()]


def make_failing_df(range_df: DataFrame) -> DataFrame:
    """Make the last task of a range DataFrame raise "stopped". Other tasks may already have written their output."""
    return range_df.filter(
        assert_true(col("id") < range_df.count() - 1, "stopped").isNull()
    )


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as tuples in a deterministic order."""
    return sort_rows(map(tuple, (df.select(*columns) if columns else df).collect()))


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def assert_same_rows(actual: Iterable[tuple], expected: Iterable[tuple]) -> None:
    """Assert that the rows are equal as multisets, with a small tolerance for floating-point values."""
    actual = sort_rows(map(tuple, actual))
    expected = sort_rows(map(tuple, expected))
    for found, wanted in zip(actual, expected):
        assert found == wanted or (
            len(found) == len(wanted) and all(map(_values_match, found, wanted))
        ), (found, wanted)
    assert len(actual) == len(expected)


def run_sql(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query over the Parquet tables in `folder` and return the column names and rows."""
    with duckdb.connect() as connection:
        for table_name in TABLE_SCHEMAS:
            path = Path(folder, f"{table_name}.parquet")
            if path.exists():
                connection.execute(
                    f"CREATE VIEW {table_name} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
                )
        result = connection.execute(sql)
        return [column[0] for column in result.description], result.fetchall()


def get_reference_sql(job_name: str) -> str | None:
    """Return the reference SQL that defines a job's expected output, or None if there is none."""
    package, module = JOBS[job_name].__module__.rsplit(".", 1)
    sql_module = (
        f"{package}.sql" if package.endswith("streaming") else f"{package}.sql.{module}"
    )
    return (
        getattr(importlib.import_module(sql_module), job_name.upper(), None)
        if importlib.util.find_spec(sql_module)
        else None
    )


def assert_matches_reference_sql(
    job_name: str, result_df: DataFrame, folder: str
) -> int:
    """Assert that a job's result matches its reference SQL and return the row count."""
    columns, expected = run_sql(folder, get_reference_sql(job_name))
    assert result_df.columns == columns
    assert_same_rows(result_df.collect(), expected)
    return len(expected)


def _values_match(found: object, wanted: object) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return found == wanted
