"""Full-table CSV exports."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from scanledger.session import run_concurrently
from scanledger.sources.csv_files import write_and_read_csv


def export_tables(
    spark: SparkSession, tables: Mapping[str, DataFrame], base_path: str
) -> dict[str, DataFrame]:
    """Export tables concurrently as CSV to ``<base_path>/<name>_export`` and return the DataFrames read back."""

    def export_table(name: str) -> DataFrame:
        return write_and_read_csv(tables[name], f"{base_path}/{name}_export")

    return dict(
        zip(
            tables,
            run_concurrently(spark, *(partial(export_table, name) for name in tables)),
        )
    )
