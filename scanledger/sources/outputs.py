"""Write job outputs: files, tables and reports."""

import json
import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from scanledger.sources.csv_files import publish_csv, write_csv, write_single_csv
from scanledger.sources.filesystem import Files
from scanledger.sources.stores import ParquetStore, TableStore
from scanledger.workspace import new_folder

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Output:
    """A job's output destination: a directory for files and reports, and a store for tables.

    If ``single_files`` is False, every export is a directory of CSV part files, which is faster for large exports.
    """

    spark: SparkSession
    folder: str
    tables: TableStore
    single_files: bool = True

    @property
    def state(self) -> ParquetStore:
        """State store for restartable jobs. It stays in the output directory even if ``tables`` is a database."""
        return ParquetStore(self.spark, self.path("tables"))

    def path(self, name: str) -> str:
        """Return the path of ``name`` within the output directory."""
        return f"{self.folder.rstrip('/')}/{name}"

    def save_table(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite a table and read it back from the store."""
        self.tables.replace(name, df)
        return self.tables.read(name)

    def earlier_table(self, name: str, *columns: str) -> DataFrame | None:
        """Return the table saved by a previous run, or None if it is missing or lacks any of ``columns``."""
        previous_df = self.tables.read(name) if self.tables.exists(name) else None
        return (
            previous_df
            if previous_df is not None and set(columns) <= set(previous_df.columns)
            else None
        )

    def export_csv(self, name: str, df: DataFrame, sep: str = ",") -> None:
        """Overwrite the directory ``name`` with the DataFrame as CSV."""
        (write_single_csv if self.single_files else write_csv)(df, self.path(name), sep)

    def publish_csv(self, name: str, df: DataFrame, sep: str = ",") -> None:
        """Write the DataFrame to the CSV file ``name``."""
        (publish_csv if self.single_files else write_csv)(df, self.path(name), sep)

    def report(self, name: str, **metrics: object) -> None:
        """Log run metrics and write them to ``reports/<name>.json``."""
        metrics_json = json.dumps(metrics, ensure_ascii=False)
        log.info("%s: %s", name, metrics_json)
        Files(self.spark).write_text(
            self.path(f"reports/{name}.json"), metrics_json + "\n"
        )


Destination = str | Output | None


def open_output(spark: SparkSession, destination: Destination) -> Output:
    """Resolve a job's ``output`` argument.

    For a directory, tables are stored as Parquet under ``tables/``. None uses a new directory in the shared workspace.
    """
    if isinstance(destination, Output):
        return destination
    folder = destination or new_folder(spark, "output")
    log.info("Writing to %s", folder)
    return Output(spark, folder, ParquetStore(spark, f"{folder}/tables"))
