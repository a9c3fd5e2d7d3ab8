"""Locate and read job input tables.

A job's ``data`` is a `TableStore` or a directory. In a directory, the table ``name`` resolves to the first
of these that exists, so one job's output directory can be the next job's ``data``:

1. ``<name>.parquet``, a file or a directory;
2. ``tables/<name>``, as written by another job;
3. raw files: scanned PDFs in ``scan_files/``, marker-delimited text dumps in ``ocr_dumps/``, CSV files in
   ``facture_csv/`` and ``student_csv/``, and for any other table comma-delimited CSV with a header in
   ``<name>.csv`` or ``<name>_export/``.
"""

from collections.abc import Iterator
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, length, pmod, xxhash64

from scanledger.operators.cleaning import conform_schema
from scanledger.operators.ocr import select_documents
from scanledger.operators.pages import split_pages
from scanledger.schemas import TABLE_SCHEMAS
from scanledger.sources.csv_files import read_csv
from scanledger.sources.documents import fetch_objects, list_objects, read_documents
from scanledger.sources.filesystem import Files
from scanledger.sources.stores import ParquetStore, TableStore
from scanledger.sources.text_files import read_lines, read_text_dump, read_whole_dumps

DataSource = str | TableStore

PAGE_TABLE = "dump_pages"

# Approximate number of object keys per broadcast join.
KEYS_PER_BROADCAST = 1_000_000

# Exports have no load timestamp, and raw OCR output has no manual label.
_OPTIONAL_COLUMNS = ("loaded_at", "doc_type")

_FOLDER_READERS = {
    "scan_files": partial(read_documents, suffix=""),
    "raster_scans": partial(read_documents, suffix=""),
    "ocr_dumps": read_whole_dumps,
    "facture_csv": read_lines,
    "student_csv": read_lines,
}


def read_table(spark: SparkSession, data: DataSource, name: str) -> DataFrame:
    """Read an input table with its declared schema. Raises if the table or a required column is missing."""
    df = find_table(spark, data, name)
    if df is None:
        raise LookupError(f"There is no table {name} in {data}")
    return df


def read_tables(spark: SparkSession, data: DataSource, *names: str) -> list[DataFrame]:
    """Read several input tables in the given order."""
    return [read_table(spark, data, name) for name in names]


def find_table(spark: SparkSession, data: DataSource, name: str) -> DataFrame | None:
    """Read a table like `read_table`, but return None if it does not exist."""
    df = (
        _find_in_folder(spark, data, name)
        if isinstance(data, str)
        else _find_in_store(data, name)
    )
    return (
        df
        if df is None or name not in TABLE_SCHEMAS
        else conform_schema(df, TABLE_SCHEMAS[name], _OPTIONAL_COLUMNS)
    )


def read_pages(spark: SparkSession, data: DataSource) -> DataFrame:
    """Read pages from the OCR dumps, falling back to a page table written by an earlier job."""
    if folder := raw_folder(spark, data, "ocr_dumps"):
        return read_text_dump(spark, folder)
    dumps_df = find_table(spark, data, "ocr_dumps")
    pages_df = (
        find_table(spark, data, PAGE_TABLE)
        if dumps_df is None
        else split_pages(dumps_df)
    )
    if pages_df is None:
        raise LookupError(f"There is neither ocr_dumps nor {PAGE_TABLE} in {data}")
    return pages_df


def read_pdfs(
    spark: SparkSession,
    data: DataSource,
    prefix: str = "",
    ignore_case: bool = True,
    table: str = "scan_files",
) -> DataFrame:
    """Read the scanned PDFs whose key starts with ``prefix``."""
    if folder := raw_folder(spark, data, table):
        return read_documents(spark, folder, prefix, ignore_case=ignore_case)
    return select_documents(
        read_table(spark, data, table), prefix, ignore_case=ignore_case
    )


def read_scan_listing(
    spark: SparkSession, data: DataSource, sizes: bool = True
) -> DataFrame:
    """Return ``object_key``, ``modified_at`` and ``size`` for every object in the document store.

    Computing sizes for scans stored in a table requires reading it in full. Pass ``sizes=False`` to skip this.
    """
    if folder := raw_folder(spark, data, "scan_files"):
        return list_objects(spark, folder)
    scans_df = read_table(spark, data, "scan_files")
    scans_df = scans_df.withColumn("place", _hash_scan_location(scans_df))
    return (scans_df.withColumn("size", length("content")) if sizes else scans_df).drop(
        "content"
    )


def fetch_scans(
    spark: SparkSession, data: DataSource, listing_df: DataFrame
) -> Iterator[DataFrame]:
    """Yield the objects in a materialized subset of `read_scan_listing` in chunks, without shuffling their content.

    Table rows are selected with a broadcast semi join on the object key. If there are too many keys for
    one broadcast, the table's files are hashed into chunks so that each file is still read only once.
    """
    if folder := raw_folder(spark, data, "scan_files"):
        yield fetch_objects(listing_df, folder)
        return
    scans_df = read_table(spark, data, "scan_files")
    num_chunks = -(-listing_df.count() // KEYS_PER_BROADCAST)
    for chunk in range(num_chunks):
        keys_df = listing_df.filter(pmod("place", num_chunks) == chunk).select(
            "object_key"
        )
        yield scans_df.filter(
            pmod(_hash_scan_location(scans_df), num_chunks) == chunk
        ).join(broadcast(keys_df), "object_key", "left_semi")


def raw_folder(spark: SparkSession, data: DataSource, name: str) -> str | None:
    """Return a table's raw file directory if the table exists only in that form, otherwise None."""
    if not isinstance(data, str) or name not in _FOLDER_READERS:
        return None
    files = Files(spark)
    is_raw = files.exists(f"{data}/{name}") and not files.exists(
        f"{data}/{name}.parquet"
    )
    return (
        f"{data}/{name}"
        if is_raw and not ParquetStore(spark, f"{data}/tables").exists(name)
        else None
    )


def _hash_scan_location(scans_df: DataFrame) -> Column:
    return xxhash64("_metadata.file_name" if scans_df.inputFiles() else "object_key")


def _find_in_store(store: TableStore, name: str) -> DataFrame | None:
    return store.read(name) if store.exists(name) else None


def _find_in_folder(spark: SparkSession, data: str, name: str) -> DataFrame | None:
    files = Files(spark)
    if files.exists(f"{data}/{name}.parquet"):
        return spark.read.parquet(f"{data}/{name}.parquet")
    if (
        stored_df := _find_in_store(ParquetStore(spark, f"{data}/tables"), name)
    ) is not None:
        return stored_df
    if folder := raw_folder(spark, data, name):
        return _FOLDER_READERS[name](spark, folder)
    export_paths = [
        path
        for path in (f"{data}/{name}.csv", f"{data}/{name}_export")
        if files.exists(path)
    ]
    return read_csv(spark, export_paths[0]) if export_paths else None
