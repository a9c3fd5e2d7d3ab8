"""Read and write UTF-8 CSV files with headers so that string values round-trip unchanged.

The one exception is that CSV cannot distinguish null from an empty string: both are read as null.
"""

import csv
import io
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, octet_length, replace

from scanledger.functions.text import flatten_text
from scanledger.operators.csv_lines import QUOTING
from scanledger.schemas import Schema, to_ddl, build_string_schema
from scanledger.sources.assembly import get_assembler
from scanledger.sources.filesystem import Files

# Name of the file that `write_single_csv` creates in its output directory.
SINGLE_FILE = "part-00000.csv"

# Files above this size are checked for whether they are splittable.
SPLIT_BYTES = 128 << 20
# Row limit that keeps a file under SPLIT_BYTES unless rows average more than about 260 bytes.
PART_ROWS = 500_000

_DIALECT = {
    **QUOTING,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_WRITE_DIALECT = {**_DIALECT, "lineSep": "\n"}
_DOCUMENT_TEXT = build_string_schema("filename", "extracted_text")


def read_csv(
    spark: SparkSession,
    path: str,
    sep: str = ",",
    schema: Schema | None = None,
    **options: object,
) -> DataFrame:
    """Read CSV with all columns as strings, or with ``schema``, whose column names must match the header.

    Large files are read in splits unless a value contains a line break, which makes record boundaries
    ambiguous mid-file. Pass ``multiLine`` to skip the scan that checks for this.
    """
    if "multiLine" not in options:
        options["multiLine"] = not _should_split_files(spark, path)
    reader = spark.read.options(**{**_DIALECT, **options})
    return reader.csv(
        path,
        schema=to_ddl(schema) if schema else None,
        sep=sep,
        header=True,
        enforceSchema=False,
    )


def read_csv_inferred(spark: SparkSession, path: str, sep: str = ",") -> DataFrame:
    """Read CSV with schema inference. This takes a second pass and drops leading zeros (007 becomes 7)."""
    return read_csv(spark, path, sep, inferSchema=True)


def write_csv(rows: DataFrame, folder: str, sep: str = ",", **options: object) -> None:
    """Overwrite a directory with CSV files, each with a header. Writes one file per task by default."""
    rows.write.options(**options).csv(
        folder, mode="overwrite", sep=sep, header=True, **_WRITE_DIALECT
    )


def write_and_read_csv(rows: DataFrame, folder: str) -> DataFrame:
    """Write the rows with `write_csv` and read them back with all columns as strings.

    The files are kept small enough to read without splitting, which avoids the scan for multiline values.
    """
    spark = rows.sparkSession
    write_csv(rows, folder, maxRecordsPerFile=PART_ROWS)
    should_split = _should_split_files(
        spark, folder, largest=max(Files(spark).sizes(folder).values(), default=0)
    )
    return read_csv(
        spark,
        folder,
        schema=build_string_schema(*rows.columns),
        multiLine=not should_split,
    )


def write_single_csv(rows: DataFrame, folder: str, sep: str = ",") -> None:
    """Overwrite a directory with exactly one CSV file. Existing data is kept until the write completes."""
    files = Files(rows.sparkSession)
    with files.scratch_beside(folder) as temp_dir:
        if list(files.sizes(folder)) == [SINGLE_FILE]:
            _write_single_csv(rows, sep, f"{temp_dir}/parts", f"{folder}/{SINGLE_FILE}")
        else:
            files.make_folder(f"{temp_dir}/folder")
            _write_single_csv(
                rows, sep, f"{temp_dir}/parts", f"{temp_dir}/folder/{SINGLE_FILE}"
            )
            files.exchange_folder(f"{temp_dir}/folder", folder)


def publish_csv(rows: DataFrame, file_path: str, sep: str = ",") -> None:
    """Write any number of rows to one named file with a single header, atomically replacing any existing file."""
    files = Files(rows.sparkSession)
    if files.is_folder(file_path):
        raise IsADirectoryError(f"{file_path} is a folder")
    with files.scratch_beside(file_path) as temp_dir:
        _write_single_csv(rows, sep, temp_dir, file_path)


def write_document_text(documents: DataFrame, folder: str) -> None:
    """Overwrite a directory with CSV containing each document's ``doc_id`` and ``text`` on one line."""
    write_csv(
        documents.select("doc_id", flatten_text(documents["text"])).toDF(
            *_DOCUMENT_TEXT
        ),
        folder,
    )


def read_document_text(spark: SparkSession, folder: str) -> DataFrame:
    """Read the output of `write_document_text`."""
    return read_csv(spark, folder, schema=_DOCUMENT_TEXT)


def snapshot_name(name: str, run_id: str | None = None) -> str:
    """Return ``<name>_<run_id>``. The run ID defaults to the current UTC time as yyyyMMdd_HHmmss."""
    return f"{name}_{run_id or datetime.now(timezone.utc).strftime('%Y%m%d_%H%M%S')}"


def write_snapshot(
    rows: DataFrame,
    base: str,
    name: str,
    run_id: str | None = None,
    single_file: bool = True,
) -> str:
    """Write rows to a new snapshot directory under ``base`` and return its path. Never overwrites a snapshot."""
    folder = f"{base}/{snapshot_name(name, run_id)}"
    if Files(rows.sparkSession).exists(folder):
        raise FileExistsError(f"The snapshot {folder} exists already")
    if single_file:
        publish_csv(rows, f"{folder}/{name}.csv")
    else:
        write_csv(rows, folder)
    return folder


def _should_split_files(
    spark: SparkSession, path: str, largest: int | None = None
) -> bool:
    """Return whether any file is large and no record is multiline. A known ``largest`` file size may avoid a scan."""
    if largest is not None and largest <= SPLIT_BYTES:
        return False
    lines_df = spark.read.text(path)
    if lines_df.filter(col("_metadata.file_size") > SPLIT_BYTES).isEmpty():
        return False
    quote_count = octet_length("value") - octet_length(replace("value", lit('"')))
    return lines_df.filter(quote_count % 2 == 1).isEmpty()


def _write_single_csv(rows: DataFrame, sep: str, temp_dir: str, target: str) -> None:
    """Write headerless part files in parallel, then concatenate them after a single header."""
    files = Files(rows.sparkSession)
    assemble = get_assembler(rows.sparkSession, target)
    rows.write.csv(temp_dir, sep=sep, header=False, **_WRITE_DIALECT)
    header = io.StringIO()
    csv.writer(header, delimiter=sep, lineterminator="\n").writerow(rows.columns)
    files.write_text(f"{temp_dir}/header", header.getvalue())
    part_sizes = {
        name: size
        for name, size in files.sizes(temp_dir).items()
        if name.startswith(("header", "part-"))
    }
    assemble(
        {f"{temp_dir}/{name}": size for name, size in part_sizes.items() if size},
        target,
    )
