"""Jobs that load, build, update and export the purchase tables."""

from collections.abc import Sequence
from datetime import datetime, timezone
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    col,
    concat,
    inline,
    isnull,
    lit,
    md5,
    posexplode,
    to_json,
    transform,
    when,
)

from scanledger.operators import csv_cleaning, csv_lines, merges, purchases, staging
from scanledger.operators.joins import union_all
from scanledger.operators.profiling import profile_columns
from scanledger.operators.students import SKILL_FIELDS
from scanledger.schemas import ITEM_COLUMNS, STAGING_COLUMNS
from scanledger.session import run_concurrently
from scanledger.sources.inputs import DataSource, read_table
from scanledger.sources.outputs import Destination, Output, open_output
from scanledger.sources.transfers import export_tables
from scanledger.workspace import checkpoint, stage

PURCHASE_TABLES = ("facture", "fournisseur", "achat")
CSV_SEPARATORS = {"student_csv": ",", "facture_csv": ";"}


def import_staging_csv(
    spark: SparkSession,
    data: DataSource,
    output: Destination = None,
    append: bool = False,
) -> DataFrame:
    """Load the extracted semicolon-delimited CSV files into the staging table ``facture_temp``, all fields as strings.

    Each file is assigned its own batch ID. The table is overwritten unless ``append`` is set.
    """
    tables = open_output(spark, output).tables
    should_append = append and tables.exists("facture_temp")
    last_batch_id = (
        tables.read("facture_temp").agg(F.max("batch_id")).first()[0]
        if should_append
        else None
    )
    lines_df = staging.assign_batch_ids(
        read_table(spark, data, "facture_csv"),
        datetime.now(timezone.utc),
        last_batch_id or 0,
    )
    records_df = csv_lines.csv_records(
        lines_df, STAGING_COLUMNS, CSV_SEPARATORS["facture_csv"]
    ).drop("line")
    (tables.append if should_append else tables.replace)("facture_temp", records_df)
    return tables.read("facture_temp").select("file_name", *STAGING_COLUMNS)


def infer_csv_columns(
    spark: SparkSession, data: DataSource, output: Destination = None
) -> DataFrame:
    """Infer the column names and types of every incoming CSV file to help detect schema drift.

    Files whose column names collide after normalization are listed in the table ``colliding_column_names``.
    """
    columns_df = checkpoint(
        union_all(
            csv_lines.infer_columns(read_table(spark, data, table), sep).select(
                lit(table).alias("table_name"), "*"
            )
            for table, sep in CSV_SEPARATORS.items()
        )
    )
    collisions_df = csv_lines.find_name_collisions(
        columns_df, ["table_name", "file_name"]
    )
    open_output(spark, output).tables.replace("colliding_column_names", collisions_df)
    return columns_df


def clean_csv_by_header(
    spark: SparkSession,
    data: DataSource,
    output: Destination = None,
    level_columns: Sequence[str] = SKILL_FIELDS,
) -> DataFrame:
    """Clean each incoming CSV file using its own header and inferred types, and return one row per retained value.

    Level columns are encoded, and incomplete and duplicate records are dropped. Files with the same
    cleaned schema share an output table. ``cleaned_csv_files`` records each file's output table, or
    the header error that caused the file to be skipped.
    """
    file_key = ["table_name", "file_name"]
    layout_dfs = []
    record_dfs = []
    for table, sep in CSV_SEPARATORS.items():
        lines_df, name = read_table(spark, data, table), lit(table)
        layout_dfs.append(
            stage(
                csv_cleaning.infer_file_layouts(
                    lines_df, sep, level_columns
                ).withColumn("table_name", name)
            )
        )
        record_dfs.append(
            csv_cleaning.clean_records(lines_df, layout_dfs[-1], sep).withColumn(
                "table_name", name
            )
        )
    columns = transform(
        "columns", lambda column: column.dropFields("level", "field_no")
    )
    target_table = when(
        isnull("fault"), concat(lit("cleaned_csv_"), md5(to_json(columns)))
    )
    files_df = union_all(layout_dfs).withColumns(
        {"columns": columns, "stored_in": target_table}
    )
    cleaned_df = stage(
        union_all(record_dfs).join(files_df.drop("fault"), file_key),
        partition_by="stored_in",
    )

    out = open_output(spark, output)

    def write_table(name: str, table_columns: list) -> None:
        table_df = cleaned_df.filter(col("stored_in") == name)
        out.tables.replace(
            name,
            table_df.select(inline(array(csv_cleaning.cells_to_struct(table_columns)))),
        )

    columns_by_table = dict(
        files_df.select("stored_in", "columns").dropna().distinct().collect()
    )
    run_concurrently(
        spark, *(partial(write_table, *table) for table in columns_by_table.items())
    )
    if (previous_files_df := out.earlier_table("cleaned_csv_files")) is not None:
        for name in {
            name
            for (name,) in previous_files_df.select("stored_in")
            .dropna()
            .distinct()
            .collect()
        } - columns_by_table.keys():
            out.tables.replace(name, out.tables.read(name).limit(0))
    out.tables.replace(
        "cleaned_csv_files", files_df.select(*file_key, "stored_in", "fault")
    )

    cells_df = cleaned_df.select(
        *file_key,
        "line_no",
        posexplode(arrays_zip("columns", "cells")).alias("at", "one"),
    )
    return cells_df.select(
        *file_key,
        "line_no",
        (col("at") + 1).alias("position"),
        "one.columns.*",
        "one.cells.*",
    )


def parse_french_dates(spark: SparkSession, data: DataSource) -> DataFrame:
    """Report the parsed value of each distinct date string in staging, so that unparseable dates can be fixed."""
    return staging.summarize_date_parsing(read_table(spark, data, "facture_temp"))


def build_suppliers(
    spark: SparkSession, data: DataSource, output: Destination = None
) -> DataFrame:
    """Rebuild the table ``fournisseur`` from staging, with each supplier's most recent contact details."""
    suppliers_df = staging.build_suppliers(read_table(spark, data, "facture_temp"))
    return open_output(spark, output).save_table("fournisseur", suppliers_df)


def build_invoices(
    spark: SparkSession, data: DataSource, output: Destination = None
) -> DataFrame:
    """Rebuild the table ``facture`` from staging with one row per invoice number, flagging supplier conflicts."""
    invoices_df = staging.build_invoices(read_table(spark, data, "facture_temp"))
    return open_output(spark, output).save_table("facture", invoices_df)


def build_purchases(
    spark: SparkSession, data: DataSource, output: Destination = None
) -> DataFrame:
    """Rebuild the table ``achat`` from staging, with typed columns and IDs that are stable across runs."""
    out = open_output(spark, output)
    existing_df = out.earlier_table("achat", "id", "batch_id", "line_no")
    return out.save_table(
        "achat",
        staging.build_purchases(read_table(spark, data, "facture_temp"), existing_df),
    )


def supplier_address_history(
    spark: SparkSession, data: DataSource, output: Destination = None
) -> DataFrame:
    """Write each supplier's address history with validity periods (SCD Type 2) to ``supplier_addresses``."""
    history_df = staging.build_address_history(read_table(spark, data, "facture_temp"))
    return open_output(spark, output).save_table("supplier_addresses", history_df)


def merge_invoices(
    spark: SparkSession, data: DataSource, output: Destination = None
) -> DataFrame:
    """Upsert staged invoice headers into ``facture_merged``, applying newer corrections and ignoring stale ones.

    The table is initialized from ``facture``, deduplicated by invoice number.
    """
    out = open_output(spark, output)
    if out.tables.exists("facture_merged"):
        headers_df = out.tables.read("facture_merged")
    else:
        headers_df = purchases.get_latest_invoice_headers(
            _quarantine_unnumbered_rows(
                read_table(spark, data, "facture"), out, "invoices"
            )
        )
    staged_df = _quarantine_unnumbered_rows(
        read_table(spark, data, "facture_temp"), out, "staging"
    )
    return out.save_table(
        "facture_merged", merges.merge_invoices(headers_df, staged_df)
    ).drop("loaded_at")


def merge_suppliers(
    spark: SparkSession, data: DataSource, output: Destination = None
) -> DataFrame:
    """Upsert staged suppliers into ``fournisseur_merged`` without overwriting existing contact details with nulls.

    The table is initialized from ``fournisseur``, deduplicated by supplier name.
    """
    out = open_output(spark, output)
    if out.tables.exists("fournisseur_merged"):
        suppliers_df = out.tables.read("fournisseur_merged")
    else:
        suppliers_df = merges.deduplicate_suppliers(
            read_table(spark, data, "fournisseur")
        )
    return out.save_table(
        "fournisseur_merged",
        merges.merge_suppliers(suppliers_df, read_table(spark, data, "facture_temp")),
    )


def replace_invoice_lines(
    spark: SparkSession, data: DataSource, output: Destination = None
) -> DataFrame:
    """Merge staged invoices into ``achat_merged``, replacing all existing lines of any resubmitted invoice.

    The table is initialized from ``achat``, with the original line IDs preserved as ``old_id``.
    """
    out = open_output(spark, output)
    if out.tables.exists("achat_merged"):
        lines_df = out.tables.read("achat_merged")
    else:
        lines_df = read_table(spark, data, "achat").withColumnRenamed("id", "old_id")
    staged_df = _quarantine_unnumbered_rows(
        read_table(spark, data, "facture_temp"), out, "staging"
    )
    merged_df = merges.replace_invoice_lines(lines_df, staged_df)
    return out.save_table(
        "achat_merged",
        merged_df.select("old_id", "batch_id", "line_no", "num_facture", *ITEM_COLUMNS),
    )


def export_purchase_tables(
    spark: SparkSession, data: DataSource, output: Destination = None
) -> DataFrame:
    """Export the three purchase tables to ``<table>_export`` CSV folders, and profile the exported data.

    Statistics are computed by reading the export back, so they can be used to detect data loss.
    """
    tables = {
        name: read_table(spark, data, name).drop("loaded_at")
        for name in PURCHASE_TABLES
    }
    return profile_columns(
        export_tables(spark, tables, open_output(spark, output).folder)
    )


def _quarantine_unnumbered_rows(rows: DataFrame, out: Output, name: str) -> DataFrame:
    """Write rows with a null invoice number to ``unnumbered_<name>``, and return the remaining rows."""
    out.tables.replace(f"unnumbered_{name}", rows.filter(col("num_facture").isNull()))
    return rows.filter(col("num_facture").isNotNull())
