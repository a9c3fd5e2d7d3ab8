"""Normalize extracted rows into the supplier, invoice and purchase tables.

The staging table is denormalized: each line item repeats its invoice header as strings. ``batch_id`` and
``line_no`` identify a row, and loading a batch twice produces exact duplicates.
"""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    lag,
    lead,
    lit,
    regexp_replace,
    row_number,
    shiftleft,
)

from scanledger.functions.aggregates import first_by, last_by, sum_money, total
from scanledger.functions.dates import month_label, parse_french_date
from scanledger.operators.identifiers import with_position_ids
from scanledger.operators.joins import skew_aware_join
from scanledger.operators.purchases import cast_line_numerics
from scanledger.operators.ranking import Order, add_global_row_number
from scanledger.schemas import CONTACT_COLUMNS, ITEM_COLUMNS

LOAD_ORDER = ("loaded_at", "batch_id", "line_no")

_MAX_PACKED_BATCH_ID = 2**31 - 1


def assign_batch_ids(
    records: DataFrame, loaded_at: datetime, last_batch_id: int = 0
) -> DataFrame:
    """Assign one batch ID per ``file_name``, in name order starting at ``last_batch_id`` + 1."""
    batches = add_global_row_number(
        records.select("file_name").distinct(), ["file_name"], "batch_id"
    )
    return skew_aware_join(records, batches, "file_name").withColumns(
        {
            "batch_id": col("batch_id") + last_batch_id,
            "loaded_at": lit(loaded_at.isoformat()).cast("timestamp_ntz"),
        }
    )


def parse_date_column(staging: DataFrame) -> DataFrame:
    """Parse the French date strings in ``date``, returning null for unparseable values."""
    return staging.withColumn("date", parse_french_date(col("date")))


def summarize_date_parsing(staging: DataFrame) -> DataFrame:
    """Return each distinct date string with its parsed date, month and row count."""
    counts = (
        staging.dropna(subset="date")
        .groupBy(col("date").alias("date_text"))
        .agg(count("*").alias("row_count"))
    )
    parsed = counts.withColumn("date", parse_french_date(col("date_text")))
    return parsed.select(
        "date_text", "date", month_label(col("date")).alias("mois"), "row_count"
    )


def aggregate_monthly_totals(staging: DataFrame) -> DataFrame:
    """Aggregate line count, distinct invoices, quantity and spend per month, using each line item's own date."""
    items = cast_line_numerics(parse_date_column(staging))
    return items.groupBy(month_label(col("date")).alias("mois")).agg(
        count("*").alias("line_count"),
        count_distinct("num_facture").alias("invoice_count"),
        total("qte").alias("qte"),
        sum_money().alias("montant"),
    )


def build_suppliers(staging: DataFrame, order: Order = LOAD_ORDER) -> DataFrame:
    """Build one row per supplier name, taking each contact field from the latest invoice where it is populated."""
    supplier_rows = parse_date_column(staging).filter(col("fournisseur").isNotNull())
    return supplier_rows.groupBy("fournisseur").agg(
        *(last_by(name, "date", *order) for name in CONTACT_COLUMNS)
    )


def build_invoices(staging: DataFrame, order: Order = LOAD_ORDER) -> DataFrame:
    """Build one row per invoice number from the first value of each field, flagging conflicting suppliers."""
    has_conflict = coalesce(F.min("fournisseur") != F.max("fournisseur"), lit(False))
    invoice_rows = parse_date_column(staging).filter(col("num_facture").isNotNull())
    return invoice_rows.groupBy("num_facture").agg(
        *(first_by(name, *order) for name in ("date", "code_client", "fournisseur")),
        has_conflict.alias("supplier_conflict"),
    )


def normalize_purchase_lines(staging: DataFrame, *position_cols: str) -> DataFrame:
    """Return typed line items with their position and invoice number, normalizing VAT labels to the form "19 %"."""
    lines = cast_line_numerics(
        staging.select(*position_cols, "num_facture", *ITEM_COLUMNS)
    )
    return lines.withColumn("tva", regexp_replace("tva", r"\A(\d+) ?%\z", "$1 %"))


def build_purchases(staging: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    """Build one typed row per staged line, with an ``id`` derived from its batch ID and line number.

    The two values are bit-packed. If the batch ID is too large to fit, such as a timestamp, its rows
    get negative IDs from `with_position_ids`, preserving any already assigned in the ``existing`` table.
    """
    batch_id = col("batch_id")
    line_no = col("line_no")
    is_packable = batch_id.between(0, _MAX_PACKED_BATCH_ID)
    packed_id = shiftleft(batch_id, 32).bitwiseOR(
        line_no.cast("bigint").bitwiseAND(0xFFFFFFFF)
    )
    lines = normalize_purchase_lines(staging, "batch_id", "line_no")
    overflow_lines = with_position_ids(
        lines.filter(~is_packable), ["batch_id"], "line_no", existing
    )
    lines_with_ids = (
        lines.filter(is_packable)
        .withColumn("id", packed_id)
        .unionByName(overflow_lines)
    )
    return lines_with_ids.select(
        batch_id, line_no, "id", "num_facture", *ITEM_COLUMNS
    ).distinct()


def build_address_history(staging: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of supplier addresses, with validity ranges based on invoice dates.

    Rows are first reduced to one per supplier and day, so the number of days bounds each window partition.
    """
    daily_addresses = (
        parse_date_column(staging.dropna(subset=["fournisseur", "adresse_f"]))
        .groupBy("fournisseur", col("date").alias("valid_from"))
        .agg(last_by("adresse_f", *LOAD_ORDER))
        .dropna(subset="valid_from")
    )
    window = Window.partitionBy("fournisseur").orderBy("valid_from")
    is_unchanged = lag("adresse_f").over(window).eqNullSafe(col("adresse_f"))
    address_changes = daily_addresses.withColumn("stayed", is_unchanged).filter(
        "NOT stayed"
    )
    return address_changes.select(
        "fournisseur",
        row_number().over(window).alias("version"),
        "adresse_f",
        "valid_from",
        lead("valid_from").over(window).alias("valid_to"),
    )
