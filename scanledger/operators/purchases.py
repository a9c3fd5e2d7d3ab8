"""Cast and join the three purchase tables: lines (achat), invoices (facture) and suppliers (fournisseur).

The tables arrive as text exports with no key constraints. The plain joins here do not deduplicate, so a
duplicate key multiplies lines. `get_latest_invoice_headers` deduplicates to one row per invoice.
Null keys never match. Amounts are used as printed and are never recomputed from quantity and price.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, count, struct, when

from scanledger.functions.aggregates import sum_money, total
from scanledger.functions.dates import coerce_date, month_label
from scanledger.functions.numbers import coerce_number
from scanledger.functions.text import null_if_empty
from scanledger.operators.joins import skew_aware_join
from scanledger.schemas import CONTACT_COLUMNS, ITEM_COLUMNS, MONEY

NUMERIC_COLUMN_TYPES = {"qte": "int", "prix_unit": MONEY, "montant": MONEY}


def cast_line_numerics(lines: DataFrame) -> DataFrame:
    """Cast quantity, unit price and amount to numeric types if they are still strings."""
    string_columns = [
        name
        for name, data_type in lines.dtypes
        if name in NUMERIC_COLUMN_TYPES and data_type == "string"
    ]
    return lines.withColumns(
        {
            name: coerce_number(col(name), NUMERIC_COLUMN_TYPES[name])
            for name in string_columns
        }
    )


def cast_invoice_date(facture: DataFrame) -> DataFrame:
    """Cast the invoice date to a date type if it is still a string."""
    return (
        facture.withColumn("date", coerce_date(col("date")))
        if ("date", "string") in facture.dtypes
        else facture
    )


def validate_lines(achat: DataFrame) -> DataFrame:
    """Apply `cast_line_numerics` and list the columns whose non-empty values failed to parse in ``bad_columns``."""
    typed = cast_line_numerics(
        achat.withColumn("printed", struct(*NUMERIC_COLUMN_TYPES))
    )
    cast_failures = [
        when((col(f"printed.{name}") != "") & col(name).isNull(), name)
        for name in NUMERIC_COLUMN_TYPES
    ]
    return typed.select(
        "id",
        "num_facture",
        *ITEM_COLUMNS,
        null_if_empty(concat_ws(",", *cast_failures)).alias("bad_columns"),
    )


def has_text(column: str) -> Column:
    """Return whether a column is neither null nor empty."""
    return col(column) != ""


def join_invoices(achat: DataFrame, facture: DataFrame) -> DataFrame:
    """Inner join lines to invoices on invoice number. Unmatched lines are dropped."""
    invoices = cast_invoice_date(facture).select(
        "num_facture", "date", "code_client", "fournisseur"
    )
    return cast_line_numerics(achat).join(invoices, "num_facture")


def purchase_facts(
    achat: DataFrame, facture: DataFrame, fournisseur: DataFrame
) -> DataFrame:
    """Inner join the output of `join_invoices` to suppliers on supplier name."""
    facts = join_invoices(achat, facture).join(fournisseur, "fournisseur")
    return facts.select(
        "id",
        "num_facture",
        *ITEM_COLUMNS,
        "date",
        "code_client",
        "fournisseur",
        *CONTACT_COLUMNS,
    )


def attach_invoice(achat: DataFrame, facture: DataFrame, *columns: str) -> DataFrame:
    """Left join invoice columns onto each line. Requesting ``date`` also adds its month as ``mois``."""
    lines = cast_line_numerics(achat).join(
        cast_invoice_date(facture).select("num_facture", *columns),
        "num_facture",
        "left",
    )
    return (
        lines.withColumn("mois", month_label(col("date")))
        if "date" in columns
        else lines
    )


def attach_supplier(achat: DataFrame, facture: DataFrame) -> DataFrame:
    """Add the supplier to each line."""
    return attach_invoice(achat, facture, "fournisseur")


def attach_date(achat: DataFrame, facture: DataFrame) -> DataFrame:
    """Add the invoice date and its month to each line."""
    return attach_invoice(achat, facture, "date")


def get_latest_invoice_headers(facture: DataFrame) -> DataFrame:
    """Return the last loaded row per invoice number, breaking ties by the greatest date, client and supplier."""
    latest = F.max(struct("loaded_at", "date", "code_client", "fournisseur"))
    valid_rows = facture.filter(col("num_facture").isNotNull())
    return cast_invoice_date(
        valid_rows.groupBy("num_facture")
        .agg(latest.alias("latest"))
        .select("num_facture", "latest.*")
    )


def join_required_headers(
    lines: DataFrame, facture: DataFrame, *required_columns: str
) -> DataFrame:
    """Inner join each line to its latest invoice header, excluding headers with a null in ``required_columns``."""
    headers = (
        get_latest_invoice_headers(facture)
        .drop("loaded_at")
        .dropna(subset=list(required_columns))
    )
    return skew_aware_join(cast_line_numerics(lines), headers, "num_facture")


def line_measures() -> list[Column]:
    """Return the ``line_count``, ``qte`` and ``montant`` aggregate expressions for lines cast to numeric types."""
    return [
        count("*").alias("line_count"),
        total("qte").alias("qte"),
        sum_money().alias("montant"),
    ]


def aggregate_invoice_totals(achat: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Compute `line_measures` and any extra aggregates per invoice number, including the null key.

    Reports that need no line-level detail start here, so each invoice enters their joins as a single row.
    """
    return (
        cast_line_numerics(achat)
        .groupBy("num_facture")
        .agg(*line_measures(), *extra_aggs)
    )


def aggregate_totals_with_headers(
    achat: DataFrame, facture: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join invoice totals to the latest headers. Both are partitioned by invoice number, so this adds no shuffle."""
    return aggregate_invoice_totals(achat).join(
        get_latest_invoice_headers(facture), "num_facture", how
    )
