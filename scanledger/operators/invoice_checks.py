"""Document-level checks on scanned invoices. Pages are parsed independently, and only the results are aggregated."""

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    exists,
    lit,
    size,
    try_element_at,
    when,
)

from scanledger.functions.aggregates import first_by, last_by, sum_money
from scanledger.functions.dates import parse_french_date
from scanledger.functions.numbers import PRINTED_AMOUNT, parse_amount
from scanledger.functions.text import first_line_capture, line_captures
from scanledger.operators.invoice_headers import (
    DATE,
    INVOICE_NUMBER,
    SUPPLIER,
    HeaderRule,
)
from scanledger.operators.invoice_items import (
    EXACT,
    REJECTED,
    REPAIRED,
    extract_page_items,
)
from scanledger.operators.pages import DOCUMENT_KEY, repartition_pages
from scanledger.operators.ranking import running_totals
from scanledger.schemas import MONEY_TOTAL

# Label patterns for the invoice footer totals: before tax, VAT, stamp duty and amount due.
TOTAL_LABELS = {
    "total_ht": r"Total H\. Taxes TND",
    "total_tva": r"Total TVA",
    "timbre": r"Timbre Fiscal",
    "net_a_payer": r"Net [àa] Payer",
}
TOLERANCE = Decimal("0.010")


def reconcile_totals(pages: DataFrame) -> DataFrame:
    """Return each document's printed totals and whether they reconcile with each other and with the line items.

    Item amounts include tax on some invoices only, so they may match the total before or after VAT.
    """
    text = col("text")

    def extract_last_amount(label: str) -> Column:
        return try_element_at(
            line_captures(text, rf"{label}[:\s]*({PRINTED_AMOUNT})", ignore_case=True),
            lit(-1),
        )

    def add_item_amount(acc: Column, item: Column) -> Column:
        return (acc + coalesce(item["montant"], lit(0))).cast(MONEY_TOTAL)

    def is_close(left: Column, right: Column) -> Column:
        return F.abs(left - right) <= TOLERANCE

    per_page = repartition_pages(pages).withColumns(
        {
            **{
                name: extract_last_amount(label) for name, label in TOTAL_LABELS.items()
            },
            "items_total": aggregate(
                extract_page_items(text), lit(0).cast(MONEY_TOTAL), add_item_amount
            ),
        }
    )
    documents = per_page.groupBy(*DOCUMENT_KEY, "doc_id").agg(
        *(last_by(name, "block_no") for name in TOTAL_LABELS),
        sum_money("items_total").alias("items_total"),
    )
    before_tax, vat, stamp_duty, amount_due, items_total = map(
        col, (*TOTAL_LABELS, "items_total")
    )
    return (
        documents.withColumnRenamed("doc_block", "block_no")
        .withColumns({name: parse_amount(col(name)) for name in TOTAL_LABELS})
        .withColumn("totals_agree", is_close(before_tax + vat + stamp_duty, amount_due))
        .withColumn(
            "items_agree",
            when(
                vat.isNotNull(),
                is_close(items_total, before_tax)
                | is_close(items_total, before_tax + vat),
            ),
        )
    )


def compute_extraction_coverage(pages: DataFrame) -> DataFrame:
    """Report per-supplier extraction coverage of invoice numbers, dates and items, with line counts by parse status."""
    status_columns = {
        status: f"{status}_lines" for status in (EXACT, REPAIRED, REJECTED)
    }
    line_sums = [F.sum(name).alias(name) for name in status_columns.values()]
    dates = line_captures(col("text"), DATE.pattern)

    def count_lines(status: str) -> Column:
        return size(F.filter("items", lambda item: item["status"] == status))

    per_page = (
        repartition_pages(pages)
        .withColumn("items", extract_page_items(col("text")))
        .select(
            *DOCUMENT_KEY,
            "block_no",
            _extract_first_match(SUPPLIER),
            _extract_first_match(INVOICE_NUMBER),
            exists(dates, lambda date: parse_french_date(date).isNotNull()).alias(
                "dated"
            ),
            *(
                count_lines(status).alias(name)
                for status, name in status_columns.items()
            ),
        )
    )
    documents = per_page.groupBy(*DOCUMENT_KEY).agg(
        first_by("fournisseur", "block_no"),
        count("*").alias("page_count"),
        (count("num_facture") > 0).alias("numbered"),
        bool_or("dated").alias("dated"),
        *line_sums,
    )
    return documents.groupBy("fournisseur").agg(
        count("*").alias("document_count"),
        F.sum("page_count").alias("page_count"),
        count_if("numbered").alias("with_number"),
        count_if("dated").alias("with_date"),
        count_if(col("exact_lines") + col("repaired_lines") == 0).alias(
            "without_items"
        ),
        *line_sums,
    )


def rescanned_invoices(pages: DataFrame) -> DataFrame:
    """Return documents with a duplicate supplier and invoice number, numbered in arrival order."""
    invoice_key = ["fournisseur", "num_facture"]
    documents = (
        repartition_pages(pages)
        .select(
            "*", _extract_first_match(SUPPLIER), _extract_first_match(INVOICE_NUMBER)
        )
        .groupBy(*DOCUMENT_KEY, "doc_id", "written_at")
        .agg(*(first_by(name, "block_no") for name in invoice_key))
        .dropna(subset=invoice_key)
    )
    numbered = running_totals(
        documents, ["written_at", *DOCUMENT_KEY], {"copy_no": lit(1)}, by=invoice_key
    )
    return (
        numbered.withColumnsRenamed(
            {"doc_block": "block_no", "copy_no_total": "copies"}
        )
        .filter("copies > 1")
        .select("source", "block_no", "doc_id", *invoice_key, "copy_no", "copies")
    )


def _extract_first_match(rule: HeaderRule) -> Column:
    return first_line_capture(col("text"), rule.pattern).alias(rule.column)
