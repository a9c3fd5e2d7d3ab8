"""Jobs that extract and validate invoice data from OCR text."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from scanledger.operators import (
    correction,
    invoice_checks,
    invoice_items,
    invoice_mining,
)
from scanledger.operators.cleaning import conform_schema
from scanledger.operators.pages import (
    LINE_KEY,
    LINE_POSITION_COLUMNS,
    Scope,
    line_count,
    split_lines,
    repartition_pages,
)
from scanledger.schemas import CLIENT_ITEMS_SCHEMA, ITEM_COLUMNS, SUPPLIER_ITEMS_SCHEMA
from scanledger.sources.inputs import PAGE_TABLE, DataSource, read_pages, read_table
from scanledger.sources.outputs import Destination, open_output
from scanledger.workspace import stage


def split_dump_pages(
    spark: SparkSession, data: DataSource, output: Destination = None
) -> DataFrame:
    """Split the OCR dumps on their markers into the ``dump_pages`` table, keeping file name and page number."""
    pages = read_pages(spark, data).withColumn("line_count", line_count(col("text")))
    saved_pages = open_output(spark, output).save_table(PAGE_TABLE, pages)
    return saved_pages.select(
        "source", "block_no", "doc_id", "page_no", "text", "line_count"
    )


def correct_ocr_text(
    spark: SparkSession, data: DataSource, output: Destination = None
) -> DataFrame:
    """Automatically correct misread labels, words and digits in the OCR dumps.

    Corrected pages are saved to the ``dump_pages`` table, so any extraction job can use the output as input.
    The ``ocr_corrections`` table lists every learned correction.
    """
    out = open_output(spark, output)
    pages = stage(repartition_pages(read_pages(spark, data)))
    corrections = out.save_table("ocr_corrections", correction.learn_corrections(pages))
    saved_pages = out.save_table(
        PAGE_TABLE, correction.correct_pages(pages, corrections)
    )
    return saved_pages.select(
        "source", "block_no", "doc_id", "page_no", "text", "correction_count"
    )


def score_ocr_correction(spark: SparkSession, data: DataSource) -> DataFrame:
    """Evaluate OCR correction on the proofread sample, counting the words fixed and corrupted per page.

    Corrections are learned from the dumps and the sample's raw OCR text, never from the ground truth.
    """
    eval_pages = read_table(spark, data, "proof_pages").withColumns(
        {"source": lit("proof"), "block_no": col("page_id"), "recognized": col("text")}
    )
    corpus = (
        repartition_pages(read_pages(spark, data))
        .select("text")
        .union(eval_pages.select("text"))
    )
    return correction.evaluate_corrections(
        correction.correct_pages(eval_pages, correction.learn_corrections(corpus))
    )


def mine_supplier_invoices(
    spark: SparkSession,
    data: DataSource,
    output: Destination = None,
    scope: Scope = "page",
    recover: bool = False,
) -> DataFrame:
    """Extract one row per line item with its supplier header from the dumps, and publish a single CSV file.

    The file is ``facture_csv/factures.csv``, where `scanledger.plans.tables.import_staging_csv` expects it.
    """
    items = stage(
        invoice_mining.mine_supplier_invoices(read_pages(spark, data), scope, recover)
    )
    conformed_items = conform_schema(items, SUPPLIER_ITEMS_SCHEMA)
    open_output(spark, output).publish_csv(
        "facture_csv/factures.csv", conformed_items, sep=";"
    )
    return items


def mine_client_invoices(
    spark: SparkSession,
    data: DataSource,
    output: Destination = None,
    sep: str = ";",
    scope: Scope = "page",
    recover: bool = False,
) -> DataFrame:
    """Extract one row per line item with client details from the dumps, and export to ``client_invoices``."""
    items = stage(
        invoice_mining.mine_client_invoices(read_pages(spark, data), scope, recover)
    )
    open_output(spark, output).export_csv(
        "client_invoices", conform_schema(items, CLIENT_ITEMS_SCHEMA), sep
    )
    return items


def mine_multipage_invoices(spark: SparkSession, data: DataSource) -> DataFrame:
    """Extract line items with document-scoped headers, since later pages rarely repeat the header."""
    return invoice_mining.mine_supplier_invoices(
        read_pages(spark, data), scope="document"
    )


def mine_recovered_invoices(spark: SparkSession, data: DataSource) -> DataFrame:
    """Extract line items, including repaired ones, with document-scoped headers for maximum coverage."""
    return invoice_mining.mine_supplier_invoices(
        read_pages(spark, data), scope="document", recover=True
    )


def invoice_header_fields(spark: SparkSession, data: DataSource) -> DataFrame:
    """Extract every header value with its position, so that documents without line items are also searchable."""
    return invoice_mining.extract_header_values(read_pages(spark, data))


def summarize_invoices(
    spark: SparkSession, data: DataSource, output: Destination = None
) -> DataFrame:
    """Export each page's invoice number, supplier, contacts, product and totals to ``invoice_summary``."""
    summary = stage(invoice_mining.summarize_invoices(read_pages(spark, data)))
    open_output(spark, output).export_csv(
        "invoice_summary", summary.drop(*LINE_POSITION_COLUMNS), sep=";"
    )
    return summary


def recover_line_items(
    spark: SparkSession, data: DataSource, output: Destination = None
) -> DataFrame:
    """Classify each line item as exact, repaired or rejected, and save the rejected text to ``rejected_lines``."""
    parsed_items = invoice_items.recover_line_items(
        split_lines(read_pages(spark, data))
    )
    is_rejected = col("status") == invoice_items.REJECTED
    items = stage(
        parsed_items.select(
            *LINE_KEY,
            "status",
            *ITEM_COLUMNS,
            when(is_rejected, col("line")).alias("line")
        )
    )
    open_output(spark, output).tables.replace(
        "rejected_lines", items.filter(is_rejected).select(*LINE_KEY, "line")
    )
    return items.drop("line")


def extract_vat_breakdown(spark: SparkSession, data: DataSource) -> DataFrame:
    """Extract the VAT table from each invoice footer and validate each tax amount against its base and rate."""
    return invoice_mining.extract_vat_rows(read_pages(spark, data))


def warranty_serials(spark: SparkSession, data: DataSource) -> DataFrame:
    """Extract serial numbers from invoices, each with its product and warranty end date."""
    return invoice_mining.extract_warranty_serials(read_pages(spark, data))


def flat_text_headers(spark: SparkSession, data: DataSource) -> DataFrame:
    """Extract invoice number, client, date and amount due from the single-line OCR export, one row per file."""
    return invoice_mining.extract_flat_text_headers(
        read_table(spark, data, "ocr_texts")
    )


def reconcile_invoice_totals(spark: SparkSession, data: DataSource) -> DataFrame:
    """Check that each scanned invoice's totals are consistent and reconcile with its extracted line items."""
    return invoice_checks.reconcile_totals(read_pages(spark, data))


def extraction_coverage(spark: SparkSession, data: DataSource) -> DataFrame:
    """Compute extraction coverage per supplier, to identify invoice layouts that need new rules."""
    return invoice_checks.compute_extraction_coverage(read_pages(spark, data))


def rescanned_invoices(spark: SparkSession, data: DataSource) -> DataFrame:
    """Find duplicate scans of an invoice, so that only the first copy is booked."""
    return invoice_checks.rescanned_invoices(read_pages(spark, data))
