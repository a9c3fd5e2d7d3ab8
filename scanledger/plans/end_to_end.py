"""End-to-end pipelines from scans or OCR dumps to spend aggregates."""

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from scanledger.operators import ocr, staging
from scanledger.operators.cleaning import conform_schema
from scanledger.operators.identifiers import with_position_ids
from scanledger.operators.invoice_mining import mine_supplier_invoices
from scanledger.operators.pages import LINE_KEY, PAGE_KEY, Scope, build_page_table
from scanledger.operators.ranking import sort_by_measure
from scanledger.operators.spend import aggregate_supplier_totals
from scanledger.plans.scans import INVOICE_PREFIX
from scanledger.schemas import (
    STAGING_COLUMNS,
    SUPPLIER_ITEMS_SCHEMA,
    build_string_schema,
)
from scanledger.session import run_concurrently
from scanledger.sources.csv_files import read_csv, write_csv
from scanledger.sources.filesystem import Files
from scanledger.sources.inputs import DataSource, read_pages, read_pdfs
from scanledger.sources.outputs import Destination, Output, open_output
from scanledger.sources.text_files import write_text_dump
from scanledger.workspace import stage

log = logging.getLogger(__name__)


def dumps_to_supplier_spend(
    spark: SparkSession,
    data: DataSource,
    output: Destination = None,
    scope: Scope = "page",
    recover: bool = False,
) -> DataFrame:
    """Parse the OCR dumps, write the supplier, invoice and purchase tables, and rank suppliers by spend."""
    out = open_output(spark, output)
    items = stage(mine_supplier_invoices(read_pages(spark, data), scope, recover))
    lines = staging.normalize_purchase_lines(items, *LINE_KEY)

    def save_invoices_and_rank_suppliers() -> DataFrame:
        invoices = out.save_table("facture", staging.build_invoices(items, LINE_KEY))
        return sort_by_measure(
            aggregate_supplier_totals(lines, invoices), "montant", "fournisseur"
        )

    def save_purchase_lines() -> None:
        out.tables.replace(
            "achat",
            with_position_ids(
                lines, PAGE_KEY, "line_no", out.earlier_table("achat", "id", *LINE_KEY)
            ),
        )

    def save_suppliers() -> None:
        out.tables.replace("fournisseur", staging.build_suppliers(items, LINE_KEY))

    return run_concurrently(
        spark, save_invoices_and_rank_suppliers, save_purchase_lines, save_suppliers
    )[0]


def scans_to_monthly_spend(
    spark: SparkSession,
    data: DataSource,
    output: Destination = None,
    recognizer: ocr.Recognizer = ocr.read_text_pages,
    prefix: str = INVOICE_PREFIX,
    settings: ocr.Settings = None,
) -> DataFrame:
    """Compute monthly spend from scanned invoices via OCR, text dump, CSV extraction and staging steps.

    Each step reads the persisted output of an earlier one. Rerunning with the same ``output`` skips
    completed steps, so use a separate ``output`` for each new batch of scans.
    """
    out = open_output(spark, output)

    def recognize() -> None:
        pdfs = read_pdfs(spark, data, prefix).drop("modified_at")
        out.state.replace(
            "recognized_documents", ocr.recognize_documents(pdfs, recognizer, settings)
        )

    def read_successful_pages() -> DataFrame:
        return ocr.explode_pages(
            ocr.handle_failures(out.state.read("recognized_documents"), "skip")
        )

    def write_dump() -> None:
        write_csv(
            ocr.failed_documents(out.state.read("recognized_documents")),
            out.path("failed_documents"),
        )
        write_text_dump(read_successful_pages(), out.path("ocr_dumps"), in_order=True)

    def mine() -> None:
        # Parse the stored pages rather than the dump, where a line that looks like a marker would split a document.
        items = mine_supplier_invoices(
            build_page_table(read_successful_pages()), scope="document"
        )
        write_csv(
            conform_schema(items, SUPPLIER_ITEMS_SCHEMA), out.path("mined_csv"), sep=";"
        )

    def load_staging() -> None:
        records = read_csv(
            spark, out.path("mined_csv"), ";", build_string_schema(*STAGING_COLUMNS)
        )
        out.tables.replace("mined_staging", records)

    def sum_months() -> None:
        out.tables.replace(
            "monthly_spend",
            staging.aggregate_monthly_totals(out.tables.read("mined_staging")),
        )

    _run_pending_steps(out, recognize, write_dump, mine, load_staging, sum_months)
    return out.tables.read("monthly_spend")


def _run_pending_steps(out: Output, *steps: Callable[[], None]) -> None:
    fs = Files(out.spark)
    for step in steps:
        marker_path = out.path(f"finished/{step.__name__}")
        if fs.exists(marker_path):
            log.info("Skipping %s, which finished earlier", step.__name__)
        else:
            step()
            fs.write_text(marker_path)
