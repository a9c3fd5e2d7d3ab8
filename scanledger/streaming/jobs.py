"""Streaming jobs. Each reads the folder ``data``, stores its tables and checkpoints under ``output``, and
returns its result when the stream ends. When restarted with the same ``output``, it processes only new files.
"""

from pyspark.sql import DataFrame, SparkSession

from scanledger.operators import ocr
from scanledger.operators.invoice_mining import mine_supplier_invoices
from scanledger.operators.joins import union_all
from scanledger.operators.pages import split_pages
from scanledger.schemas import TABLE_SCHEMAS, to_ddl
from scanledger.sources.documents import fetch_objects
from scanledger.sources.inputs import read_table
from scanledger.sources.outputs import Destination, open_output
from scanledger.sources.text_files import fetch_pages
from scanledger.streaming.runner import StreamSource, Pace, StreamTable
from scanledger.streaming.sinks import (
    InvoiceDeliveries,
    LineMatching,
    MonthlySpend,
    ResumeAssembly,
)


def stream_mine_dumps(
    spark: SparkSession, data: str, output: Destination = None, pace: Pace = Pace()
) -> DataFrame:
    """Extract invoice items from each incoming OCR dump and append them to the ``mined_items`` table."""

    def extract_items(pages: DataFrame) -> DataFrame:
        return mine_supplier_invoices(pages, keep=["written_at"])

    def append_items(batch_df: DataFrame, batch_id: int) -> None:
        items.append(
            extract_items(
                fetch_pages(batch_df, folder) if folder else split_pages(batch_df)
            ),
            batch_id,
        )

    out = open_output(spark, output)
    source = StreamSource(data, out, "mine_dumps", pace)
    empty_dumps = spark.createDataFrame([], to_ddl(TABLE_SCHEMAS["ocr_dumps"]))
    items = StreamTable(
        out.state, "mined_items", extract_items(split_pages(empty_dumps)).schema
    )
    folder = source.raw_folder("ocr_dumps")
    source.run(
        source.files(folder) if folder else source.table("ocr_dumps"), append_items
    )
    return items.read()


def stream_ocr_daily_counts(
    spark: SparkSession,
    data: str,
    output: Destination = None,
    pace: Pace = Pace(),
    recognizer: ocr.Recognizer = ocr.read_text_pages,
    settings: ocr.Settings = None,
) -> DataFrame:
    """Run OCR on PDFs as they are uploaded, and count documents, failures and pages per day and folder."""
    out = open_output(spark, output)
    source = StreamSource(data, out, "ocr_daily_counts", pace)
    if folder := source.raw_folder("scan_files"):
        scans = fetch_objects(ocr.select_documents(source.files(folder)), folder)
    else:
        scans = ocr.select_documents(source.table("scan_files"))
    counts = ocr.compute_daily_counts(ocr.recognize_pages(scans, recognizer, settings))
    table = StreamTable(out.state, "ocr_daily_counts", counts.schema)

    def overwrite_counts(batch_df: DataFrame, _batch_id: int) -> None:
        # A replayed batch must be recomputed, or Spark would not commit its state.
        out.state.replace(table.name, batch_df)

    # One row per day and folder is small enough to keep in Spark's state store and overwrite in full.
    source.run(counts, overwrite_counts, mode="complete")
    return table.read()


def stream_assemble_resumes(
    spark: SparkSession, data: str, output: Destination = None, pace: Pace = Pace()
) -> DataFrame:
    """Assemble CVs from late, duplicate or out-of-order pages, and emit each CV once, when it is complete."""
    out = open_output(spark, output)
    source = StreamSource(data, out, "assemble_resumes", pace)
    sink = ResumeAssembly(out.state)
    source.run(source.table("cv_pages"), sink.apply)
    return sink.result()


def stream_upsert_invoices(
    spark: SparkSession, data: str, output: Destination = None, pace: Pace = Pace()
) -> DataFrame:
    """Upsert each invoice's latest delivery, line count and total as staged rows and corrections arrive."""
    out = open_output(spark, output)
    source = StreamSource(data, out, "upsert_invoices", pace)
    sink = InvoiceDeliveries(out.state)
    source.run(source.table("facture_temp"), sink.apply)
    return sink.result()


def stream_monthly_spend(
    spark: SparkSession, data: str, output: Destination = None, pace: Pace = Pace()
) -> DataFrame:
    """Incrementally aggregate line count, quantity and spend per supplier and month as purchase lines arrive."""
    out = open_output(spark, output)
    source = StreamSource(data, out, "monthly_spend", pace)
    sink = MonthlySpend(out.state, read_table(spark, data, "facture"))
    source.run(source.table("achat"), sink.apply)
    return sink.result()


def stream_match_lines_to_invoices(
    spark: SparkSession, data: str, output: Destination = None, pace: Pace = Pace()
) -> DataFrame:
    """Join purchase lines to the invoice headers loaded within 24 hours of them, keeping unmatched lines."""
    out = open_output(spark, output)
    source = StreamSource(data, out, "match_lines", pace)
    sink = LineMatching(out.state)
    lines = source.table("achat").select("id", "num_facture", "loaded_at")
    headers = source.table("facture").select("num_facture", "loaded_at", "fournisseur")
    source.run(union_all([lines, headers]), sink.apply)
    return sink.result()
