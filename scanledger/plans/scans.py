"""Jobs that process scanned files and page images.

``recognizer`` converts a document's bytes to per-page text. The default handles documents that are already
text; pass `scanledger.engines.tesseract` or a custom function for real scans. ``settings`` are passed to
it as keyword arguments, such as ``{"binarized": False, "language": "eng"}``.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, lit, sha2

from scanledger import engines
from scanledger.functions.text import excerpt
from scanledger.operators import images, ocr, ocr_history
from scanledger.operators.joins import union_all
from scanledger.operators.pages import format_dump_block, build_page_table
from scanledger.operators.profiling import compare_pages
from scanledger.sources.csv_files import (
    read_document_text,
    write_csv,
    write_document_text,
)
from scanledger.sources.documents import read_documents
from scanledger.sources.inputs import (
    DataSource,
    fetch_scans,
    find_table,
    read_pdfs,
    read_scan_listing,
    read_table,
)
from scanledger.sources.ocr_journal import OcrJournal
from scanledger.sources.outputs import Destination, Output, open_output
from scanledger.sources.text_files import read_text_dump, write_text_dump
from scanledger.workspace import stage

INVOICE_PREFIX = "facture/"


def scan_folder_inventory(spark: SparkSession, data: DataSource) -> DataFrame:
    """Count the objects and bytes in the document store by folder and file type, to size an OCR run."""
    return ocr.build_folder_inventory(read_scan_listing(spark, data))


def load_scans_by_prefix(
    spark: SparkSession, data: str, prefix: str = INVOICE_PREFIX
) -> DataFrame:
    """Load every PDF under ``prefix`` in the document store ``data`` and return its size and SHA-256 digest.

    Objects outside the prefix are neither listed nor read.
    """
    size = length("content").cast("long")
    digest = sha2("content", 256)
    return read_documents(spark, data, prefix).select(
        "object_key", size.alias("byte_count"), digest.alias("digest")
    )


def recognize_pages(
    spark: SparkSession,
    data: DataSource,
    recognizer: ocr.Recognizer = ocr.read_text_pages,
    settings: ocr.Settings = None,
    on_failure: ocr.FailurePolicy = "keep",
) -> DataFrame:
    """Return the OCR text of every PDF page, with a short excerpt for manual review."""
    pages = ocr.recognize_pages(
        read_pdfs(spark, data).drop("modified_at"), recognizer, settings
    )
    result = ocr.handle_failures(
        pages.withColumn("excerpt", excerpt(col("text"))), on_failure
    )
    return result.select("doc_id", "page_no", "text", "excerpt", "error")


def ocr_scans_to_dump(
    spark: SparkSession,
    data: DataSource,
    output: Destination = None,
    recognizer: ocr.Recognizer = ocr.read_text_pages,
    prefix: str = INVOICE_PREFIX,
    settings: ocr.Settings = None,
) -> DataFrame:
    """Run OCR on scanned invoices and write the marker-delimited text dump read by the extraction jobs.

    Returns the dump block for each page. Failed documents are listed in ``failed_documents``.
    """
    out = open_output(spark, output)
    pages = ocr.explode_pages(
        _recognize_and_record_failures(
            read_pdfs(spark, data, prefix), recognizer, settings, out
        )
    )
    write_text_dump(pages, out.path("ocr_dumps"), in_order=True)
    return pages.select(
        "doc_id",
        "page_no",
        format_dump_block(*map(col, ("doc_id", "page_no", "text"))).alias("block"),
    )


def verify_text_dump(
    spark: SparkSession,
    data: DataSource,
    output: Destination = None,
    recognizer: ocr.Recognizer = ocr.read_text_pages,
    prefix: str = INVOICE_PREFIX,
    settings: ocr.Settings = None,
) -> DataFrame:
    """Write the text dump, read it back as the extraction jobs do, and report whether each document round-trips.

    The format has no escaping, so an OCR line that looks like a marker splits its page in two.
    """
    out = open_output(spark, output)
    pages = ocr.explode_pages(
        _recognize_and_record_failures(
            read_pdfs(spark, data, prefix), recognizer, settings, out
        )
    )
    write_text_dump(pages, out.path("ocr_dumps"), in_order=True)
    return compare_pages(
        build_page_table(pages), read_text_dump(spark, out.path("ocr_dumps"))
    )


def ocr_scans_to_csv(
    spark: SparkSession,
    data: DataSource,
    output: Destination = None,
    recognizer: ocr.Recognizer = ocr.read_text_pages,
    prefix: str = INVOICE_PREFIX,
    settings: ocr.Settings = None,
) -> DataFrame:
    """Run OCR on scanned invoices and export each document's text as a single searchable CSV line.

    Returns the rows read back from the export. Failed documents are listed in ``failed_documents``.
    """
    out = open_output(spark, output)
    documents = _recognize_and_record_failures(
        read_pdfs(spark, data, prefix), recognizer, settings, out
    )
    write_document_text(
        ocr.concat_document_pages(documents, ""), out.path("ocr_texts_export")
    )
    return read_document_text(spark, out.path("ocr_texts_export"))


def ocr_scanned_pdfs(
    spark: SparkSession,
    data: DataSource,
    output: Destination = None,
    renderer: images.Renderer = engines.render_with_poppler,
    engine: images.Engine = engines.read_with_tesseract,
    dpi: int = 300,
    table: str = "scan_files",
    settings: ocr.Settings = None,
) -> DataFrame:
    """Render every PDF, binarize its pages, run OCR and save the results to the ``scanned_pages`` table.

    Pages in ``page_images`` are already rendered by a scanner and enter at the binarization step.
    The ``origin`` column identifies the source, and unreadable inputs keep a row with their ``error``.
    ``settings`` are passed to the engine as keyword arguments.
    """
    pdfs = read_pdfs(spark, data, table=table).drop("modified_at")
    engine = partial(engine, **(settings or {}))
    pages_by_origin = {
        "pdf": ocr.recognize_pages(
            pdfs, images.ScanRecognizer(renderer, engine), {"dpi": dpi}
        )
    }
    if (page_images := find_table(spark, data, "page_images")) is not None:
        pages_by_origin["image"] = images.recognize_images(page_images, engine)
    pages = union_all(
        df.select(lit(origin).alias("origin"), "doc_id", "page_no", "text", "error")
        for origin, df in pages_by_origin.items()
    )
    return open_output(spark, output).save_table("scanned_pages", pages)


def incremental_ocr(
    spark: SparkSession,
    data: DataSource,
    output: Destination = None,
    recognizer: ocr.Recognizer = ocr.read_text_pages,
    backlog_before: str | None = "2024-01-01 00:00:00",
    settings: ocr.Settings = None,
    save_every_seconds: float = 120,
) -> DataFrame:
    """Run OCR only on new, modified or previously failed PDFs, and return the processing status table.

    If there is no status table yet, objects modified before ``backlog_before`` are backfilled in a separate
    run, so that the archive is in the page table before recent uploads are processed. Tasks checkpoint their
    results every ``save_every_seconds`` and on failure, and an interrupted run resumes from those checkpoints.
    """
    out = open_output(spark, output)
    store = out.state

    def process_batch(listing: DataFrame) -> None:
        run_no = store.version("ocr_record") + 1
        if store.version("ocr_pages") < run_no:
            journal = OcrJournal(
                spark, out.path(f"ocr_journal/{run_no}"), save_every_seconds
            )
            if run_no > 1:
                listing = ocr_history.find_pending_documents(
                    listing, store.read("ocr_record")
                )
            pending = stage(
                listing.join(
                    journal.versions(), ["object_key", "modified_at"], "left_anti"
                )
            )
            for chunk in fetch_scans(spark, data, pending):
                journal.recognize(chunk, partial(recognizer, **(settings or {})))
            # Save pages and statuses in a single write so they stay consistent if the run is interrupted.
            store.append(
                "ocr_pages",
                ocr.explode_pages(journal.documents()).withColumn("run", lit(run_no)),
                version=run_no,
            )
        store.replace(
            "ocr_record", ocr_history.build_processing_status(store.read("ocr_pages"))
        )

    pdfs = ocr.select_documents(read_scan_listing(spark, data, sizes=False))
    if backlog_before and not store.exists("ocr_record"):
        process_batch(
            pdfs.filter(col("modified_at") < lit(backlog_before).cast("timestamp_ntz"))
        )
    process_batch(pdfs)
    return store.read("ocr_record").select(
        "object_key", "status", "page_count", "first_run", "attempts"
    )


def binarize_pages(
    spark: SparkSession, data: DataSource, output: Destination = None
) -> DataFrame:
    """Binarize and save every page image for OCR, and return its threshold and digest."""
    pages = images.binarize_pages(read_table(spark, data, "page_images"))
    saved_pages = open_output(spark, output).save_table("binarized_pages", pages)
    return saved_pages.select(
        "doc_id",
        "page_no",
        "threshold",
        "white_pixels",
        sha2("pixels", 256).alias("digest"),
    )


def screen_page_images(spark: SparkSession, data: DataSource) -> DataFrame:
    """Flag page images that are corrupt, blank or dark enough to need inverting before OCR."""
    return images.check_page_quality(read_table(spark, data, "page_images"))


def _recognize_and_record_failures(
    files: DataFrame, recognizer: ocr.Recognizer, settings: ocr.Settings, out: Output
) -> DataFrame:
    """Record OCR failures and return the successful documents, materializing results first to avoid repeating OCR."""
    documents = stage(
        ocr.recognize_documents(files.drop("modified_at"), recognizer, settings)
    )
    write_csv(ocr.failed_documents(documents), out.path("failed_documents"))
    return ocr.handle_failures(documents, "skip")
