"""Track OCR run history and find the documents that still need processing.

The history is an append-only table of *attempts*: the output of `scanledger.operators.ocr.recognize_pages`
with the object's ``modified_at`` and the ``run`` number.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, size, struct, when

from scanledger.operators.joins import skew_aware_join


def build_processing_status(attempts: DataFrame) -> DataFrame:
    """Return one row per object with its latest status and the number of runs that attempted it."""
    latest = F.max(struct("run", "modified_at", "page_count"))
    return (
        attempts.filter(col("page_no") <= 1)
        .groupBy(col("doc_id").alias("object_key"))
        .agg(
            when(latest["page_count"] > 0, "done").otherwise("failed").alias("status"),
            latest["page_count"].alias("page_count"),
            F.min("run").alias("first_run"),
            size(collect_set("run")).alias("attempts"),
            latest["run"].alias("last_run"),
            latest["modified_at"].alias("modified_at"),
        )
    )


def find_pending_documents(
    listing: DataFrame, processing_status: DataFrame
) -> DataFrame:
    """Return the objects that are new, modified or failed, based on the output of `build_processing_status`."""
    return listing.join(
        processing_status.filter("status = 'done'"),
        ["object_key", "modified_at"],
        "left_anti",
    )


def get_latest_pages(attempts: DataFrame) -> DataFrame:
    """Return the pages of each object's latest version, from its most recent attempt only."""
    latest = build_processing_status(attempts).select(
        col("object_key").alias("doc_id"), col("last_run").alias("run"), "modified_at"
    )
    pages = skew_aware_join(
        attempts.filter(col("error").isNull()), latest, latest.columns, "left_semi"
    )
    return pages.select("doc_id", "page_no", "text")
