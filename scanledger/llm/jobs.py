"""Corpus jobs. Each reads full tables from ``data`` and applies one operator with its default settings.

The input tables are ``documents`` (doc_id, text, lang), ``labels`` (doc_id, quality), ``benchmark``
(item_id, text), ``pages`` (page_id, url, html) and ``blocklist`` (entry).
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    crc32,
    lit,
    lower,
    lpad,
    sha2,
    size,
)

from scanledger.llm.capture_index import build_capture_index
from scanledger.llm.decontamination import find_contamination
from scanledger.llm.language import fit_language_model, identify_languages
from scanledger.llm.licenses import scan_licenses
from scanledger.llm.packing import PackingConfig, pack_documents
from scanledger.llm.quality import score_quality
from scanledger.llm.simhash import near_duplicate_groups
from scanledger.llm.substring_dedup import remove_repeated_text
from scanledger.llm.token_store import read_tokens, write_tokens
from scanledger.llm.tokenizer import DocumentEncoder, vocabulary_file
from scanledger.llm.url_filter import ALLOW, BLOCK, filter_urls
from scanledger.llm.warc import write_archives
from scanledger.sources.inputs import DataSource, read_table, read_tables
from scanledger.workspace import new_folder

# Manual overrides that take precedence over the blocklist.
URL_RULES = {
    "org/": ALLOW,
    "example.org/es/": BLOCK,
    "example.org/en/1": BLOCK,
    "com/fr/": ALLOW,
    "com/de/": BLOCK,
}


def document_languages(spark: SparkSession, data: DataSource) -> DataFrame:
    """Predict each document's language, training on 80% of the documents and flagging the rest as held out."""
    is_held_out = coalesce(crc32(col("doc_id").cast("string")) % 5 == 0, lit(True))
    documents = read_table(spark, data, "documents").select(
        "doc_id", "text", "lang", is_held_out.alias("held_out")
    )
    model = fit_language_model(documents.filter("NOT held_out"))
    return identify_languages(documents, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def token_files(
    spark: SparkSession,
    data: DataSource,
    folder: str | None = None,
    tokenizers: str | None = None,
) -> DataFrame:
    """Write all documents to a token store, then read back each one's offset, token count and checksum."""
    folder = folder or new_folder(spark, "tokens")
    encoder = DocumentEncoder(
        vocabulary_file("word_bpe_49k.json", tokenizers), end_id=1
    )
    write_tokens(read_table(spark, data, "documents"), folder, encoder)
    return read_tokens(spark, folder).select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def document_quality(spark: SparkSession, data: DataSource) -> DataFrame:
    """Return each document's rule statistics, anomaly score and whether it passes the quality filter."""
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    scored = score_quality(*read_tables(spark, data, "documents", "labels"))
    return scored.select("doc_id", *count_cols, "base_failed", "kept", "anomaly_score")


def benchmark_overlap(spark: SparkSession, data: DataSource) -> DataFrame:
    """Report how many words of each document overlap with the benchmark, and which items they match."""
    return find_contamination(
        *read_tables(spark, data, "documents", "benchmark")
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
        "spans",
    )


def deduplicated_texts(spark: SparkSession, data: DataSource) -> DataFrame:
    """Deduplicate text by removing paragraphs and passages of 50 words or more that appear in an earlier document."""
    deduplicated = remove_repeated_text(
        read_table(spark, data, "documents").select("doc_id", "text")
    )
    return deduplicated.select(
        "doc_id", "text", "n_removed_words", "removed_spans", "duplicate_of"
    )


def simhash_groups(spark: SparkSession, data: DataSource) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id in its near-duplicate cluster."""
    fingerprint_hex = lower(lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint")
    return near_duplicate_groups(read_table(spark, data, "documents")).select(
        "doc_id", fingerprint_hex, "component_id"
    )


def packed_pieces(
    spark: SparkSession, data: DataSource, tokenizers: str | None = None
) -> DataFrame:
    """Pack all documents into sequences of 1,024 tokens, and return each piece's position and checksum."""
    return training_pieces(read_table(spark, data, "documents"), tokenizers).drop("ids")


def url_verdicts(
    spark: SparkSession, data: DataSource, blocklist: DataFrame | None = None
) -> DataFrame:
    """Allow or block each page using the URL rules and a blocklist, which defaults to the ``blocklist`` table."""
    blocklist = read_table(spark, data, "blocklist") if blocklist is None else blocklist
    verdicts = filter_urls(
        read_table(spark, data, "pages").select("page_id", "url"), blocklist, URL_RULES
    )
    return verdicts.select("page_id", "host", "path", "rule", "verdict", "is_listed")


def document_licenses(spark: SparkSession, data: DataSource) -> DataFrame:
    """Return the licenses detected in each document, their match locations and the most restrictive usage category."""
    scanned = scan_licenses(read_table(spark, data, "documents"))
    return scanned.select("doc_id", "licenses", "license_use", "license_matches")


def archived_pages(
    spark: SparkSession, data: DataSource, folder: str | None = None
) -> DataFrame:
    """Write all pages to WARC archives, and return the capture index built from those archives."""
    folder = folder or new_folder(spark, "archives")
    write_archives(read_table(spark, data, "pages"), folder)
    record_cols = (
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
    )
    return build_capture_index(spark, folder).select(
        *record_cols, "url_key", "capture_no", "position"
    )


def training_pieces(documents: DataFrame, tokenizers: str | None = None) -> DataFrame:
    """Tokenize documents with byte-level BPE, pack them, and return each piece with its ``ids`` and their checksum."""
    encoder = DocumentEncoder(
        vocabulary_file("byte_bpe_50k.json", tokenizers), end_id=2
    )
    return pack_documents(documents, encoder, PackingConfig(capacity=1024)).select(
        "doc_id",
        "piece",
        "start",
        "length",
        crc32("ids").alias("ids_crc32"),
        "sequence_id",
        "offset",
        "ids",
    )


JOBS = (
    document_languages,
    document_quality,
    document_licenses,
    url_verdicts,
    simhash_groups,
    deduplicated_texts,
    benchmark_overlap,
    token_files,
    packed_pieces,
    archived_pages,
)
