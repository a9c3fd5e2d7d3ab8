"""SQL definitions of the jobs in `scanledger.plans.scans`, assuming the plain-text recognizer."""

PDFS = """(
    SELECT object_key, modified_at, string_split(nullif(try(decode(content)), ''), chr(12)) AS pages
    FROM scan_files WHERE lower(object_key) LIKE '%.pdf'
)"""

PDF_PAGES = f"""(
    SELECT object_key AS doc_id, generate_subscripts(pages, 1)::INTEGER AS page_no, unnest(pages) AS text FROM {PDFS}
)"""

FOLDER = "if(contains(object_key, '/'), split_part(object_key, '/', 1), '')"

SCAN_FOLDER_INVENTORY = f"""
SELECT {FOLDER} AS folder, if(contains(name, '.'), lower(split_part(name, '.', -1)), '') AS suffix,
    count(*) AS object_count, count(*) FILTER (octet_length(content) = 0) AS empty_count,
    sum(octet_length(content))::BIGINT AS total_bytes, max(modified_at) AS last_modified
FROM (SELECT *, split_part(object_key, '/', -1) AS name FROM scan_files) GROUP BY ALL
"""

RECOGNIZE_PAGES = f"""
SELECT *, left(text, 300) AS excerpt, NULL::VARCHAR AS error FROM {PDF_PAGES}
UNION ALL SELECT object_key, 0, 'Erreur: unreadable', NULL, 'unreadable' FROM {PDFS} WHERE pages IS NULL
"""

OCR_SCANS_TO_DUMP = rf"""
SELECT doc_id, page_no, e'\n\n===== ' || doc_id || ' - Page ' || page_no || e' =====\n' || text AS block
FROM {PDF_PAGES} WHERE doc_id LIKE 'facture/%'
"""

OCR_SCANS_TO_CSV = f"""
SELECT object_key AS filename, nullif(replace(array_to_string(pages, ''), chr(10), ' '), '') AS extracted_text
FROM {PDFS} WHERE object_key LIKE 'facture/%' AND pages IS NOT NULL
"""

INCREMENTAL_OCR = f"""
SELECT object_key, if(pages IS NULL, 'failed', 'done') AS status, coalesce(len(pages), 0)::INTEGER AS page_count,
    if(modified_at < TIMESTAMP '2024-01-01', 1, 2) AS first_run, if(pages IS NULL AND first_run = 1, 2, 1) AS attempts
FROM {PDFS}
"""
