"""DuckDB reference queries. Tests compare them with the streaming jobs' results after all input is processed."""

from scanledger.plans.sql.common import (
    LINES_WITH_HEADERS,
    first_non_null,
    money_sum,
    month,
    integer_sum,
)
from scanledger.plans.sql.invoices import MINE_SUPPLIER_INVOICES
from scanledger.plans.sql.scans import FOLDER, PDFS
from scanledger.plans.sql.tables import LATEST_BATCH_LINES

STREAM_MINE_DUMPS = f"""
SELECT source, block_no, doc_id, page_no, line_no, written_at,
    items.* EXCLUDE (source, block_no, doc_id, page_no, line_no)
FROM ({MINE_SUPPLIER_INVOICES}) items JOIN ocr_dumps USING (source)
"""

STREAM_OCR_DAILY_COUNTS = f"""
SELECT modified_at::DATE AS day, {FOLDER} AS folder, count(*) AS document_count,
    count(*) - count(pages) AS failed_count, {integer_sum('len(pages)')} AS page_count
FROM {PDFS} GROUP BY ALL
"""

STREAM_ASSEMBLE_RESUMES = """
SELECT fichier, page_count, max(received_at) AS completed_at, count(error) > 0 AS failed,
    if(failed, NULL, string_agg(coalesce(p.text, ''), ' ' ORDER BY page_no)) AS text
FROM (SELECT DISTINCT * FROM cv_pages WHERE page_no BETWEEN 1 AND page_count) p
GROUP BY fichier, page_count HAVING count(*) = page_count
"""

STREAM_UPSERT_INVOICES = f"""
SELECT num_facture, batch_id, max(loaded_at) AS loaded_at, {first_non_null('fournisseur', 'line_no')},
    count(*) AS line_count, {money_sum()} AS montant
FROM {LATEST_BATCH_LINES} GROUP BY num_facture, batch_id
"""

STREAM_MONTHLY_SPEND = f"""
SELECT fournisseur, {month('date')} AS mois, count(*) AS line_count, {integer_sum('qte')} AS qte,
    {money_sum()} AS montant, max(loaded_at) AS last_loaded_at
FROM {LINES_WITH_HEADERS} GROUP BY ALL
"""

STREAM_MATCH_LINES_TO_INVOICES = """
SELECT DISTINCT id, f.loaded_at AS header_loaded_at, f.fournisseur, a.num_facture
FROM achat a LEFT JOIN facture f ON a.num_facture = f.num_facture
    AND a.loaded_at BETWEEN f.loaded_at - INTERVAL 24 HOUR AND f.loaded_at + INTERVAL 24 HOUR
"""
