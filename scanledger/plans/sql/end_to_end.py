"""SQL definitions of the jobs in `scanledger.plans.end_to_end`."""

from scanledger.plans.sql.common import (
    first_non_null,
    parse_french_date,
    money_sum,
    month,
    integer_sum,
)
from scanledger.plans.sql.invoices import (
    MINE_SUPPLIER_INVOICES,
    SUPPLIER_HEADER_PATTERNS,
    unnest_lines,
    mined_items,
)
from scanledger.plans.sql.scans import PDF_PAGES

DUMPS_TO_SUPPLIER_SPEND = f"""
WITH invoices AS (
    SELECT {first_non_null('fournisseur', 'source, block_no, line_no')}, count(*) AS lines, {money_sum()} AS spend
    FROM ({MINE_SUPPLIER_INVOICES}) WHERE num_facture IS NOT NULL GROUP BY num_facture
)
SELECT fournisseur, count(*) AS invoice_count, {integer_sum('lines')} AS line_count, {money_sum('spend')} AS montant,
    row_number() OVER (ORDER BY sum(spend) DESC, fournisseur) AS rank
FROM invoices WHERE fournisseur IS NOT NULL GROUP BY fournisseur
"""

_INVOICE_PAGES = f"(SELECT doc_id AS source, page_no AS block_no, * FROM {PDF_PAGES} WHERE doc_id LIKE 'facture/%')"

SCANS_TO_MONTHLY_SPEND = f"""
SELECT {month(parse_french_date('date'))} AS mois, count(*) AS line_count, count(DISTINCT num_facture) AS invoice_count,
    {integer_sum('qte')} AS qte, {money_sum()} AS montant
FROM ({mined_items(unnest_lines(_INVOICE_PAGES), SUPPLIER_HEADER_PATTERNS, 'doc_id')}) GROUP BY ALL
"""
