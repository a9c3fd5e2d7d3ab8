"""SQL definitions of the jobs in `scanledger.plans.quality`."""

from scanledger.plans.sql.common import (
    LINES_WITH_HEADERS,
    TYPED_INVOICES,
    TYPED_LINES,
    S,
    find_connected_components,
    money_sum,
    rate,
)

PURCHASE_INTEGRITY_AUDIT = f"""
WITH numbers AS (
    SELECT count(*) AS copies, count(DISTINCT fournisseur) AS suppliers
    FROM facture WHERE num_facture IS NOT NULL GROUP BY num_facture
),
names AS (SELECT s.fournisseur, count(*) AS copies FROM fournisseur s WHERE s.fournisseur IS NOT NULL GROUP BY ALL)
SELECT 'line_without_number' AS rule, count(*) AS violations FROM achat WHERE num_facture IS NULL
UNION ALL SELECT 'line_unknown_invoice', count(num_facture) FROM achat ANTI JOIN facture USING (num_facture)
UNION ALL SELECT 'invoice_without_number', count(*) FROM facture WHERE num_facture IS NULL
UNION ALL SELECT 'invoice_without_lines', count(num_facture) FROM facture ANTI JOIN achat USING (num_facture)
UNION ALL SELECT 'invoice_unknown_supplier', count(*) FROM facture ANTI JOIN names USING (fournisseur)
UNION ALL SELECT 'invoice_bad_date', count(*) FROM {TYPED_INVOICES} WHERE date IS NULL
UNION ALL SELECT 'number_repeated', count(*) FROM numbers WHERE copies > 1
UNION ALL SELECT 'number_shared', count(*) FROM numbers WHERE suppliers > 1
UNION ALL SELECT 'supplier_repeated', count(*) FROM names WHERE copies > 1
UNION ALL SELECT 'supplier_unused', count(*) FROM names ANTI JOIN facture USING (fournisseur)
"""

LINE_AMOUNT_AUDIT = f"""
SELECT id, (montant - gross)::DECIMAL(30,3) AS difference,
    CASE WHEN difference IS NULL THEN 'unreadable' WHEN difference = 0 THEN 'equal'
        WHEN abs(montant::DECIMAL(30,3) * (100 + rate) - gross * 100) <= 0.001 * (100 + rate) THEN 'net_of_vat'
        ELSE 'mismatch' END AS verdict
FROM (SELECT *, qte * prix_unit::DECIMAL(28,3) AS gross, {rate('tva')} AS rate FROM {TYPED_LINES})
"""

PRICE_OUTLIERS = f"""
SELECT id, ref, prix_unit, median_price, if(prix_unit > median_price, 'high', 'low') AS direction
FROM (
    SELECT *, median(prix_unit::DECIMAL(19,4)) OVER product AS median_price
    FROM {TYPED_LINES} WHERE ref <> '' AND prix_unit > 0
    WINDOW product AS (PARTITION BY ref) QUALIFY count(*) OVER product >= 5
)
WHERE prix_unit > 3 * median_price OR 3 * prix_unit::DECIMAL(19,4) < median_price
"""

MISREAD_PRODUCT_REFS = """
WITH spellings AS (
    SELECT DISTINCT ref, designation, count(*) OVER (PARTITION BY ref) AS line_count FROM achat WHERE ref <> ''
)
SELECT a.ref, a.line_count, first(b.ref ORDER BY b.line_count DESC, b.ref) AS suggested_ref,
    max(b.line_count) AS suggested_count
FROM spellings a JOIN spellings b USING (designation)
WHERE designation <> '' AND b.line_count >= 5 * a.line_count AND list_bool_or([
    left(a.ref, kept) = left(b.ref, kept) AND (
        substr(a.ref, kept + 2) IN (substr(b.ref, kept + 1), substr(b.ref, kept + 2))
        OR substr(a.ref, kept + 1) = substr(b.ref, kept + 2)
    ) FOR kept IN range(length(a.ref) + 1)
])
GROUP BY a.ref, a.line_count
"""

DOUBLE_ENTERED_INVOICES = f"""
SELECT num_facture, min(num_facture) OVER same AS first_number, count(*) OVER same AS group_size, spend AS montant
FROM (
    SELECT num_facture, fournisseur, code_client, date, {money_sum()} AS spend,
        list((ref, qte, montant) ORDER BY ref, qte, montant) AS lines
    FROM {LINES_WITH_HEADERS} WHERE fournisseur IS NOT NULL AND code_client IS NOT NULL AND date IS NOT NULL GROUP BY ALL
)
WINDOW same AS (PARTITION BY fournisseur, code_client, date, lines) QUALIFY group_size > 1
"""

SIMILAR_INVOICES = f"""
WITH items AS (
    SELECT *, count(*) OVER (PARTITION BY num_facture) AS size
    FROM (SELECT DISTINCT num_facture, fournisseur, ref FROM {LINES_WITH_HEADERS} WHERE ref <> '')
    QUALIFY size >= 5
)
SELECT a.num_facture AS num_a, b.num_facture AS num_b, fournisseur,
    count(*) / (a.size + b.size - count(*)) AS similarity
FROM items a JOIN items b USING (fournisseur, ref) WHERE a.num_facture < b.num_facture
GROUP BY num_a, num_b, fournisseur, a.size, b.size HAVING 9 * count(*) >= 4 * (a.size + b.size)
"""

_SUPPLIER_KEYS = rf"""
SELECT s.fournisseur AS member, unnest([
    'name ' || nullif(trim(regexp_replace(strip_accents(lower(s.fournisseur)), '{S}+', ' ', 'g')), ''),
    nullif(regexp_extract(regexp_replace(tel_fournisseur, '\D', '', 'g'), '\d{{8,}}'), ''),
    nullif(regexp_extract(regexp_replace(fax_fournisseur, '\D', '', 'g'), '\d{{8,}}'), '')
]) AS key
FROM fournisseur s WHERE s.fournisseur IS NOT NULL
"""

RESOLVE_SUPPLIERS = f"""
SELECT member AS fournisseur, smallest AS canonical_name, count(*) OVER (PARTITION BY smallest) AS group_size
FROM {find_connected_components(_SUPPLIER_KEYS)}
"""

_PRODUCT_KEYS = (
    "SELECT ref AS member, nullif(designation, '') AS key FROM achat WHERE ref <> ''"
)

RESOLVE_PRODUCTS = f"""
SELECT ref, first(ref) OVER (PARTITION BY smallest ORDER BY lines DESC, ref) AS product_ref,
    count(*) OVER (PARTITION BY smallest) AS ref_count,
    (sum(spend) OVER (PARTITION BY smallest))::DECIMAL(28,3) AS product_montant
FROM {find_connected_components(_PRODUCT_KEYS, 5)}
JOIN (SELECT ref, count(*) AS lines, {money_sum()} AS spend FROM {TYPED_LINES} GROUP BY ref) ON ref = member
"""
