"""SQL definitions of the jobs in `scanledger.plans.dashboard`."""

from scanledger.plans.sql.common import (
    TYPED_INVOICES,
    TYPED_LINES,
    money_sum,
    month,
    integer_sum,
)

TYPED_PURCHASES = f"""
SELECT l.* EXCLUDE (loaded_at),
    nullif(concat_ws(',',
        CASE WHEN a.qte <> '' AND l.qte IS NULL THEN 'qte' END,
        CASE WHEN a.prix_unit <> '' AND l.prix_unit IS NULL THEN 'prix_unit' END,
        CASE WHEN a.montant <> '' AND l.montant IS NULL THEN 'montant' END), '') AS bad_columns
FROM {TYPED_LINES} l JOIN achat a USING (id)
"""

PURCHASE_FACTS = f"""
SELECT * EXCLUDE (loaded_at)
FROM {TYPED_LINES} JOIN {TYPED_INVOICES} USING (num_facture) JOIN fournisseur AS known USING (fournisseur)
"""

PURCHASES_WITH_INVOICE = f"""
SELECT id, num_facture, qte, montant, fournisseur, date, {month('date')} AS mois
FROM {TYPED_LINES} LEFT JOIN {TYPED_INVOICES} USING (num_facture)
"""

PURCHASE_KPIS = f"""
WITH sums AS (
    SELECT {money_sum()} AS spend, nullif(count(DISTINCT num_facture), 0) AS invoices,
        ({money_sum('CASE WHEN num_facture IS NOT NULL THEN montant END')} * 1000)::HUGEINT AS millimes
    FROM {TYPED_LINES}
)
SELECT (SELECT count(DISTINCT num_facture) FROM facture) AS total_factures,
    spend AS total_depense,
    millimes / 1000 / invoices AS moyenne_facture,
    round(spend, 2) || ' TND' AS depense_label,
    (sign(millimes) * ((abs(millimes) + 5 * invoices) // (10 * invoices)))::DECIMAL(30,0) * 0.01
        || ' TND' AS moyenne_label
FROM sums
"""

SPEND_BY_SUPPLIER = f"""
SELECT *, row_number() OVER (ORDER BY montant DESC, fournisseur) AS rank
FROM (SELECT fournisseur, {money_sum()} AS montant FROM ({PURCHASE_FACTS}) GROUP BY ALL)
"""

SUPPLIER_SPEND_SHARE = f"""
SELECT *, 100 * montant / nullif(sum(montant) OVER (), 0) AS share_pct,
    row_number() OVER (ORDER BY montant DESC, fournisseur) AS rank
FROM (
    SELECT fournisseur, {money_sum()} AS montant FROM ({PURCHASES_WITH_INVOICE})
    WHERE fournisseur IS NOT NULL GROUP BY ALL
)
"""

INVOICES_BY_SUPPLIER = """
SELECT fournisseur, count(*) AS invoice_rows, row_number() OVER (ORDER BY count(*) DESC, fournisseur) AS rank
FROM facture WHERE fournisseur IS NOT NULL GROUP BY fournisseur
"""

VAT_DISTRIBUTION = """
SELECT tva, line_count, 100 * line_count / labelled AS share_pct,
    ((2000 * line_count + labelled) // (2 * labelled))::INTEGER * 0.1 || '%' AS share_label
FROM (SELECT tva, count(*) AS line_count, sum(count(*)) OVER () AS labelled FROM achat WHERE tva <> '' GROUP BY tva)
"""

MONTHLY_PURCHASES = f"""
SELECT mois, {money_sum()} AS montant, count(DISTINCT num_facture) AS invoice_count, {integer_sum('qte')} AS qte
FROM ({PURCHASES_WITH_INVOICE}) GROUP BY mois
"""

TOP_PRODUCTS_BY_VOLUME = f"""
SELECT row_number() OVER (ORDER BY qte DESC, designation)::INTEGER AS rank, *
FROM (SELECT designation, {integer_sum('qte')} AS qte FROM {TYPED_LINES} WHERE designation <> '' GROUP BY ALL)
QUALIFY rank <= 5
"""

TOP_PRODUCTS_BY_SPEND = f"""
SELECT row_number() OVER (ORDER BY montant DESC, designation)::INTEGER AS rank, *
FROM (SELECT designation, {money_sum()} AS montant FROM {TYPED_LINES} WHERE designation <> '' GROUP BY ALL)
QUALIFY rank <= 5
"""

PURCHASE_DASHBOARD = f"""
WITH kpis AS ({PURCHASE_KPIS}), months AS ({MONTHLY_PURCHASES})
SELECT 'kpi' AS panel, 'moyenne_facture' AS label, moyenne_facture AS value FROM kpis
UNION ALL SELECT 'kpi', 'total_factures', total_factures FROM kpis
UNION ALL SELECT 'kpi', 'total_depense', total_depense FROM kpis
UNION ALL SELECT 'supplier_spend', fournisseur, montant FROM ({SPEND_BY_SUPPLIER})
UNION ALL SELECT 'supplier_share', fournisseur, share_pct FROM ({SUPPLIER_SPEND_SHARE})
UNION ALL SELECT 'supplier_invoices', fournisseur, invoice_rows FROM ({INVOICES_BY_SUPPLIER})
UNION ALL SELECT 'vat_share', tva, share_pct FROM ({VAT_DISTRIBUTION})
UNION ALL SELECT 'monthly_spend', mois, montant FROM months
UNION ALL SELECT 'monthly_invoices', mois, invoice_count FROM months
UNION ALL SELECT 'monthly_volume', mois, qte FROM months
UNION ALL SELECT 'top_volume', designation, qte FROM ({TOP_PRODUCTS_BY_VOLUME})
UNION ALL SELECT 'top_spend', designation, montant FROM ({TOP_PRODUCTS_BY_SPEND})
"""
