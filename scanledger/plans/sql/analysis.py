"""Reference SQL for the jobs in `scanledger.plans.analysis` that return exact results."""

from scanledger.plans.sql.common import (
    LINES_WITH_HEADERS,
    LATEST_HEADERS,
    TYPED_LINES,
    money_sum,
    month,
    rate,
    integer_sum,
)

SPEND_ROLLUP = f"""
SELECT CASE grouping(fournisseur, annee, mois) WHEN 0 THEN 'month' WHEN 1 THEN 'year' WHEN 3 THEN 'supplier'
        ELSE 'total' END AS level,
    fournisseur, annee, mois, count(*) AS line_count, count(DISTINCT num_facture) AS invoice_count,
    {money_sum()} AS montant
FROM (SELECT *, year(date)::INTEGER AS annee, {month('date')} AS mois FROM {LINES_WITH_HEADERS})
GROUP BY ROLLUP (fournisseur, annee, mois) HAVING count(*) > 0
"""

_SUPPLIER_MONTHS = f"""
SELECT fournisseur, date_trunc('month', date) AS start, {money_sum()} AS montant
FROM {LINES_WITH_HEADERS} WHERE fournisseur IS NOT NULL AND date IS NOT NULL GROUP BY ALL
"""

SUPPLIER_MONTHLY_TREND = f"""
WITH active AS ({_SUPPLIER_MONTHS}),
calendar AS (
    SELECT fournisseur, unnest(generate_series(min(start), max(start), INTERVAL 1 MONTH)) AS start
    FROM active GROUP BY fournisseur
),
series AS (SELECT fournisseur, start, coalesce(montant, 0) AS spend FROM calendar NATURAL LEFT JOIN active)
SELECT fournisseur, {month('start')} AS mois, spend::DECIMAL(28,3) AS montant,
    (spend - lag(spend) OVER in_time)::DECIMAL(28,3) AS month_change,
    (spend - lag(spend, 12) OVER in_time)::DECIMAL(28,3) AS year_change,
    (sum(spend) OVER (in_time ROWS 11 PRECEDING))::DECIMAL(28,3) AS trailing_12
FROM series WINDOW in_time AS (PARTITION BY fournisseur ORDER BY start)
"""

FORECAST_SUPPLIER_SPEND = f"""
WITH active AS (SELECT *, max(start) OVER () AS latest FROM ({_SUPPLIER_MONTHS})),
calendar AS (
    SELECT fournisseur, latest, unnest(generate_series(min(start), latest, INTERVAL 1 MONTH)) AS start
    FROM active GROUP BY fournisseur, latest
),
points AS (
    SELECT fournisseur, latest, date_diff('month', latest, start) AS x, coalesce(montant, 0) AS y
    FROM calendar NATURAL LEFT JOIN active
),
fitted AS (
    SELECT fournisseur, latest, regr_slope(y, x) AS slope, regr_intercept(y, x) AS level, unnest([1, 2, 3]) AS ahead
    FROM points GROUP BY fournisseur, latest HAVING count(*) >= 6
)
SELECT fournisseur, {month('latest + to_months(ahead)')} AS mois, slope, greatest(level + slope * ahead, 0) AS forecast
FROM fitted
"""

PRODUCT_ABC_CLASSES = f"""
WITH ranked AS (
    SELECT *, row_number() OVER by_spend AS rank, sum(montant) OVER by_spend AS so_far, sum(montant) OVER () AS whole
    FROM (SELECT ref, {money_sum()} AS montant FROM {TYPED_LINES} WHERE ref <> '' GROUP BY ref)
    WHERE montant > 0 WINDOW by_spend AS (ORDER BY montant DESC, ref)
)
SELECT ref, montant, rank, 100 * so_far / whole AS cumulative_pct,
    CASE WHEN so_far - montant < 0.8 * whole THEN 'A'
        WHEN so_far - montant < 0.95 * whole THEN 'B' ELSE 'C' END AS abc_class
FROM ranked
"""

TOP_PRODUCTS_PER_SUPPLIER = f"""
SELECT fournisseur, row_number() OVER (PARTITION BY fournisseur ORDER BY montant DESC, designation)::INTEGER AS rank,
    designation, montant, qte
FROM (
    SELECT fournisseur, designation, {money_sum()} AS montant, {integer_sum('qte')} AS qte
    FROM {LINES_WITH_HEADERS} WHERE fournisseur IS NOT NULL AND designation <> '' GROUP BY ALL
)
QUALIFY rank <= 5
"""

MONTHLY_SPEND_BY_VAT_RATE = f"""
SELECT {month('date')} AS mois,
    {money_sum('if(rate = 0, montant, 0)')} AS rate_0,
    {money_sum('if(rate = 7, montant, 0)')} AS rate_7,
    {money_sum('if(rate = 13, montant, 0)')} AS rate_13,
    {money_sum('if(rate = 19, montant, 0)')} AS rate_19,
    {money_sum('if(rate IN (0, 7, 13, 19), 0, montant)')} AS rate_other
FROM (SELECT *, {rate('tva')} AS rate FROM {LINES_WITH_HEADERS}) GROUP BY ALL
"""

CLIENT_SPEND_PROFILE = f"""
WITH lines AS (
    SELECT h.*, montant, coalesce(sum(montant) OVER (PARTITION BY code_client, fournisseur), 0) AS with_supplier
    FROM {LATEST_HEADERS} h LEFT JOIN {TYPED_LINES} USING (num_facture) WHERE code_client IS NOT NULL
)
SELECT code_client, count(DISTINCT num_facture) AS invoice_count, count(DISTINCT fournisseur) AS supplier_count,
    {money_sum()} AS montant, min(date) AS first_date, max(date) AS last_date,
    first(fournisseur ORDER BY with_supplier DESC, fournisseur) FILTER (fournisseur IS NOT NULL) AS main_supplier
FROM lines GROUP BY code_client
"""

_PRICED_LINES = f"""(
    SELECT * FROM {LINES_WITH_HEADERS} WHERE fournisseur IS NOT NULL AND date IS NOT NULL AND ref <> '' AND prix_unit > 0
)"""

PRODUCT_PRICE_CHANGES = f"""
SELECT *, 100 * (prix_unit - previous_price)::DOUBLE / previous_price AS change_pct
FROM (
    SELECT *, lag(date) OVER in_time AS previous_date, lag(prix_unit) OVER in_time AS previous_price
    FROM (SELECT fournisseur, ref, date, min(prix_unit) AS prix_unit FROM {_PRICED_LINES} GROUP BY ALL)
    WINDOW in_time AS (PARTITION BY fournisseur, ref ORDER BY date)
)
WHERE prix_unit <> previous_price
"""

CHEAPEST_SUPPLIER_SAVINGS = f"""
WITH offers AS (
    SELECT ref, year(date)::INTEGER AS annee, fournisseur,
        median(prix_unit::DECIMAL(19,4)) AS price, sum(qte)::BIGINT AS qte
    FROM {_PRICED_LINES} WHERE qte > 0 GROUP BY ALL
)
SELECT ref, annee, count(*) AS supplier_count, first(fournisseur ORDER BY price, fournisseur) AS best_supplier,
    min(price) AS best_price, sum(qte * (price - lowest))::DECIMAL(38,4) AS savings
FROM (SELECT *, min(price) OVER (PARTITION BY ref, annee) AS lowest FROM offers)
GROUP BY ref, annee HAVING count(*) > 1
"""

FREQUENT_PRODUCT_SETS = """
WITH items AS (SELECT DISTINCT num_facture, ref FROM achat WHERE num_facture IS NOT NULL AND ref <> ''),
bar AS (SELECT count(DISTINCT num_facture) AS baskets, greatest(10, baskets / 5000) AS needed FROM items),
ones AS (SELECT * FROM items QUALIFY count(*) OVER (PARTITION BY ref) >= (SELECT needed FROM bar)),
twos AS (
    SELECT num_facture, [a.ref, b.ref] AS refs FROM ones a JOIN ones b USING (num_facture) WHERE a.ref < b.ref
    QUALIFY count(*) OVER (PARTITION BY a.ref, b.ref) >= (SELECT needed FROM bar)
),
threes AS (
    SELECT num_facture, list_append(a.refs, ref) AS refs
    FROM twos a JOIN ones USING (num_facture) WHERE a.refs[2] < ref
    QUALIFY count(*) OVER (PARTITION BY a.refs, ref) >= (SELECT needed FROM bar)
),
fours AS (
    SELECT num_facture, list_append(a.refs, ref) AS refs
    FROM threes a JOIN ones USING (num_facture) WHERE a.refs[3] < ref
    QUALIFY count(*) OVER (PARTITION BY a.refs, ref) >= (SELECT needed FROM bar)
)
SELECT refs[1] AS ref_1, refs[2] AS ref_2, refs[3] AS ref_3, refs[4] AS ref_4, count(*) AS invoice_count,
    count(*) / (SELECT baskets FROM bar) AS support
FROM (FROM twos UNION ALL FROM threes UNION ALL FROM fours) GROUP BY refs
"""
