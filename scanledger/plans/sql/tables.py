"""SQL definitions of the jobs in `scanledger.plans.tables`."""

from scanledger.plans.sql.common import (
    LATEST_HEADERS,
    TYPED_LINES,
    LOAD_ORDER,
    NUMBER_PATTERN,
    STAGED_LINES,
    parse_csv_lines,
    first_non_null,
    parse_french_date,
    parse_integer,
    last_non_null,
    month,
    strip,
    integer_sum,
)
from scanledger.schemas import CONTACT_COLUMNS, STAGING_COLUMNS, TABLE_SCHEMAS

IMPORT_STAGING_CSV = f"""
SELECT file_name, {', '.join(f'fields[{index}] AS {name}' for index, name in enumerate(STAGING_COLUMNS, start=1))}
FROM {parse_csv_lines('facture_csv', ';')} WHERE is_record
"""

INFER_CSV_COLUMNS = f"""
WITH lines AS (
    SELECT 'student_csv' AS table_name, * FROM {parse_csv_lines('student_csv', ',')}
    UNION ALL SELECT 'facture_csv', * FROM {parse_csv_lines('facture_csv', ';')}
),
headers AS (
    SELECT table_name, file_name, generate_subscripts(fields, 1)::INTEGER AS position, unnest(fields) AS name
    FROM lines WHERE line_no = 1
),
cells AS (
    SELECT headers.*, line_no, fields[position] AS cell
    FROM headers LEFT JOIN (FROM lines WHERE is_record) USING (table_name, file_name)
)
SELECT table_name, file_name, position, nullif(replace({strip('name')}, ' ', '_'), '') AS column_name,
    CASE count(cell) WHEN 0 THEN 'string' WHEN count({parse_integer('cell', 'INTEGER')}) THEN 'int'
        WHEN count({parse_integer('cell', 'BIGINT')}) THEN 'bigint'
        WHEN count(*) FILTER (regexp_full_match(cell, '{NUMBER_PATTERN}')) THEN 'double' ELSE 'string' END AS inferred_type,
    count(cell) AS filled_count, count(line_no) - count(cell) AS missing_count
FROM cells GROUP BY ALL
"""

PARSE_FRENCH_DATES = f"""
SELECT date_text, {parse_french_date('date_text')} AS date, {month('date')} AS mois, row_count
FROM (SELECT date AS date_text, count(*) AS row_count FROM facture_temp WHERE date IS NOT NULL GROUP BY ALL)
"""

BUILD_SUPPLIERS = f"""
SELECT fournisseur, {', '.join(last_non_null(name, 'date NULLS FIRST, ' + LOAD_ORDER) for name in CONTACT_COLUMNS)}
FROM {STAGED_LINES} WHERE fournisseur IS NOT NULL GROUP BY fournisseur
"""

BUILD_INVOICES = f"""
SELECT num_facture, {', '.join(first_non_null(name, LOAD_ORDER) for name in ('date', 'code_client', 'fournisseur'))},
    count(DISTINCT fournisseur) > 1 AS supplier_conflict
FROM {STAGED_LINES} WHERE num_facture IS NOT NULL GROUP BY num_facture
"""

BUILD_PURCHASES = rf"""
SELECT batch_id, line_no, batch_id * 4294967296 + line_no AS id, num_facture, ref, designation, qte, prix_unit, montant,
    regexp_replace(tva, '^(\d+)%$', '\1 %') AS tva
FROM {STAGED_LINES}
"""

SUPPLIER_ADDRESS_HISTORY = f"""
WITH daily AS (
    SELECT fournisseur, date, {last_non_null('adresse_f', LOAD_ORDER)}
    FROM {STAGED_LINES} WHERE fournisseur IS NOT NULL AND date IS NOT NULL AND adresse_f IS NOT NULL GROUP BY ALL
),
moves AS (
    SELECT * FROM daily QUALIFY adresse_f IS DISTINCT FROM lag(adresse_f) OVER (PARTITION BY fournisseur ORDER BY date)
)
SELECT fournisseur, row_number() OVER in_time::INTEGER AS version, adresse_f, date AS valid_from,
    lead(date) OVER in_time AS valid_to
FROM moves WINDOW in_time AS (PARTITION BY fournisseur ORDER BY date)
"""

MERGE_INVOICES = f"""
WITH staged AS (
    SELECT num_facture, {', '.join(last_non_null(name, LOAD_ORDER) for name in ('date', 'code_client', 'fournisseur'))},
        max(loaded_at) AS latest
    FROM {STAGED_LINES} WHERE num_facture IS NOT NULL GROUP BY num_facture
),
stored AS {LATEST_HEADERS}
SELECT t.num_facture, coalesce(s.date, t.date) AS date, coalesce(s.code_client, t.code_client) AS code_client,
    coalesce(s.fournisseur, t.fournisseur) AS fournisseur,
    if(coalesce(s.date, t.date) IS DISTINCT FROM t.date
        OR coalesce(s.code_client, t.code_client) IS DISTINCT FROM t.code_client
        OR coalesce(s.fournisseur, t.fournisseur) IS DISTINCT FROM t.fournisseur, 'updated', 'kept') AS action
FROM stored t LEFT JOIN staged s ON s.num_facture = t.num_facture AND s.latest > t.loaded_at
UNION ALL SELECT * EXCLUDE (latest), 'inserted' FROM staged ANTI JOIN stored USING (num_facture)
"""

MERGE_SUPPLIERS = f"""
WITH stored AS (
    SELECT known.fournisseur, {', '.join(f'max({name}) AS {name}' for name in CONTACT_COLUMNS)}
    FROM fournisseur AS known WHERE known.fournisseur IS NOT NULL GROUP BY ALL
)
SELECT fournisseur, {', '.join(f'coalesce(s.{name}, t.{name}) AS {name}' for name in CONTACT_COLUMNS)},
    CASE WHEN t.fournisseur IS NULL THEN 'inserted'
        WHEN {' OR '.join(f'coalesce(s.{name}, t.{name}) IS DISTINCT FROM t.{name}' for name in CONTACT_COLUMNS)}
        THEN 'updated' ELSE 'kept' END AS action
FROM stored t FULL JOIN ({BUILD_SUPPLIERS}) s USING (fournisseur)
"""

LATEST_BATCH_LINES = f"""(
    SELECT * FROM {STAGED_LINES} WHERE num_facture IS NOT NULL
    QUALIFY batch_id = first(batch_id) OVER (PARTITION BY num_facture ORDER BY loaded_at DESC, batch_id DESC)
)"""

REPLACE_INVOICE_LINES = f"""
SELECT NULL::BIGINT AS old_id, batch_id, line_no, num_facture, ref, designation, qte, prix_unit, montant, tva
FROM {LATEST_BATCH_LINES}
UNION ALL SELECT id, NULL, NULL, num_facture, ref, designation, qte, prix_unit, montant, tva
FROM {TYPED_LINES} ANTI JOIN facture_temp USING (num_facture)
"""

EXPORT_PURCHASE_TABLES = "UNION ALL".join(
    f"""
    SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS row_count, count(cell) AS filled_count,
        count(DISTINCT cell) AS distinct_count, {integer_sum('length(cell)')} AS total_chars
    FROM (SELECT nullif(t.{column}::VARCHAR, '') AS cell FROM {table} t)
    """
    for table in ("facture", "fournisseur", "achat")
    for column in TABLE_SCHEMAS[table]
    if column != "loaded_at"
)
