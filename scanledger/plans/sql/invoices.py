"""SQL definitions of the jobs in `scanledger.plans.invoices`."""

from collections.abc import Mapping

from scanledger.plans.sql.common import (
    AMOUNT_PATTERN,
    LABEL_SEPARATOR_PATTERN,
    S,
    W,
    extract_group,
    char_class,
    first_non_null,
    parse_french_date,
    last_non_null,
    money_sum,
    parse_printed_money,
    strip,
    integer_sum,
)

_MARKER_PATTERN = r"^===== (?:(.+) - )?Page (\d{1,9}) =====$"
_ITEM_PATTERN = rf"([A-Z0-9-]+){S}+(.+?){S}+(\d+){S}+([\d.,]+){S}+([\d.,]+){S}+(\d+ ?%)"
_PHONE_SEPARATOR_PATTERN = char_class(r"\s.")
_PHONE_PATTERN = rf"{S}*[:-]?{S}*(\d{{2}}{_PHONE_SEPARATOR_PATTERN}?\d{{3}}{_PHONE_SEPARATOR_PATTERN}?\d{{3,4}})"
_NON_SPACE_PATTERN = char_class(r"^\s")

SUPPLIER_HEADER_PATTERNS = {
    "num_facture": rf"N° VF{LABEL_SEPARATOR_PATTERN}*([A-Z]*\d+/\d+|[A-Z]+\d+)",
    "fournisseur": rf"Fournisseur{LABEL_SEPARATOR_PATTERN}+(.*)",
    "date": rf"Date{LABEL_SEPARATOR_PATTERN}+(\d\d?\.?{S}*{W}+{S}*\d{{4}})",
    "code_client": rf"Code Client{LABEL_SEPARATOR_PATTERN}+([A-Z0-9]+)",
    "tel_fournisseur": f"N° téléphone{_PHONE_PATTERN}",
    "adresse_f": rf"Adresse{S}*[:-]?{S}*(.*)",
    "fax_fournisseur": f"Fax{_PHONE_PATTERN}",
}
_CLIENT_HEADER_PATTERNS = {
    "num_facture": rf"N° VF{LABEL_SEPARATOR_PATTERN}+(\d+/\d+)",
    "date": SUPPLIER_HEADER_PATTERNS["date"],
    "code_client": SUPPLIER_HEADER_PATTERNS["code_client"],
    "nom_client": f"Nom Client{LABEL_SEPARATOR_PATTERN}+(.*)",
    "adresse": f"Adresse{LABEL_SEPARATOR_PATTERN}+(.*)",
    "mat_fiscal": rf"Mat\. Fiscal{LABEL_SEPARATOR_PATTERN}+({_NON_SPACE_PATTERN}*)",
}

_PAGES = rf"""(
    WITH raw AS (
        SELECT source, written_at, generate_subscripts(lines, 1) AS place, unnest(lines) AS line
        FROM (SELECT *, string_split(replace(content, e'\r\n', e'\n'), e'\n') AS lines FROM ocr_dumps)
    ),
    numbered AS (
        SELECT *, regexp_matches(line, '{_MARKER_PATTERN}') AS marks,
            (sum(marks::INTEGER) OVER (PARTITION BY source ORDER BY place))::INTEGER AS block_no
        FROM raw
    ),
    blocks AS (
        SELECT source, written_at, block_no, any_value(line) FILTER (marks) AS marker,
            coalesce(string_agg(line, e'\n' ORDER BY place) FILTER (NOT marks), '') AS body
        FROM numbered WHERE block_no > 0 GROUP BY ALL
    ),
    named AS (
        SELECT source, written_at, block_no,
            coalesce(nullif(regexp_extract(marker, '{_MARKER_PATTERN}', 1), ''), source) AS doc_id,
            regexp_extract(marker, '{_MARKER_PATTERN}', 2)::INTEGER AS page_no, {strip('body')} AS text
        FROM blocks
    ),
    compared AS (
        SELECT *, doc_id = lag(doc_id) OVER in_dump AND page_no > lag(page_no) OVER in_dump AS continues
        FROM named WINDOW in_dump AS (PARTITION BY source ORDER BY block_no)
    )
    SELECT *, max(if(continues, 0, block_no)) OVER (PARTITION BY source ORDER BY block_no) AS doc_block FROM compared
)"""


def unnest_lines(pages: str) -> str:
    return f"""(
        SELECT * EXCLUDE (text, lines), generate_subscripts(lines, 1)::INTEGER AS line_no, unnest(lines) AS line
        FROM (SELECT *, string_split(text, chr(10)) AS lines FROM {pages})
    )"""


_LINES = unnest_lines(_PAGES)

_ITEM_COLUMNS = f"""
    {extract_group('line', _ITEM_PATTERN, 1)} AS ref, {extract_group('line', _ITEM_PATTERN, 2)} AS designation,
    try_cast({extract_group('line', _ITEM_PATTERN, 3)} AS INTEGER) AS qte, {parse_printed_money(extract_group('line', _ITEM_PATTERN, 4))} AS prix_unit,
    {parse_printed_money(extract_group('line', _ITEM_PATTERN, 5))} AS montant, {extract_group('line', _ITEM_PATTERN, 6)} AS tva
"""


def _forward_fill_headers(
    lines: str, header_patterns: Mapping[str, str], partition_column: str
) -> str:
    def forward_fill(name: str) -> str:
        window_function = "first_value" if name == "fournisseur" else "last_value"
        return f"{window_function}({extract_group('line', header_patterns[name])} IGNORE NULLS) OVER above AS {name}"

    return f"""(
        SELECT source, block_no, doc_id, page_no, line_no, line, {', '.join(map(forward_fill, header_patterns))} FROM {lines}
        WINDOW above AS (PARTITION BY source, {partition_column} ORDER BY block_no, line_no)
    )"""


def mined_items(
    lines: str, header_patterns: Mapping[str, str], partition_column: str
) -> str:
    return f"""
        SELECT * EXCLUDE (line), {_ITEM_COLUMNS}
        FROM {_forward_fill_headers(lines, header_patterns, partition_column)} WHERE regexp_matches(line, '{_ITEM_PATTERN}')
    """


SPLIT_DUMP_PAGES = f"""
SELECT source, block_no, doc_id, page_no, text,
    if(text = '', 0, len(string_split(text, chr(10))))::INTEGER AS line_count
FROM {_PAGES}
"""

MINE_SUPPLIER_INVOICES = mined_items(_LINES, SUPPLIER_HEADER_PATTERNS, "block_no")

MINE_CLIENT_INVOICES = mined_items(_LINES, _CLIENT_HEADER_PATTERNS, "block_no")

MINE_MULTIPAGE_INVOICES = mined_items(_LINES, SUPPLIER_HEADER_PATTERNS, "doc_block")

_SUMMARY_EXPRESSIONS = {
    "num_facture": extract_group(
        "line",
        rf"(?i)(?:N°|Facture){LABEL_SEPARATOR_PATTERN}*(?:VF{LABEL_SEPARATOR_PATTERN}*)?([A-Z]?\d+[-/]?\d*)",
    ),
    "fournisseur": extract_group(
        "line", f"(?i)Fournisseur{LABEL_SEPARATOR_PATTERN}+(.*)"
    ),
    "date": extract_group(
        "line",
        rf"(?i)Date{S}*[:-]?{S}*(\d\d?\.?{S}{W}+{S}\d{{4}}|\d\d[-/.]\d\d[-/.]\d{{4}})",
    ),
    "adresse_fournisseur": extract_group(
        "line", f"(?i)Adresse Fournisseur{LABEL_SEPARATOR_PATTERN}+(.*)"
    ),
    "telephone": extract_group(
        "line", "(?i)T[ée]l[éphone.: -]+(" + char_class(r"+\d\s()/") + "+)"
    ),
    "fax": extract_group("line", "(?i)Fax[: -]+(" + char_class(r"\d\s()") + "+)"),
    "email": extract_group(
        "line", r"(?i)E-?mail[: -]+([a-z0-9_.+-]+@[a-z0-9-]+\.[a-z0-9.-]+)"
    ),
    "produit": extract_group(
        "line", "((?:Honoraires|Débours|Produit|SAC A DOS|Assistance Comptable).+)"
    ),
    "montant": extract_group(
        "line", f"(?i)(?:Soit HT|Montant|Total TTC|Total){S}*:?{S}*{AMOUNT_PATTERN}"
    ),
    "tva": extract_group(
        "line",
        rf"(?i)TVA{LABEL_SEPARATOR_PATTERN}+(?:\d+ ?%{LABEL_SEPARATOR_PATTERN}*)?{AMOUNT_PATTERN}",
    ),
    "net_a_payer": "coalesce({}, {})".format(
        *(
            extract_group("line", f"(?i){word} [àa] Payer{S}*:?{S}*{AMOUNT_PATTERN}")
            for word in ("Net", "Total")
        )
    ),
}

SUMMARIZE_INVOICES = f"""
WITH found AS (SELECT *, {', '.join(f'{expr} AS {name}' for name, expr in _SUMMARY_EXPRESSIONS.items())} FROM {_LINES})
SELECT * REPLACE ({', '.join(f'{parse_printed_money(name)} AS {name}' for name in ('montant', 'tva', 'net_a_payer'))})
FROM (
    SELECT source, block_no, doc_id, page_no, {', '.join(first_non_null(name, 'line_no') for name in _SUMMARY_EXPRESSIONS)}
    FROM found GROUP BY ALL
)
"""

_PRICE_PATTERN = r"((?:\d{1,3}(?: \d{3})+|\d+)[.,]\d+)"
_NUMERIC_FIELDS_PATTERN = (
    rf"^(\d{{1,9}}) (?:{_PRICE_PATTERN} )?{_PRICE_PATTERN} (\d+ ?%)$"
)

RECOVER_LINE_ITEMS = rf"""
WITH lines AS (SELECT source, block_no, line_no, line, regexp_matches(line, '{_ITEM_PATTERN}') AS exact FROM {_LINES}),
cleaned AS (
    SELECT source, block_no, line_no, [
        if(regexp_full_match(token, '\d+[.,][\dCO]+'), translate(token, 'CO', '00'), token)
        FOR token IN regexp_extract_all(translate(line, '|![]{{}}', '      '), '{_NON_SPACE_PATTERN}+')
    ] AS tokens
    FROM lines WHERE NOT exact
),
candidates AS (SELECT * FROM cleaned WHERE regexp_matches(array_to_string(tokens, ' '), '\d[.,]\d.* \d+ ?%$')),
cuts AS (
    SELECT *, regexp_extract(array_to_string(tokens[cut:], ' '), '{_NUMERIC_FIELDS_PATTERN}', ['qte', 'price', 'amount', 'rate']) AS f
    FROM (SELECT *, unnest(range(3, len(tokens))) AS cut FROM candidates)
),
readings AS (
    SELECT *, f.qte::INTEGER AS qte, {parse_printed_money('f.price')} AS price, {parse_printed_money('f.amount')} AS montant
    FROM cuts WHERE f.qte <> ''
),
repaired AS (
    SELECT source, block_no, line_no, 'repaired' AS status, tokens[1] AS ref,
        array_to_string(tokens[2:cut - 1], ' ') AS designation, qte,
        if(f.price = '' AND qte = 1, montant, price) AS prix_unit, montant, f.rate AS tva
    FROM readings
    QUALIFY row_number() OVER (
        PARTITION BY source, block_no, line_no ORDER BY f.price = '', abs(qte * price::DECIMAL(28,3) - montant), cut
    ) = 1
)
SELECT source, block_no, line_no, 'exact' AS status, {_ITEM_COLUMNS} FROM lines WHERE exact
UNION ALL BY NAME SELECT * FROM repaired
UNION ALL BY NAME SELECT source, block_no, line_no, 'rejected' AS status
    FROM candidates ANTI JOIN repaired USING (source, block_no, line_no)
"""

MINE_RECOVERED_INVOICES = f"""
SELECT * EXCLUDE (line, status)
FROM {_forward_fill_headers(_LINES, SUPPLIER_HEADER_PATTERNS, 'doc_block')}
JOIN ({RECOVER_LINE_ITEMS}) USING (source, block_no, line_no) WHERE status <> 'rejected'
"""

_ALL_HEADER_PATTERNS = _CLIENT_HEADER_PATTERNS | SUPPLIER_HEADER_PATTERNS

INVOICE_HEADER_FIELDS = f"""
SELECT * FROM (
    SELECT source, block_no, doc_id, page_no, line_no, unnest({list(_ALL_HEADER_PATTERNS)}) AS field,
        unnest([{', '.join(extract_group('line', pattern) for pattern in _ALL_HEADER_PATTERNS.values())}]) AS value
    FROM {_LINES}
) WHERE value IS NOT NULL
"""

_VAT_AMOUNT_PATTERN = rf"(\d+(?:{S}\d{{3}})*[.,]\d+)"
_VAT_ROW_PATTERN = (
    rf"^{S}*{_VAT_AMOUNT_PATTERN}{S}+(\d\d?) ?%{S}+{_VAT_AMOUNT_PATTERN}{S}*$"
)

EXTRACT_VAT_BREAKDOWN = f"""
SELECT source, block_no, doc_id, page_no, line_no, {parse_printed_money('cells.b')} AS base, cells.r::INTEGER AS rate,
    {parse_printed_money('cells.t')} AS tax, abs(base::DECIMAL(28,3) * rate * 0.01 - tax) <= 0.010 AS consistent
FROM (SELECT *, regexp_extract(replace(line, '|', ' '), '{_VAT_ROW_PATTERN}', ['b', 'r', 't']) AS cells FROM {_LINES})
WHERE cells.r <> ''
"""

_TOTAL_LABELS = {
    "total_ht": r"Total H\. Taxes TND",
    "total_tva": "Total TVA",
    "timbre": "Timbre Fiscal",
    "net_a_payer": "Net [àa] Payer",
}
_LINE_ORDER = "block_no, line_no"

_LINE_FIELD_PATTERNS = SUPPLIER_HEADER_PATTERNS | {
    name: f"(?i){label}{LABEL_SEPARATOR_PATTERN}*{AMOUNT_PATTERN}"
    for name, label in _TOTAL_LABELS.items()
}

_PARSED_LINES = f"""(
    SELECT *, {', '.join(f"{extract_group('line', pattern)} AS {name}" for name, pattern in _LINE_FIELD_PATTERNS.items())}
    FROM {_LINES} LEFT JOIN ({RECOVER_LINE_ITEMS}) USING (source, block_no, line_no)
)"""

_SERIAL_PATTERN = (
    "SN:([A-Z0-9]+)" + char_class(r"^\w") + r"*GARANTIE (\d\d?) ?(AN|MOIS)"
)

WARRANTY_SERIALS = f"""
SELECT source, block_no, line_no, found.serial, found.length::INTEGER * if(found.unit = 'AN', 12, 1) AS months,
    item_above[1] AS ref, {parse_french_date('date_above')} AS invoice_date,
    (invoice_date + to_months(months))::DATE AS warranty_end
FROM (
    SELECT source, block_no, line_no, regexp_extract(line, '{_SERIAL_PATTERN}', ['serial', 'length', 'unit']) AS found,
        lag(if(status IS NULL, NULL, [ref]) IGNORE NULLS)
            OVER (PARTITION BY source, block_no ORDER BY line_no) AS item_above,
        last_value(date IGNORE NULLS) OVER (PARTITION BY source, doc_block ORDER BY {_LINE_ORDER}) AS date_above
    FROM {_PARSED_LINES}
)
WHERE found.serial <> ''
"""

RECONCILE_INVOICE_TOTALS = f"""
WITH printed AS (
    SELECT source, doc_block, doc_id, {', '.join(last_non_null(name, _LINE_ORDER) for name in _TOTAL_LABELS)},
        {money_sum()} AS items_total
    FROM {_PARSED_LINES} GROUP BY ALL
)
SELECT * RENAME (doc_block AS block_no),
    abs(total_ht::DECIMAL(28,3) + total_tva + timbre - net_a_payer) <= 0.010 AS totals_agree,
    CASE WHEN total_ht IS NOT NULL AND total_tva IS NOT NULL
        THEN least(abs(items_total - total_ht), abs(items_total - total_ht - total_tva)) <= 0.010 END AS items_agree
FROM (SELECT * REPLACE ({', '.join(f'{parse_printed_money(name)} AS {name}' for name in _TOTAL_LABELS)}) FROM printed)
"""

EXTRACTION_COVERAGE = f"""
WITH documents AS (
    SELECT {first_non_null('fournisseur', _LINE_ORDER)}, count(DISTINCT block_no) AS pages, count(num_facture) AS numbers,
        count({parse_french_date('date')}) AS dates, count(*) FILTER (status = 'exact') AS exact,
        count(*) FILTER (status = 'repaired') AS repaired, count(*) FILTER (status = 'rejected') AS rejected
    FROM {_PARSED_LINES} GROUP BY source, doc_block
)
SELECT fournisseur, count(*) AS document_count, {integer_sum('pages')} AS page_count,
    count(*) FILTER (numbers > 0) AS with_number, count(*) FILTER (dates > 0) AS with_date,
    count(*) FILTER (exact + repaired = 0) AS without_items, {integer_sum('exact')} AS exact_lines,
    {integer_sum('repaired')} AS repaired_lines, {integer_sum('rejected')} AS rejected_lines
FROM documents GROUP BY ALL
"""

RESCANNED_INVOICES = f"""
SELECT source, doc_block AS block_no, doc_id, fournisseur, num_facture,
    row_number() OVER (same ORDER BY written_at, source, doc_block) AS copy_no, count(*) OVER same AS copies
FROM (
    SELECT source, doc_block, doc_id, written_at,
        {first_non_null('fournisseur', _LINE_ORDER)}, {first_non_null('num_facture', _LINE_ORDER)}
    FROM {_PARSED_LINES} GROUP BY ALL
)
WHERE fournisseur IS NOT NULL AND num_facture IS NOT NULL
WINDOW same AS (PARTITION BY fournisseur, num_facture) QUALIFY copies > 1
"""

_FLAT_TAX_ID_PATTERN = (
    rf"Mat\. Fiscal{LABEL_SEPARATOR_PATTERN}+("
    + char_class(r"^:\s")
    + f"{_NON_SPACE_PATTERN}*)"
)

FLAT_TEXT_HEADERS = f"""
SELECT filename, copies, {extract_group('text', SUPPLIER_HEADER_PATTERNS['num_facture'])} AS num_facture,
    {extract_group('text', SUPPLIER_HEADER_PATTERNS['code_client'])} AS code_client, {extract_group('text', _FLAT_TAX_ID_PATTERN)} AS mat_fiscal,
    {parse_french_date(extract_group('text', SUPPLIER_HEADER_PATTERNS['date']))} AS date,
    {parse_printed_money(extract_group('text', f'(?i)(?:Net|Total) [àa] Payer{LABEL_SEPARATOR_PATTERN}*{AMOUNT_PATTERN}'))} AS net_a_payer
FROM (SELECT filename, count(*) AS copies, any_value(extracted_text) AS text FROM ocr_texts GROUP BY filename)
"""
