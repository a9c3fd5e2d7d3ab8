"""Extract line items, page summaries, VAT tables and serial numbers from invoice pages."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    count,
    last,
    lit,
    regexp_extract,
    replace,
    when,
)

from scanledger.functions.dates import parse_french_date
from scanledger.functions.expressions import any_of
from scanledger.functions.numbers import PRINTED_AMOUNT, parse_amount
from scanledger.functions.text import capture, first_line_capture, java_pattern
from scanledger.operators.invoice_headers import (
    CLIENT_CODE,
    CLIENT_HEADER_RULES,
    DATE,
    INVOICE_NUMBER,
    SUPPLIER_HEADER_RULES,
    HeaderRule,
    forward_fill,
    forward_fill_last,
    extract_header_fields,
)
from scanledger.operators.invoice_items import REJECTED, extract_line_items, parse_item
from scanledger.operators.pages import (
    LINE_KEY,
    LINE_POSITION_COLUMNS,
    PAGE_KEY,
    Scope,
    split_lines,
    repartition_pages,
)
from scanledger.schemas import ITEM_COLUMNS

# Label and value patterns for the page summary, which must also handle fee notes without line items.
SUMMARY_TEXT_PATTERNS = {
    "num_facture": r"(?:N°|Facture)[:\s]*(?:VF[:\s]*)?([A-Z]?\d+[-/]?\d*)",
    "fournisseur": r"Fournisseur[:\s]+(.*)",
    "date": r"Date\s*+[:-]?\s*(\d\d?\.?\s\w+\s\d{4}|\d\d[-/.]\d\d[-/.]\d{4})",
    "adresse_fournisseur": r"Adresse Fournisseur[:\s]+(.*)",
    "telephone": r"T[ée]l[éphone.: -]+([+\d\s()/]+)",
    "fax": r"Fax[: -]+([\d\s()]+)",
    "email": r"E-?mail[: -]+([a-z0-9_.+-]+@[a-z0-9-]+\.[a-z0-9.-]+)",
    "produit": r"(?-i)((?:Honoraires|Débours|Produit|SAC A DOS|Assistance Comptable).+)",
}
SUMMARY_AMOUNT_LABELS = {
    "montant": r"(?:Soit HT|Montant|Total TTC|Total)\s*+:?\s*",
    "tva": r"TVA[:\s]+(?:\d+ ?%[:\s]*)?",
    "net_a_payer": r"(?:Net [àa] Payer|Total [àa] Payer(?!.*Net [àa] Payer\s*+:?\s*\d))\s*+:?\s*",
}

# Patterns for a VAT table row (base, rate, tax) and a serial number with its warranty period.
VAT_ROW_PATTERN = r"(\d+(?:\s\d{3})*[.,]\d+)\s+(\d{1,2}) ?%\s+(\d+(?:\s\d{3})*[.,]\d+)"
SERIAL_PATTERN = r"SN:([A-Z0-9]+)\W*GARANTIE (\d{1,2}) ?(AN|MOIS)"


def mine_invoices(
    pages: DataFrame,
    rules: Sequence[HeaderRule],
    scope: Scope = "page",
    recover: bool = False,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Return one row per line item, with its position and forward-filled header values.

    Headers can change between items, and are filled to the end of the page or document (``scope``).
    ``recover`` includes items that need repair, and ``keep`` lists page columns to pass through.
    The text is shuffled once.
    """
    line = col("line")
    labels = ["%", *(rule.label for rule in rules)]
    lines = split_lines(pages, scope).filter(
        any_of(line.contains(label) for label in labels)
    )
    with_headers = forward_fill(
        extract_header_fields(lines, rules),
        scope,
        first=[rule.column for rule in rules if rule.first_wins],
        last=[rule.column for rule in rules if not rule.first_wins],
    )
    items = extract_line_items(with_headers, recover).filter(col("status") != REJECTED)
    return items.select(
        *LINE_POSITION_COLUMNS, *keep, *(rule.column for rule in rules), *ITEM_COLUMNS
    )


def mine_supplier_invoices(
    pages: DataFrame,
    scope: Scope = "page",
    recover: bool = False,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Run `mine_invoices` with header rules for the supplier's name, address, phone and fax."""
    return mine_invoices(pages, SUPPLIER_HEADER_RULES, scope, recover, keep)


def mine_client_invoices(
    pages: DataFrame, scope: Scope = "page", recover: bool = False
) -> DataFrame:
    """Run `mine_invoices` with header rules for the client's name, address and tax ID."""
    return mine_invoices(pages, CLIENT_HEADER_RULES, scope, recover)


def extract_header_values(pages: DataFrame) -> DataFrame:
    """Return a ``field`` and ``value`` row for each client or supplier header field found on each line."""
    rules = {
        rule.column: rule for rule in (*CLIENT_HEADER_RULES, *SUPPLIER_HEADER_RULES)
    }
    lines = split_lines(pages).filter(
        any_of(col("line").contains(rule.label) for rule in rules.values())
    )
    fields = extract_header_fields(lines, list(rules.values())).unpivot(
        list(LINE_POSITION_COLUMNS), list(rules), "field", "value"
    )
    return fields.filter(col("value").isNotNull())


def summarize_invoices(pages: DataFrame) -> DataFrame:
    """Return one row per page, taking each summary field from its first matching line."""

    def extract_first_match(pattern: str) -> Column:
        return first_line_capture(col("text"), pattern, ignore_case=True)

    amounts = {
        name: extract_first_match(f"{label}({PRINTED_AMOUNT})")
        for name, label in SUMMARY_AMOUNT_LABELS.items()
    }
    return repartition_pages(pages).select(
        "source",
        "block_no",
        "doc_id",
        "page_no",
        *(
            extract_first_match(pattern).alias(name)
            for name, pattern in SUMMARY_TEXT_PATTERNS.items()
        ),
        *(parse_amount(amount).alias(name) for name, amount in amounts.items()),
    )


def extract_vat_rows(pages: DataFrame) -> DataFrame:
    """Extract VAT table rows, flagged ``consistent`` if the tax is within 0.010 of base x rate."""
    cleaned_line = replace(col("line"), lit("|"), lit(" "))
    pattern = java_pattern(rf"\A\s*{VAT_ROW_PATTERN}\s*\z")
    base, rate, tax = (
        regexp_extract(cleaned_line, pattern, group) for group in (1, 2, 3)
    )
    return (
        split_lines(pages)
        .filter(col("line").contains("%") & cleaned_line.rlike(pattern))
        .select(
            *LINE_POSITION_COLUMNS,
            parse_amount(base).alias("base"),
            rate.cast("int").alias("rate"),
            parse_amount(tax).alias("tax"),
        )
        .withColumn(
            "consistent", F.abs(col("base") * col("rate") - col("tax") * 100) <= 1
        )
    )


def extract_warranty_serials(pages: DataFrame) -> DataFrame:
    """Return one row per serial number, with the preceding item on its page and its warranty end date."""
    line = col("line")
    serial, duration, unit = (
        regexp_extract(line, java_pattern(SERIAL_PATTERN), group) for group in (1, 2, 3)
    )
    lines = split_lines(pages).filter(
        any_of(line.contains(label) for label in ("%", "SN:", DATE.label))
    )
    window = (
        Window.partitionBy(*PAGE_KEY)
        .orderBy("line_no")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prev_item = last(parse_item(line, recover=True), ignorenulls=True).over(window)
    with_product = lines.withColumn("ref", prev_item["ref"]).filter(
        line.contains("SN:") | line.contains(DATE.label)
    )
    with_date = forward_fill_last(
        extract_header_fields(with_product, [DATE]), ["date"], "document"
    )
    return (
        with_date.filter(line.rlike(java_pattern(SERIAL_PATTERN)))
        .select(
            *LINE_KEY,
            serial.alias("serial"),
            (duration.cast("int") * when(unit == "AN", 12).otherwise(1)).alias(
                "months"
            ),
            "ref",
            parse_french_date(col("date")).alias("invoice_date"),
        )
        .withColumn("warranty_end", add_months("invoice_date", col("months")))
    )


def extract_flat_text_headers(texts: DataFrame) -> DataFrame:
    """Deduplicate files of flattened OCR text and return each one's copy count and main invoice fields."""
    text = col("extracted_text")
    amount_due = capture(
        text, rf"(?:Net|Total) [àa] Payer[:\s]*({PRINTED_AMOUNT})", ignore_case=True
    )
    return (
        texts.groupBy("filename", "extracted_text")
        .agg(count("*").alias("copies"))
        .select(
            "filename",
            "copies",
            capture(text, INVOICE_NUMBER.pattern).alias("num_facture"),
            capture(text, CLIENT_CODE.pattern).alias("code_client"),
            capture(text, r"Mat\. Fiscal[:\s]+([^:\s]\S*)").alias("mat_fiscal"),
            parse_french_date(capture(text, DATE.pattern)).alias("date"),
            parse_amount(amount_due).alias("net_a_payer"),
        )
    )
