"""Tests for invoice text extraction. All invoices and OCR errors here are synthetic."""

from datetime import date
from decimal import Decimal as D

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from scanledger.operators import invoice_checks, invoice_headers, invoice_mining
from scanledger.operators.invoice_items import parse_item
from scanledger.operators.pages import PAGES_PER_SECTION, split_lines, split_pages
from scanledger.plans import invoices
from scanledger.schemas import ITEM_COLUMNS
from tests.support import (
    assert_matches_reference_sql,
    evaluate,
    collect_sorted_rows,
    table,
    write_tables,
)

DUMP = """===== inv_a.pdf - Page 1 =====
 Fournisseur: Atlas Bureau
Adresse:  4 Rue des Oliviers
N° téléphone 70 000 111
Fax: 70 000 112
N° VF 24/0101
Code Client CL0042
Nom Client: EXEMPLE SARL
Mat. Fiscal: 0000001/A/B/C/000 Date 5. février 2024
KB-100 Clavier USB 105 touches 2 25,500 51,000 19 %
MN-240 Ecran 24 pouces 3 400,000 1 200,000 7 %
CB-3 Cable HDMI 4 5,000 20,000| 19 %
HS-7 Casque audio 2 15.000 30.C00 19 %
SN:X1**GARANTIE 1AN** 0%
Total TVA 94,631
Net à Payer 1 302,000

===== inv_b.pdf - Page 1 =====
PN-1 Stylo bleu 10 0,800 8,000 19 %
Fournisseur: Delta Info
N° VF F2400007
Date 12 août 2024
Code Client 004217
Adresse: 1 Rue Ancienne
Adresse: 2 Rue Nouvelle
Fournisseur: Nom Ignoré
BG-9 Sac ordinateur 4  12,000  40,336 19%
NET A PAYER 66,900

===== inv_b.pdf - Page 2 =====
MS-2 Souris optique 1 9,900 9,900 7 %

===== inv_c.pdf - Page 1 =====
Fournisseur: Atlas Bureau
N° VF: 24/0102
Date: 1 décembre 2024
|KB-100| Clavier USB 105 touches| 1 |25,500| |25,500| 19 %|
|SW-8| Switch 8 ports| 1 | 33.250| 19%|
"""


def make_pages(spark, *contents: str):
    dumps = [
        {"source": f"lot{index}.txt", "content": content}
        for index, content in enumerate(contents)
    ]
    return split_pages(table(spark, "ocr_dumps", dumps))


@pytest.mark.parametrize(
    "content", [DUMP, "\n\n" + DUMP.replace("\n", "\r\n")], ids=["LF", "CRLF"]
)
def test_headers_are_forward_filled_to_items_within_page(spark, content):
    items_df = invoice_mining.mine_supplier_invoices(make_pages(spark, content))
    assert collect_sorted_rows(
        items_df, "ref", "num_facture", "fournisseur", "adresse_f", "montant", "tva"
    ) == [
        ("BG-9", "F2400007", "Delta Info", "2 Rue Nouvelle", D("40.336"), "19%"),
        ("KB-100", "24/0101", "Atlas Bureau", "4 Rue des Oliviers", D(51), "19 %"),
        ("MS-2", None, None, None, D("9.9"), "7 %"),
        ("PN-1", None, None, None, D(8), "19 %"),
    ]


def test_recovery_with_document_scope_assigns_items_to_invoices(spark):
    items_df = invoice_mining.mine_supplier_invoices(
        make_pages(spark, DUMP), scope="document", recover=True
    )
    totals_df = items_df.groupBy("num_facture").sum("montant")
    assert collect_sorted_rows(totals_df) == [
        (None, D(8)),
        ("24/0101", D(1301)),
        ("24/0102", D("58.75")),
        ("F2400007", D("50.236")),
    ]


def test_extracts_multiple_client_fields_from_one_line(spark):
    items_df = invoice_mining.mine_client_invoices(make_pages(spark, DUMP)).filter(
        "ref = 'KB-100'"
    )
    assert collect_sorted_rows(
        items_df, "num_facture", "date", "nom_client", "mat_fiscal"
    ) == [("24/0101", "5. février 2024", "EXEMPLE SARL", "0000001/A/B/C/000")]


def test_forward_fill_uses_first_or_last_value(spark):
    lines_df = split_lines(
        make_pages(
            spark, "===== Page 1 =====\n-\nFournisseur A\nFournisseur B\nNom Client C"
        )
    )
    headers_df = invoice_headers.extract_supplier_header_fields(lines_df)
    assert collect_sorted_rows(
        invoice_headers.forward_fill_first(headers_df, ["fournisseur"]), "fournisseur"
    ) == [(None,), *[("A",)] * 3]
    assert collect_sorted_rows(
        invoice_headers.forward_fill_last(headers_df, ["fournisseur"]), "fournisseur"
    ) == [(None,), ("A",), ("B",), ("B",)]
    assert collect_sorted_rows(
        invoice_headers.extract_client_header_fields(lines_df).dropna(
            subset="nom_client"
        ),
        "line_no",
    ) == [(4,)]


def test_summary_has_one_row_per_page_and_parses_full_amounts(spark):
    summary_df = invoice_mining.summarize_invoices(make_pages(spark, DUMP))
    assert collect_sorted_rows(
        summary_df, "block_no", "num_facture", "telephone", "tva", "net_a_payer"
    ) == [
        (1, "24/0101", "70 000 111", D("94.631"), D(1302)),
        (2, "F2400007", None, None, D("66.9")),
        (3, None, None, None, None),
        (4, "24/0102", None, None, None),
    ]


def test_new_document_starts_when_name_changes_or_page_number_does_not_increase(spark):
    markers = [
        "a - Page 1",
        "a - Page 3",
        "a - Page 3",
        "b - Page 4",
        "Page 5",
        "Page 6",
    ]
    pages_df = make_pages(
        spark,
        "lost\n" + "\n".join(f"===== {marker} =====" for marker in markers),
        "",
        "no marker",
    )
    assert collect_sorted_rows(
        pages_df, "block_no", "doc_id", "doc_block", "doc_pages", "text"
    ) == [
        (1, "a", 1, 2, ""),
        (2, "a", 1, 2, ""),
        (3, "a", 3, 1, ""),
        (4, "b", 4, 1, ""),
        (5, "lot0.txt", 5, 2, ""),
        (6, "lot0.txt", 5, 2, ""),
    ]


@pytest.mark.parametrize(
    "job", [invoices.mine_multipage_invoices, invoices.warranty_serials]
)
def test_headers_are_forward_filled_across_document_sections(
    spark, tmp_path, like_a_cluster, job
):
    headers = {
        3: "Date 1 mai 2024\nN° VF 24/1",
        PAGES_PER_SECTION: "Code Client A",
        PAGES_PER_SECTION + 1: "Fournisseur: Premier",
        PAGES_PER_SECTION + 9: "N° VF 24/2",
        3 * PAGES_PER_SECTION + 5: "Fournisseur: Second\nDate 2 mai 2024",
    }
    body = "K-1 Clavier 1 2,0 2,0 7 %\nSN:A GARANTIE 1 AN"
    page_numbers = [*range(1, 4 * PAGES_PER_SECTION + 2), 1]
    content = "\n".join(
        f"===== a - Page {page_no} =====\n{body}\n{headers.get(page_no, '')}"
        for page_no in page_numbers
    )
    data_dir = write_tables(
        tmp_path, ocr_dumps=[{"source": "lot.txt", "content": content}]
    )
    assert assert_matches_reference_sql(
        job.__name__, job(spark, data_dir), data_dir
    ) == len(page_numbers)


def test_recovery_prefers_parse_with_consistent_amounts(spark):
    cases = {
        "|E Ecran 24 2 400,000| 800,000 7 %": (
            "repaired",
            "E",
            "Ecran 24",
            2,
            D(400),
            D(800),
            "7 %",
        ),
        "E Ecran 24 2 400,000 57 600,000 7 %": (
            "repaired",
            "E",
            "Ecran",
            24,
            D(2400),
            D(57600),
            "7 %",
        ),
        "E Ecran 1 33,25O 7%": (
            "repaired",
            "E",
            "Ecran",
            1,
            D("33.25"),
            D("33.25"),
            "7%",
        ),
        "E Ecran 2 33,250 7%": ("repaired", "E", "Ecran", 2, None, D("33.25"), "7%"),
        "E Ecran ? 1,000 2,000 7 %": ("rejected", *[None] * 6),
        "E Ecran 1 1.234,500 2,000 7 %": ("exact", "E", "Ecran", 1, None, D(2), "7 %"),
        "SN:X1**GARANTIE 1AN** 0%": None,
        "57,983 19 % 11,017": None,
    }
    assert evaluate(spark, lambda line: parse_item(line, recover=True), cases) == list(
        cases.values()
    )


def test_very_long_lines_are_parsed_without_truncation(spark):
    filler = "AB 1 " * 100_000
    lines = [
        f"{filler}%",
        f"K-1 {filler}fin 2 1,0 2,0 7 %",
        f"K-1 {filler}fin 2 1,0| 2,0 7 %",
        f"x 1 2 3 4 % {filler}",
    ]
    unmatched, exact, repaired, incomplete = evaluate(
        spark, lambda line: parse_item(line, recover=True), lines
    )
    assert unmatched is None and incomplete is None
    assert exact.designation == repaired.designation == f"{filler}fin"


_MONEY = st.decimals(0, 10**9, places=3)
_ITEMS = st.tuples(
    st.from_regex(r"[A-Z0-9-]{1,8}", fullmatch=True),
    st.from_regex(r"[a-zéÉ]{1,6}( [a-z0-9,\"]{1,4}){0,3}", fullmatch=True),
    st.integers(0, 10**6),
    _MONEY,
    _MONEY,
    st.sampled_from(["0 %", "7%", "19 %"]),
)


@settings(max_examples=4)
@given(st.lists(st.lists(_ITEMS, max_size=6), min_size=8))
def test_items_round_trip_through_formatting_and_extraction(spark, items_per_invoice):
    lines, expected = [], []
    for invoice_no, items in enumerate(items_per_invoice):
        lines += [f"===== f{invoice_no}.pdf - Page 1 =====", f"N° VF 24/{invoice_no}"]
        lines += [" ".join(map(str, item)).replace(".", ",") for item in items]
        expected += [(f"24/{invoice_no}", *item) for item in items]
    items_df = invoice_mining.mine_supplier_invoices(
        make_pages(spark, "\n".join(lines))
    )
    assert collect_sorted_rows(items_df, "num_facture", *ITEM_COLUMNS) == sorted(
        expected
    )


def test_warranty_end_is_clamped_to_month_end(spark):
    page = "===== Page 1 =====\nDate 31 août 2023\nK-1 Clavier 1 2,0 2,0 7 %\nSN:A1**GARANTIE 6MOIS**"
    assert collect_sorted_rows(
        invoice_mining.extract_warranty_serials(make_pages(spark, page)),
        "ref",
        "warranty_end",
    ) == [("K-1", date(2024, 2, 29))]


def test_totals_reconcile_within_ten_millime_tolerance(spark):
    template = "===== Page 1 =====\nK Clavier 1 1,0 {} 19 %\n"
    template += "Total H. Taxes TND 100\nTotal TVA 19\nTimbre Fiscal 1\nNet à Payer {}"
    contents = [
        template.format(*amounts)
        for amounts in (("100,010", "120,010"), ("118,990", "120,011"), ("100,011", ""))
    ]
    reconciliation_df = invoice_checks.reconcile_totals(make_pages(spark, *contents))
    assert [
        row[1:]
        for row in collect_sorted_rows(
            reconciliation_df, "source", "items_agree", "totals_agree"
        )
    ] == [
        (True, True),
        (True, False),
        (False, None),
    ]


def test_rejects_unknown_scope(spark):
    with pytest.raises(ValueError, match="scope"):
        invoice_mining.mine_supplier_invoices(make_pages(spark, DUMP), scope="dump")
