"""Edge case tests for reports and audits on small synthetic inputs with hand-computed results."""

from datetime import date, timedelta
from decimal import Decimal as D

import pytest

from scanledger.cli import JOBS
from tests.support import NOON, assert_same_rows, write_tables


@pytest.fixture
def check(spark, tmp_path):
    def assert_job_output(
        job_name: str, expected: list[tuple], *columns: str, **tables: list[dict]
    ) -> None:
        result_df = JOBS[job_name](spark, write_tables(tmp_path, **tables))
        assert_same_rows(
            (result_df.select(*columns) if columns else result_df).collect(), expected
        )

    return assert_job_output


def rows(columns: str, *values: tuple) -> list[dict]:
    return [dict(zip(columns.split(), row, strict=True)) for row in values]


def dump(source: str, *pages: str, **columns: object) -> dict:
    return {
        "source": source,
        "content": "".join(f"===== a.pdf - Page 1 =====\n{page}\n" for page in pages),
        **columns,
    }


# Invoice 1 was corrected from supplier Old to A. Invoice 3 has an invalid date, 4 has no lines and 9 has no header.
HEADERS = [
    {
        "num_facture": "1",
        "date": "2020-01-01",
        "fournisseur": "Old",
        "loaded_at": NOON - timedelta(days=1),
    },
    *rows(
        "num_facture date code_client fournisseur",
        ("1", "2023-01-31", "01", "A"),
        ("2", "2023-03-01", "01", "A"),
        ("3", "2023-02-30", "01", "B"),
        ("4", "2024-01-01", "1", None),
    ),
]
LINES = rows(
    "num_facture designation qte montant tva",
    ("1", "x", "2", "10", "19 %"),
    ("1", "y", "1", "12,5", "19%"),
    ("2", "y", "1.5", "5", "19%"),
    ("3", "", "4", "15", "6 %"),
    ("9", "x", "-1", "-2", None),
)


def test_top_products_break_ties_by_code_point(check):
    products = zip(["big", "b", "é", "Z", "Z", "a", "c", "", "n"], "93312338x")
    achat = rows(
        "designation qte montant", *((name, value, value) for name, value in products)
    )
    expected = [(1, "big", 9), (2, "Z", 3), (3, "a", 3), (4, "b", 3), (5, "c", 3)]
    check("top_products_by_volume", expected, achat=achat)
    check("top_products_by_spend", expected, achat=achat)


def test_vat_shares_count_lines_and_round_half_up(check):
    achat = rows("tva", *zip(["19 %"] * 13 + ["19%"] * 2 + ["7 %", "", None]))
    expected = [
        ("19 %", 13, 81.25, "81.3%"),
        ("19%", 2, 12.5, "12.5%"),
        ("7 %", 1, 6.25, "6.3%"),
    ]
    check("vat_distribution", expected, achat=achat)


def test_purchase_facts_fan_out_on_duplicate_join_keys_and_drop_null_keys(check):
    check(
        "purchase_facts",
        [
            (1, 2, None, day, address)
            for day in (date(2024, 2, 29), None)
            for address in ("here", "there")
        ],
        *("id", "qte", "montant", "date", "adresse_f"),
        achat=rows(
            "num_facture qte montant",
            ("1", "2.0", "1,5"),
            (None, "1", "1"),
            ("2", "1", "1"),
        ),
        facture=rows(
            "num_facture date fournisseur",
            *[
                ("1", "2024-02-29", "A"),
                ("1", "2023-02-29", "A"),
                (None, None, "A"),
                ("2", None, "a"),
            ],
        ),
        fournisseur=rows("fournisseur adresse_f", ("A", "here"), ("A", "there")),
    )


def test_purchase_dashboard_computes_all_panels(check):
    panels = {
        "kpi": {"total_factures": 4, "total_depense": 28, "moyenne_facture": 7},
        "supplier_spend": {"A": 30},
        "supplier_share": {"A": 37.5, "B": 37.5, "Old": 25},
        "supplier_invoices": {"A": 2, "B": 1, "Old": 1},
        "vat_share": {"19 %": 25, "19%": 50, "6 %": 25},
        "monthly_spend": {None: 13, "2020-01": 10, "2023-01": 10, "2023-03": 5},
        "monthly_invoices": {None: 2, "2020-01": 1, "2023-01": 1, "2023-03": 1},
        "monthly_volume": {None: 3, "2020-01": 3, "2023-01": 3, "2023-03": 0},
        "top_volume": {"x": 1, "y": 1},
        "top_spend": {"x": 8, "y": 5},
    }
    expected = [
        (panel, label, value)
        for panel, values in panels.items()
        for label, value in values.items()
    ]
    check(
        "purchase_dashboard",
        expected,
        achat=LINES,
        facture=HEADERS,
        fournisseur=rows("fournisseur", "A", "A"),
    )


def test_net_of_vat_check_has_one_millime_tolerance(check):
    lines = [
        ("1", "119"),
        ("1", "100.001"),
        ("1", "100.002"),
        ("-1", "-100"),
        ("1.5", "119"),
    ]
    achat = rows(
        "qte montant prix_unit tva", *((*line, "119", "19%") for line in lines)
    )
    verdicts = [
        (0, "equal"),
        (D("-18.999"), "net_of_vat"),
        (D("-18.998"), "mismatch"),
        (19, "net_of_vat"),
    ]
    check(
        "line_amount_audit",
        [*verdicts, (None, "unreadable")],
        "difference",
        "verdict",
        achat=achat,
    )


def test_price_outliers_differ_from_median_by_more_than_factor_of_three(check):
    prices_by_ref = {
        "A": ["0.999", "1", "2", "4", "9", "9.001", "0", "x"],
        "few": ["1", "1", "1", "99"],
    }
    achat = rows(
        "ref prix_unit",
        *((ref, price) for ref, prices in prices_by_ref.items() for price in prices),
    )
    check(
        "price_outliers",
        [(1, "A", D("0.999"), 3, "low"), (6, "A", D("9.001"), 3, "high")],
        achat=achat,
    )


def test_ref_correction_requires_edit_distance_one_and_five_times_the_frequency(check):
    counts = {"AB1": 5, "AB2": 5, "AB": 1, "BA1": 1, "XY1": 4, "XY": 1}
    pen_lines = [(ref, "pen") for ref, count in counts.items() for _ in range(count)]
    achat = rows("ref designation", *pen_lines, ("AB3", "ink"))
    check("misread_product_refs", [("AB", 1, "AB1", 5)], achat=achat)


def test_duplicate_invoices_require_same_multiset_of_lines(check):
    lines_by_invoice = {
        "10": [("a", "1"), (None, "x")],
        "9": [(None, None), ("a", "1.0")],
        "8": [("a", "1"), *[(None, "x")] * 2],
    }
    check(
        "double_entered_invoices",
        [("10", "10", 2, 1), ("9", "10", 2, 1)],
        achat=rows(
            "num_facture ref montant",
            *(
                (invoice_no, *line)
                for invoice_no, lines in lines_by_invoice.items()
                for line in lines
            ),
        ),
        facture=rows(
            "num_facture date code_client fournisseur",
            *((invoice_no, "2024-01-01", "c", "A") for invoice_no in lines_by_invoice),
        ),
    )


def test_reverting_to_previous_address_creates_new_version(check):
    dated_addresses = zip(
        ["3 mars 2024", "1 mars 2024", "1. MARS 2024", "2 mars 2024", "4 mars 2024"],
        "xyxyx",
    )
    staging_rows = rows(
        "fournisseur date adresse_f",
        *(("A", *entry) for entry in dated_addresses),
        ("A", "30 février 2024", "z"),
    )
    march_1, march_2, march_3 = (date(2024, 3, day) for day in (1, 2, 3))
    expected = [
        ("A", 1, "x", march_1, march_2),
        ("A", 2, "y", march_2, march_3),
        ("A", 3, "x", march_3, None),
    ]
    check("supplier_address_history", expected, facture_temp=staging_rows)


def test_vat_consistency_check_has_ten_millime_tolerance(check):
    page = "| 1 000,000 | 19 % | 190,010 |\n100.000 7% 7.011\nTVA 100,000 7 % 7,000"
    expected = [(1, 1000, 19, D("190.01"), True), (2, 100, 7, D("7.011"), False)]
    check(
        "extract_vat_breakdown",
        expected,
        "line_no",
        "base",
        "rate",
        "tax",
        "consistent",
        ocr_dumps=[dump("a", page)],
    )


def test_rescanned_invoices_are_numbered_from_earliest_scan(check):
    invoice_text = "Fournisseur: A\nN° VF 24/1"
    earlier_dump = dump(
        "z",
        invoice_text,
        "Fournisseur: B\nN° VF 24/1",
        written_at=NOON - timedelta(days=1),
    )
    check(
        "rescanned_invoices",
        [("z", 1, 1, 3), ("a", 1, 2, 3), ("a", 3, 3, 3)],
        *("source", "block_no", "copy_no", "copies"),
        ocr_dumps=[
            dump("a", invoice_text, "N° VF 24/1", invoice_text, "N° VF 24/1"),
            earlier_dump,
        ],
    )


def test_lift_includes_resumes_without_skills_and_excludes_failed_resumes(check):
    ocr_results = [
        ("java, SQL", None),
        ("JavaScript SQL", None),
        ("rien", None),
        ("Java SQL", "torn"),
    ]
    pages = rows(
        "fichier page_no page_count text error",
        *((str(i), 1, 1, *result) for i, result in enumerate(ocr_results)),
    )
    check("skill_pairs", [("Java", "SQL", 1, 1, 2, 1.5)], cv_pages=pages)


def test_spend_rollup_aggregates_at_every_level(check):
    undated_totals = [("B", None, None, 1, 1, 15), (None, None, None, 1, 1, -2)]
    undated_rows = [
        (level, *row)
        for level in ("month", "year", "supplier")
        for row in undated_totals
    ]
    dated_rows = [
        ("month", "A", 2023, "2023-01", 2, 1, 10),
        ("month", "A", 2023, "2023-03", 1, 1, 5),
        ("year", "A", 2023, None, 3, 2, 15),
        ("supplier", "A", None, None, 3, 2, 15),
    ]
    check(
        "spend_rollup",
        [*dated_rows, *undated_rows, ("total", None, None, None, 5, 4, 28)],
        achat=LINES,
        facture=HEADERS,
    )


def test_monthly_trend_fills_gaps_and_computes_year_over_year_change(check):
    gap_rows = [
        ("A", f"2023-{month:02d}", 0, -10 * (month == 2), None, 10)
        for month in range(2, 13)
    ]
    check(
        "supplier_monthly_trend",
        [
            ("A", "2023-01", 10, None, None, 10),
            *gap_rows,
            ("A", "2024-01", 3, 3, -7, 3),
        ],
        achat=rows("num_facture montant", ("1", "10"), ("2", "3")),
        facture=rows(
            "num_facture date fournisseur",
            ("1", "2023-01-31", "A"),
            ("2", "2024-01-01", "A"),
        ),
    )


def test_forecast_requires_six_months_and_is_clamped_at_zero(check):
    spend = [
        (str(75 - 10 * month), f"2024-0{month}-01", "A") for month in range(1, 7)
    ] + [("99", "2024-02-01", "B")]
    check(
        "forecast_supplier_spend",
        [
            ("A", "2024-07", -10.0, 5.0),
            ("A", "2024-08", -10.0, 0.0),
            ("A", "2024-09", -10.0, 0.0),
        ],
        achat=rows("num_facture montant", *((amount, amount) for amount, *_ in spend)),
        facture=rows("num_facture date fournisseur", *spend),
    )


def test_abc_classes_end_at_cumulative_share_thresholds(check):
    achat = rows(
        "ref montant", *zip("abdcee", ["80", "15", "2.5", "2.5", "1", "-1"]), ("", "9")
    )
    expected = [
        ("a", 80, 1, 80.0, "A"),
        ("b", 15, 2, 95.0, "B"),
        ("c", 2.5, 3, 97.5, "C"),
        ("d", 2.5, 4, 100.0, "C"),
    ]
    check("product_abc_classes", expected, achat=achat)


def test_top_products_use_latest_invoice_header(check):
    check(
        "top_products_per_supplier",
        [("A", 1, "x", 10, 2), ("A", 2, "y", 5, 1)],
        achat=LINES,
        facture=HEADERS,
    )


def test_vat_pivot_normalizes_rate_formats(check):
    expected = [
        ("2023-01", 0, 0, 0, 10, 0),
        ("2023-03", 0, 0, 0, 5, 0),
        (None, 0, 0, 0, 0, 13),
    ]
    check("monthly_spend_by_vat_rate", expected, achat=LINES, facture=HEADERS)


def test_client_profile_preserves_leading_zeros_and_breaks_supplier_ties_by_name(check):
    new_year = date(2024, 1, 1)
    expected = [
        ("01", 3, 2, 30, date(2023, 1, 31), date(2023, 3, 1), "A"),
        ("1", 1, 0, 0, new_year, new_year, None),
    ]
    check("client_spend_profile", expected, achat=LINES, facture=HEADERS)


def test_price_change_compares_with_minimum_of_previous_day_with_valid_price(check):
    check(
        "product_price_changes",
        [("A", "r", date(2024, 1, 4), 10, date(2024, 1, 2), 8, 25.0)],
        achat=rows(
            "num_facture prix_unit ref",
            *zip("12234", ["8", "8", "9", "0", "10"], "rrrrr"),
        ),
        facture=rows(
            "num_facture date fournisseur",
            *((day, f"2024-01-0{day}", "A") for day in "1234"),
        ),
    )


def test_savings_compare_median_prices(check):
    lines = zip(
        "AABBB", "rrrrs", ["1", "1", "10", "0", "1"], ["1", "2.001", "2", "1", "1"]
    )
    check(
        "cheapest_supplier_savings",
        [("r", 2024, 2, "A", D("1.5005"), D("4.995"))],
        achat=rows("num_facture ref qte prix_unit", *lines),
        facture=rows(
            "num_facture date fournisseur",
            *((supplier, "2024-01-01", supplier) for supplier in "AB"),
        ),
    )


def test_savings_count_duplicate_lines_and_skip_incomplete_lines(check):
    valid_lines = [
        ("A", "r", "1", "1"),
        ("A", "r", "1", "1"),
        ("A", "r", "1", "4"),
        ("B", "r", "2", "3"),
    ]
    missing_ref_lines = [
        (invoice_no, ref, "1", "1") for invoice_no in "AB" for ref in ("", None)
    ]
    incomplete_lines = [
        (None, "r", "1", "1"),
        ("C", "r", "1", "1"),
        ("B", "r", None, "1"),
        ("B", "r", "1", None),
    ]
    headers = [
        (invoice_no, "2024-01-01", supplier)
        for invoice_no, supplier in zip(["A", "A", "B", "C", None], [*"AAB", None, "D"])
    ]
    check(
        "cheapest_supplier_savings",
        [("r", 2024, 2, "A", 1, 4)],
        achat=[
            {**line, "id": 1}
            for line in rows(
                "num_facture ref qte prix_unit",
                *valid_lines,
                *missing_ref_lines,
                *incomplete_lines,
            )
        ],
        facture=rows("num_facture date fournisseur", *headers),
    )
