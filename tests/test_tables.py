"""Tests for cleaning, staging and dashboard operators on small inputs with hand-computed results."""

from decimal import Decimal as D

import pytest

from scanledger.operators import cleaning, dashboard, identifiers, purchases, staging
from tests.support import collect_sorted_rows, table


def test_clean_table_deduplicates_after_encoding(spark):
    students_df = spark.createDataFrame(
        [
            (1, 2.5, "Strong"),
            (1, 2.5, " strong "),
            (2, 2.5, "Expert"),
            (3, float("nan"), "Weak"),
            (None, 2.5, "Weak"),
        ],
        "` Student ID ` int, `G.P.A` double, Python string",
    )
    clean_df = cleaning.clean_table(students_df, ["Python"])
    assert (clean_df.columns, collect_sorted_rows(clean_df)) == (
        ["Student_ID", "G.P.A", "Python_Level"],
        [(1, 2.5, 3)],
    )


def test_rejects_colliding_or_unknown_column_names(spark):
    df = spark.createDataFrame([(1, 2)], ["a b", "A_B"])
    with pytest.raises(ValueError, match="a_b"):
        cleaning.normalize_column_names(df)
    with pytest.raises(ValueError, match="'c'"):
        cleaning.project_columns(df, drop=["c"])
    assert cleaning.project_columns(df, keep=["A_B"]).columns == ["A_B"]


def test_conform_schema_reorders_casts_and_fills_optional_columns(spark):
    df = spark.createDataFrame([("x", "1", 0), ("7", "2", 0)], ["B", "a", "extra"])
    conformed_df = cleaning.conform_schema(
        df, {"a": "int", "b": "int", "c": "date"}, optional=["c"]
    )
    assert (conformed_df.columns, collect_sorted_rows(conformed_df)) == (
        ["a", "b", "c"],
        [(1, None, None), (2, 7, None)],
    )
    assert collect_sorted_rows(
        cleaning.preview(conformed_df, 1, [conformed_df.a.desc()]), "a"
    ) == [(2,)]


def test_purchase_ids_are_unique_and_stable_across_loads(spark):
    batch_ids = (0, 1, 2**31 - 1, 2**31, 2**32 + 1, -1, 2**63 - 1)
    rows = [
        {"batch_id": batch_id, "line_no": line_no}
        for batch_id in batch_ids
        for line_no in (-1, 0, 1, 2**31 - 1)
    ]
    partial_result, full_result = (
        collect_sorted_rows(
            staging.build_purchases(table(spark, "facture_temp", input_rows))
        )
        for input_rows in (rows[::2], rows * 2)
    )
    assert (
        len({row[2] for row in full_result} - {None}) == len(full_result) == len(rows)
    )
    assert set(partial_result) < set(full_result)


def test_timestamp_batches_with_slot_collisions_get_unique_stable_ids(
    spark, monkeypatch
):
    monkeypatch.setattr(identifiers, "SLOT_BITS", 6)
    rows = [
        {"batch_id": 20240301120000 - offset, "line_no": line_no}
        for offset in range(24)
        for line_no in (1, 2)
    ]
    existing_df = staging.build_purchases(table(spark, "facture_temp", rows[:24]))
    updated_rows = collect_sorted_rows(
        staging.build_purchases(table(spark, "facture_temp", rows), existing_df)
    )
    assert len({row[2] for row in updated_rows}) == len(rows) and set(
        collect_sorted_rows(existing_df)
    ) < set(updated_rows)


@pytest.fixture
def ledger(spark):
    """Build tables with orphan lines, an invoice without lines, a duplicate invoice, an unknown supplier and invalid values."""
    lines = [
        ("1", "10", "2"),
        ("1", "x", "1"),
        ("2", "5.005", "x"),
        ("9", "100", "4"),
        (None, "1000", "8"),
    ]
    invoices = [
        ("1", "2024-01-05", "A"),
        ("1", "2024-01-05", "A"),
        ("2", "bad", "B"),
        ("3", "2024-02-01", "A"),
    ]
    return (
        table(
            spark,
            "achat",
            [dict(zip(("num_facture", "montant", "qte"), line)) for line in lines],
        ),
        table(
            spark,
            "facture",
            [
                dict(zip(("num_facture", "date", "fournisseur"), row))
                for row in invoices
            ],
        ),
        table(spark, "fournisseur", [{"fournisseur": "A"}]),
    )


def test_kpis_count_invoices_from_headers_and_spend_from_lines(ledger):
    achat, facture, _ = ledger
    assert collect_sorted_rows(dashboard.invoice_count(facture)) == [(3,)]
    assert collect_sorted_rows(dashboard.total_spend(achat)) == [(D("1115.005"),)]
    assert collect_sorted_rows(dashboard.average_invoice(achat)) == [(38.335,)]
    assert collect_sorted_rows(dashboard.purchase_kpis(achat, facture)) == [
        (3, D("1115.005"), 38.335, "1115.01 TND", "38.34 TND")
    ]


def test_duplicate_invoices_multiply_spend_and_unknown_supplier_spend_appears_only_in_shares(
    ledger,
):
    achat, facture, _ = ledger
    assert collect_sorted_rows(dashboard.spend_by_supplier(*ledger)) == [("A", 20)]
    assert collect_sorted_rows(
        dashboard.supplier_spend_share(achat, facture), "fournisseur", "montant"
    ) == [("A", 20), ("B", D("5.005"))]
    assert collect_sorted_rows(dashboard.invoices_by_supplier(facture)) == [
        ("A", 3),
        ("B", 1),
    ]


def test_undated_lines_are_grouped_under_null_month(ledger):
    achat, facture, _ = ledger
    assert collect_sorted_rows(dashboard.monthly_spend(achat, facture)) == [
        (None, D("1105.005")),
        ("2024-01", 20),
    ]
    assert collect_sorted_rows(dashboard.monthly_invoices(achat, facture)) == [
        (None, 2),
        ("2024-01", 1),
    ]
    assert collect_sorted_rows(dashboard.monthly_volume(achat, facture)) == [
        (None, 12),
        ("2024-01", 6),
    ]


def test_outer_joins_keep_unmatched_lines_and_inner_joins_drop_them(ledger):
    achat, facture, _ = ledger
    assert [
        line_id
        for (line_id,) in collect_sorted_rows(
            purchases.join_invoices(achat, facture), "id"
        )
    ] == [1, 1, 2, 2, 3]
    assert collect_sorted_rows(
        purchases.attach_supplier(achat, facture), "id", "fournisseur"
    )[4:] == [(3, "B"), (4, None), (5, None)]
    assert collect_sorted_rows(purchases.attach_date(achat, facture), "id", "mois")[
        3:5
    ] == [(2, "2024-01"), (3, None)]
