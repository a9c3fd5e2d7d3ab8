"""Check that sketch estimates stay within their stated error bounds."""

from decimal import Decimal
from random import Random

import pytest

from scanledger.operators.sketches import QUANTILES
from scanledger.plans import analysis
from scanledger.plans.sql.common import LINES_WITH_HEADERS, money_sum, month
from tests.support import collect_sorted_rows, run_sql, write_tables


@pytest.fixture(scope="module")
def crowded(tmp_path_factory) -> str:
    """Write a dataset whose cardinality is too high for any of the sketches to represent exactly."""
    rng = Random(0)
    refs = [f"P{rng.randrange(2 ** rng.randint(1, 22))}" for _ in range(150_000)]
    return write_tables(
        tmp_path_factory.mktemp("crowded"),
        achat=[
            {
                "num_facture": str(i // 3),
                "ref": ref,
                "montant": f"{rng.expovariate(0.01):.3f}",
            }
            for i, ref in enumerate(refs)
        ],
        facture=[
            {
                "num_facture": str(i),
                "date": f"202{i % 2}-0{i % 3 + 1}-01",
                "code_client": str(i // 2),
                "fournisseur": "A",
            }
            for i in range(50_000)
        ],
    )


@pytest.fixture(params=["odd", "crowded"])
def data(request) -> str:
    return request.getfixturevalue(request.param)


def test_distinct_counts(spark, data):
    _, exact_rows = run_sql(
        data,
        f"""SELECT period, count(*), count(DISTINCT num_facture),
            count(DISTINCT nullif(ref, '')), count(DISTINCT code_client)
        FROM (SELECT *, unnest([{month('date')}, strftime(date, '%Y'), 'all']) AS period FROM {LINES_WITH_HEADERS})
        WHERE date IS NOT NULL GROUP BY period ORDER BY period""",
    )
    for estimated_row, exact_row in zip(
        collect_sorted_rows(analysis.approx_monthly_distincts(spark, data)),
        exact_rows,
        strict=True,
    ):
        assert estimated_row[:2] == exact_row[:2]
        assert estimated_row[2:] == pytest.approx(exact_row[2:], rel=0.05)


def test_quantiles(spark, data):
    _, exact_rows = run_sql(
        data,
        f"""SELECT fournisseur, list(total) FROM (
            SELECT fournisseur, {money_sum()} AS total FROM {LINES_WITH_HEADERS} GROUP BY fournisseur, num_facture
        ) WHERE fournisseur IS NOT NULL GROUP BY ALL ORDER BY fournisseur""",
    )
    estimated_rows = collect_sorted_rows(analysis.approx_invoice_quantiles(spark, data))
    for (supplier, count, *estimates), (expected_supplier, totals) in zip(
        estimated_rows, exact_rows, strict=True
    ):
        assert (supplier, count, estimates) == (
            expected_supplier,
            len(totals),
            sorted(estimates),
        )
        for quantile, estimate in zip(QUANTILES.values(), estimates):
            assert estimate in totals
            assert (
                sum(total <= estimate for total in totals) >= (quantile - 0.01) * count
            )
            assert (
                sum(total < estimate for total in totals) <= (quantile + 0.01) * count
            )


def test_quantiles_preserve_decimal_precision_for_large_totals(spark, tmp_path):
    amounts = ["1", "999999999999999.001", "999999999999999.003"]
    data_dir = write_tables(
        tmp_path,
        achat=[{"num_facture": amount, "montant": amount} for amount in amounts],
        facture=[{"num_facture": amount, "fournisseur": "A"} for amount in amounts],
    )
    assert collect_sorted_rows(
        analysis.approx_invoice_quantiles(spark, data_dir), "p50", "p99"
    ) == [tuple(map(Decimal, amounts[1:]))]


def test_frequent_products(spark, data):
    exact_counts = dict(
        run_sql(data, "SELECT ref, count(*) FROM achat WHERE ref <> '' GROUP BY ref")[1]
    )
    line_count = sum(exact_counts.values())
    estimated_rows = collect_sorted_rows(analysis.approx_frequent_products(spark, data))
    assert {
        ref for ref, count in exact_counts.items() if count >= 0.002 * line_count
    } <= {ref for ref, _, _ in estimated_rows}
    for ref, estimate, total in estimated_rows:
        assert total == line_count and exact_counts[ref] >= 0.0015 * line_count
        assert abs(estimate - exact_counts[ref]) <= 0.0005 * line_count
