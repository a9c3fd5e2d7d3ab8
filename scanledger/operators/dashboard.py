"""Metrics for the purchasing dashboard.

The metrics are defined over plain joins of the three tables, where duplicate join keys fan out line items.
Those joins are never materialized: each table is pre-aggregated to one row per key, and amounts are
multiplied by the number of rows they would have matched.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    inline,
    isnotnull,
    isnull,
    lit,
    posexplode,
    struct,
    try_divide,
    when,
)

from scanledger.functions.aggregates import sum_money, total
from scanledger.functions.dates import month_label
from scanledger.functions.numbers import format_measure, percentage
from scanledger.operators.joins import union_all
from scanledger.operators.purchases import (
    has_text,
    aggregate_invoice_totals,
    line_measures,
    cast_invoice_date,
    cast_line_numerics,
)
from scanledger.operators.ranking import get_top_n_rows
from scanledger.workspace import checkpoint, stage

CURRENCY = " TND"
TOP_PRODUCTS = 5

_ROLLUP_LEVELS = _WHOLE, _SUPPLIER, _MONTH = range(3)


def invoice_count(facture: DataFrame) -> DataFrame:
    """Return one row with ``total_factures``, the count of distinct invoice numbers, with or without line items."""
    return facture.agg(count_distinct("num_facture").alias("total_factures"))


def total_spend(achat: DataFrame) -> DataFrame:
    """Return one row with ``total_depense``, the sum of all line items, with or without a matching invoice."""
    return cast_line_numerics(achat).agg(sum_money().alias("total_depense"))


def average_invoice(achat: DataFrame) -> DataFrame:
    """Return one row with ``moyenne_facture``, the mean total of the invoice numbers that have line items."""
    return aggregate_invoice_totals(achat).agg(
        _mean_invoice().cast("double").alias("moyenne_facture")
    )


def purchase_kpis(achat: DataFrame, facture: DataFrame) -> DataFrame:
    """Compute `invoice_count`, `total_spend` and `average_invoice` in one pass, with formatted amount labels."""
    amounts = aggregate_invoice_totals(achat).agg(
        sum_money().alias("spend"), _mean_invoice().alias("mean")
    )
    return amounts.select(
        invoice_count(facture).scalar().alias("total_factures"),
        col("spend").alias("total_depense"),
        col("mean").cast("double").alias("moyenne_facture"),
        format_measure(col("spend"), 2, CURRENCY).alias("depense_label"),
        format_measure(col("mean"), 2, CURRENCY).alias("moyenne_label"),
    )


def vat_distribution(achat: DataFrame) -> DataFrame:
    """Return the line count per VAT label and its share of all labelled lines."""
    return _vat_shares(
        checkpoint(achat.groupBy("tva").agg(count("*").alias("line_count")))
    )


def spend_by_supplier(
    achat: DataFrame, facture: DataFrame, fournisseur: DataFrame
) -> DataFrame:
    """Return the spend per supplier, limited to suppliers in the supplier table."""
    return _join_known_suppliers(_invoiced_spend(achat, facture), fournisseur)


def supplier_spend_share(achat: DataFrame, facture: DataFrame) -> DataFrame:
    """Return the spend and share of the total for each supplier on an invoice, even if not in the supplier table."""
    spend = checkpoint(_invoiced_spend(achat, facture))
    return spend.withColumn(
        "share_pct", percentage(col("montant"), spend.agg(F.sum("montant")).scalar())
    )


def invoices_by_supplier(facture: DataFrame) -> DataFrame:
    """Count the invoice rows per supplier, including duplicates."""
    return (
        facture.dropna(subset="fournisseur")
        .groupBy("fournisseur")
        .agg(count("*").alias("invoice_rows"))
    )


def monthly_purchases(achat: DataFrame, facture: DataFrame) -> DataFrame:
    """Return the spend, invoice count and quantity for each month that has line items.

    Line items without a parseable date are grouped under a null month.
    """
    month = month_label(col("date")).alias("mois")
    months = (
        cast_invoice_date(facture)
        .groupBy("num_facture", month)
        .agg(count("*").alias("copies"))
    )
    lines = (
        aggregate_invoice_totals(achat)
        .join(months, "num_facture", "left")
        .fillna({"copies": 1})
    )
    return lines.groupBy("mois").agg(
        sum_money(_amount_with_duplicates()).alias("montant"),
        count("num_facture").alias("invoice_count"),
        total(col("qte") * col("copies")).alias("qte"),
    )


def monthly_spend(achat: DataFrame, facture: DataFrame) -> DataFrame:
    """Return the spend per month from `monthly_purchases`."""
    return monthly_purchases(achat, facture).select("mois", "montant")


def monthly_invoices(achat: DataFrame, facture: DataFrame) -> DataFrame:
    """Return the invoice count per month from `monthly_purchases`."""
    return monthly_purchases(achat, facture).select("mois", "invoice_count")


def monthly_volume(achat: DataFrame, facture: DataFrame) -> DataFrame:
    """Return the quantity per month from `monthly_purchases`."""
    return monthly_purchases(achat, facture).select("mois", "qte")


def top_products_by_volume(achat: DataFrame, n: int = TOP_PRODUCTS) -> DataFrame:
    """Return the top ``n`` product descriptions by total quantity."""
    return _top_products(achat, "qte", total("qte"), n)


def top_products_by_spend(achat: DataFrame, n: int = TOP_PRODUCTS) -> DataFrame:
    """Return the top ``n`` product descriptions by total amount."""
    return _top_products(achat, "montant", sum_money(), n)


def dashboard_panels(
    achat: DataFrame, facture: DataFrame, fournisseur: DataFrame
) -> DataFrame:
    """Return all metrics in long format (``panel``, ``label``, ``value``), ready for a charting tool.

    Each table is read once, so the panels stay consistent under concurrent writes. That pass aggregates
    line items by invoice, product and VAT label. The invoice totals are then joined to the invoice rows
    once and rolled up to one row per supplier, one per month and one grand total.
    """

    def build_panel_row(panel: str, label: Column, value: Column) -> Column:
        return struct(
            lit(panel).alias("panel"),
            label.alias("label"),
            value.cast("double").alias("value"),
        )

    def unpivot_panels(metrics: DataFrame, **values: Column) -> DataFrame:
        panel_rows = (
            build_panel_row(panel, col("label"), value)
            for panel, value in values.items()
        )
        return metrics.select(inline(array(*panel_rows)))

    def get_top_products(measure: str) -> DataFrame:
        return (
            by_product.filter(has_text("label"))
            .orderBy(desc(measure), "label")
            .limit(TOP_PRODUCTS)
        )

    keys = ("num_facture", "designation", "tva")
    totals = cast_line_numerics(achat).select(
        "qte", "montant", posexplode(array(*keys)).alias("key_no", "label")
    )
    totals = stage(
        totals.groupBy("key_no", "label").agg(*line_measures()), partition_by="key_no"
    )
    by_invoice, by_product, by_vat_label = (
        totals.filter(col("key_no") == i) for i in range(len(keys))
    )
    rolled_up = checkpoint(
        _rollup_measures(by_invoice.withColumnRenamed("label", "num_facture"), facture)
    )
    overall, suppliers, months = (
        rolled_up.filter(col("view") == level) for level in _ROLLUP_LEVELS
    )

    amount = col("montant")
    invoices = col("invoice_count")
    line_count = col("line_count")
    kpis = {
        "total_factures": total("known_invoices"),
        "total_depense": sum_money(),
        "moyenne_facture": try_divide(sum_money("numbered_amount"), total(invoices)),
    }
    suppliers = suppliers.filter("label IS NOT NULL")
    labelled = by_vat_label.filter(has_text("label"))
    invoiced = suppliers.filter("has_lines")
    months = months.filter("has_lines")
    matched = _join_known_suppliers(
        invoiced.withColumnRenamed("label", "fournisseur"), fournisseur
    ).toDF("label", "montant")
    return union_all(
        [
            overall.select(
                inline(
                    array(
                        *(
                            build_panel_row("kpi", lit(name), value)
                            for name, value in kpis.items()
                        )
                    )
                )
            ),
            unpivot_panels(matched, supplier_spend=amount),
            unpivot_panels(
                invoiced,
                supplier_share=percentage(amount, invoiced.agg(F.sum(amount)).scalar()),
            ),
            unpivot_panels(suppliers, supplier_invoices=col("invoice_rows")),
            unpivot_panels(
                labelled,
                vat_share=percentage(
                    line_count, labelled.agg(F.sum(line_count)).scalar()
                ),
            ),
            unpivot_panels(
                months,
                monthly_spend=amount,
                monthly_invoices=invoices,
                monthly_volume=col("qte"),
            ),
            unpivot_panels(get_top_products("qte"), top_volume=col("qte")),
            unpivot_panels(get_top_products("montant"), top_spend=amount),
        ]
    )


def _rollup_measures(by_invoice: DataFrame, facture: DataFrame) -> DataFrame:
    """Aggregate the measures per ``label`` at each of the `_ROLLUP_LEVELS`.

    Duplicate invoice rows do not multiply amounts or quantities in the grand total.
    """
    labels = array(lit(None), "fournisseur", month_label(col("date")))
    exploded = cast_invoice_date(facture).select(
        "num_facture", posexplode(labels).alias("view", "label")
    )
    headers = exploded.groupBy("num_facture", "view", "label").agg(
        count("*").alias("invoice_rows")
    )
    # Line items with no matching invoice count toward the grand total and the null month.
    levels = when(isnull("view"), lit([_WHOLE, _MONTH])).otherwise(array("view"))
    joined = by_invoice.join(headers, "num_facture", "full").withColumn(
        "view", explode(levels)
    )
    joined = joined.withColumn(
        "copies", coalesce(when(col("view") != _WHOLE, col("invoice_rows")), lit(1))
    )
    has_lines = isnotnull("line_count")
    has_invoice_number = isnotnull("num_facture")
    return joined.groupBy("view", "label").agg(
        bool_or(has_lines).alias("has_lines"),
        sum_money(_amount_with_duplicates()).alias("montant"),
        sum_money(when(has_invoice_number, col("montant"))).alias("numbered_amount"),
        total(col("qte") * col("copies")).alias("qte"),
        count_if(has_invoice_number & has_lines).alias("invoice_count"),
        count_if(has_invoice_number & isnotnull("invoice_rows")).alias(
            "known_invoices"
        ),
        total("invoice_rows").alias("invoice_rows"),
    )


def _vat_shares(counts: DataFrame) -> DataFrame:
    labelled = counts.filter(has_text("tva")).select("tva", "line_count")
    line_count = col("line_count")
    total_lines = labelled.agg(F.sum("line_count")).scalar()
    exact_share = line_count.cast("decimal(19,0)") * 100 / total_lines
    return labelled.select(
        "*",
        percentage(line_count, total_lines).alias("share_pct"),
        format_measure(exact_share, 1, "%").alias("share_label"),
    )


def _mean_invoice() -> Column:
    invoiced_amount = when(col("num_facture").isNotNull(), col("montant"))
    return try_divide(sum_money(invoiced_amount), count("num_facture"))


def _amount_with_duplicates() -> Column:
    return col("montant") * col("copies")


def _invoiced_spend(achat: DataFrame, facture: DataFrame) -> DataFrame:
    headers = (
        facture.dropna(subset="fournisseur")
        .groupBy("num_facture", "fournisseur")
        .agg(count("*").alias("copies"))
    )
    lines = aggregate_invoice_totals(achat).join(headers, "num_facture")
    return lines.groupBy("fournisseur").agg(
        sum_money(_amount_with_duplicates()).alias("montant")
    )


def _join_known_suppliers(spend: DataFrame, fournisseur: DataFrame) -> DataFrame:
    supplier_counts = fournisseur.groupBy("fournisseur").agg(count("*").alias("copies"))
    amount = _amount_with_duplicates().cast(spend.schema["montant"].dataType)
    return spend.join(supplier_counts, "fournisseur").select(
        "fournisseur", amount.alias("montant")
    )


def _top_products(
    achat: DataFrame, measure: str, agg_expr: Column, n: int
) -> DataFrame:
    products = (
        cast_line_numerics(achat)
        .filter(has_text("designation"))
        .groupBy("designation")
        .agg(agg_expr.alias(measure))
    )
    return get_top_n_rows(products, [desc(measure), "designation"], n).select(
        "rank", "designation", measure
    )
