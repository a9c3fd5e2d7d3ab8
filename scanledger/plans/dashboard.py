"""The purchasing dashboard and its underlying tables, built from ``achat``, ``facture`` and ``fournisseur``."""

from pyspark.sql import DataFrame, SparkSession

from scanledger.operators import dashboard, purchases
from scanledger.operators.ranking import sort_by_measure
from scanledger.sources.inputs import DataSource, read_table, read_tables
from scanledger.sources.outputs import Destination, open_output


def purchase_dashboard(
    spark: SparkSession, data: DataSource, output: Destination = None
) -> DataFrame:
    """Compute all dashboard metrics from a single read of the inputs and save them to the ``dashboard`` table."""
    panels = dashboard.dashboard_panels(
        *read_tables(spark, data, "achat", "facture", "fournisseur")
    )
    return open_output(spark, output).save_table("dashboard", panels)


def typed_purchases(spark: SparkSession, data: DataSource) -> DataFrame:
    """Cast the numeric columns of purchase lines, setting unparseable values to null and flagging them."""
    return purchases.validate_lines(read_table(spark, data, "achat"))


def purchase_facts(spark: SparkSession, data: DataSource) -> DataFrame:
    """Join purchase lines to invoices and suppliers to build a denormalized table for ad hoc analysis."""
    return purchases.purchase_facts(
        *read_tables(spark, data, "achat", "facture", "fournisseur")
    )


def purchases_with_invoice(spark: SparkSession, data: DataSource) -> DataFrame:
    """Add supplier, date and month to every purchase line, keeping lines with no matching invoice."""
    lines = purchases.attach_invoice(
        *read_tables(spark, data, "achat", "facture"), "fournisseur", "date"
    )
    return lines.select(
        "id", "num_facture", "qte", "montant", "fournisseur", "date", "mois"
    )


def purchase_kpis(spark: SparkSession, data: DataSource) -> DataFrame:
    """Compute the purchasing KPIs: invoice count, total spend and average invoice amount."""
    return dashboard.purchase_kpis(*read_tables(spark, data, "achat", "facture"))


def spend_by_supplier(spark: SparkSession, data: DataSource) -> DataFrame:
    """Rank the suppliers in the supplier table by total spend."""
    spend = dashboard.spend_by_supplier(
        *read_tables(spark, data, "achat", "facture", "fournisseur")
    )
    return sort_by_measure(spend, "montant", "fournisseur")


def supplier_spend_share(spark: SparkSession, data: DataSource) -> DataFrame:
    """Rank all suppliers on invoices by share of spend, including those missing from the supplier table."""
    shares = dashboard.supplier_spend_share(
        *read_tables(spark, data, "achat", "facture")
    )
    return sort_by_measure(shares, "montant", "fournisseur")


def invoices_by_supplier(spark: SparkSession, data: DataSource) -> DataFrame:
    """Rank suppliers by row count in the invoice table."""
    counts = dashboard.invoices_by_supplier(read_table(spark, data, "facture"))
    return sort_by_measure(counts, "invoice_rows", "fournisseur")


def vat_distribution(spark: SparkSession, data: DataSource) -> DataFrame:
    """Compute the percentage of purchase lines with each VAT label."""
    return dashboard.vat_distribution(read_table(spark, data, "achat"))


def monthly_purchases(spark: SparkSession, data: DataSource) -> DataFrame:
    """Aggregate spend, invoice count and quantity purchased by month."""
    return dashboard.monthly_purchases(*read_tables(spark, data, "achat", "facture"))


def top_products_by_volume(
    spark: SparkSession, data: DataSource, count: int = 5
) -> DataFrame:
    """Return the top ``count`` products by quantity purchased."""
    return dashboard.top_products_by_volume(read_table(spark, data, "achat"), count)


def top_products_by_spend(
    spark: SparkSession, data: DataSource, count: int = 5
) -> DataFrame:
    """Return the top ``count`` products by total spend."""
    return dashboard.top_products_by_spend(read_table(spark, data, "achat"), count)
