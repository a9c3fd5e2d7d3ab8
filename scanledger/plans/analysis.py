"""Spend, price and market basket reports for buyers and accountants, built from ``achat`` and ``facture``."""

from pyspark.sql import DataFrame, SparkSession

from scanledger.operators import prices, product_sets, sketches, spend
from scanledger.sources.inputs import DataSource, read_table, read_tables


def spend_rollup(spark: SparkSession, data: DataSource) -> DataFrame:
    """Roll up spend by supplier, year and month, with subtotals at each level for drill-down reports."""
    return spend.spend_rollup(*read_tables(spark, data, "achat", "facture"))


def supplier_monthly_trend(spark: SparkSession, data: DataSource) -> DataFrame:
    """Compute monthly supplier spend with month-over-month and year-over-year changes, including inactive months."""
    return spend.supplier_monthly_trend(*read_tables(spark, data, "achat", "facture"))


def forecast_supplier_spend(
    spark: SparkSession, data: DataSource, horizon: int = 3
) -> DataFrame:
    """Forecast spend per supplier for the next ``horizon`` months using a linear trend, for budgeting."""
    return spend.forecast_supplier_spend(
        *read_tables(spark, data, "achat", "facture"), horizon
    )


def product_abc_classes(spark: SparkSession, data: DataSource) -> DataFrame:
    """Classify products by cumulative spend as A (first 80%), B (up to 95%) or C, to prioritize negotiations."""
    return spend.product_abc_classes(read_table(spark, data, "achat"))


def top_products_per_supplier(
    spark: SparkSession, data: DataSource, count: int = 5
) -> DataFrame:
    """Return the top ``count`` products by spend for each supplier."""
    return spend.top_products_per_supplier(
        *read_tables(spark, data, "achat", "facture"), count
    )


def monthly_spend_by_vat_rate(spark: SparkSession, data: DataSource) -> DataFrame:
    """Pivot monthly spend by VAT rate, as input to the tax return."""
    return spend.monthly_spend_by_vat_rate(
        *read_tables(spark, data, "achat", "facture")
    )


def client_spend_profile(spark: SparkSession, data: DataSource) -> DataFrame:
    """Summarize each client account's invoice count, spend, active period and main supplier."""
    return spend.client_spend_profile(*read_tables(spark, data, "achat", "facture"))


def product_price_changes(spark: SparkSession, data: DataSource) -> DataFrame:
    """Detect unit price changes for each supplier and product."""
    return prices.detect_price_changes(*read_tables(spark, data, "achat", "facture"))


def cheapest_supplier_savings(spark: SparkSession, data: DataSource) -> DataFrame:
    """Find the cheapest supplier per product and year, and the potential savings from using only that supplier."""
    return prices.cheapest_supplier_savings(
        *read_tables(spark, data, "achat", "facture")
    )


def frequent_product_sets(spark: SparkSession, data: DataSource) -> DataFrame:
    """Find frequent itemsets of two to four products on the same invoice, as candidates for bundles."""
    return product_sets.find_frequent_product_sets(read_table(spark, data, "achat"))


def approx_monthly_distincts(spark: SparkSession, data: DataSource) -> DataFrame:
    """Estimate distinct invoice, product and client counts per month, per year and overall."""
    return sketches.estimate_monthly_distinct_counts(
        *read_tables(spark, data, "achat", "facture")
    )


def approx_invoice_quantiles(spark: SparkSession, data: DataSource) -> DataFrame:
    """Estimate the median and the 90th and 99th percentiles of each supplier's invoice totals."""
    return sketches.estimate_invoice_quantiles(
        *read_tables(spark, data, "achat", "facture")
    )


def approx_frequent_products(spark: SparkSession, data: DataSource) -> DataFrame:
    """Estimate the most frequent product codes in purchase lines, without counting every code."""
    return sketches.estimate_frequent_products(read_table(spark, data, "achat"))
