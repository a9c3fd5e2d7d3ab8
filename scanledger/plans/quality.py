"""Data quality jobs that detect errors and duplicates in the purchase tables."""

from pyspark.sql import DataFrame, SparkSession

from scanledger.operators import audits, entities, prices, similarity
from scanledger.sources.inputs import DataSource, read_table, read_tables
from scanledger.sources.outputs import Destination, open_output


def purchase_integrity_audit(
    spark: SparkSession, data: DataSource, output: Destination = None
) -> DataFrame:
    """Count key integrity violations per rule across purchase lines, invoices and suppliers.

    The offending keys are saved to the ``integrity_breaks`` table.
    """
    violations = audits.integrity_breaks(
        *read_tables(spark, data, "achat", "facture", "fournisseur")
    )
    return audits.violations_per_rule(
        open_output(spark, output).save_table("integrity_breaks", violations)
    )


def line_amount_audit(spark: SparkSession, data: DataSource) -> DataFrame:
    """Classify each line amount as quantity times price, that value net of VAT, or a mismatch to review."""
    return audits.line_amount_audit(read_table(spark, data, "achat"))


def price_outliers(spark: SparkSession, data: DataSource, factor: int = 3) -> DataFrame:
    """Flag lines whose unit price is far from the product's median, e.g. due to a missing decimal separator."""
    return prices.price_outliers(read_table(spark, data, "achat"), factor)


def misread_product_refs(spark: SparkSession, data: DataSource) -> DataFrame:
    """Suggest corrections for product codes with a single-character OCR error."""
    return audits.misread_product_refs(read_table(spark, data, "achat"))


def double_entered_invoices(spark: SparkSession, data: DataSource) -> DataFrame:
    """Find duplicate invoices entered under different numbers, which risk being paid twice."""
    return audits.double_entered_invoices(*read_tables(spark, data, "achat", "facture"))


def similar_invoices(
    spark: SparkSession, data: DataSource, threshold: float = 0.8
) -> DataFrame:
    """Find same-supplier invoice pairs with similar product sets, to catch duplicates hidden by OCR errors."""
    return similarity.find_similar_invoices(
        *read_tables(spark, data, "achat", "facture"), threshold
    )


def resolve_suppliers(spark: SparkSession, data: DataSource) -> DataFrame:
    """Cluster supplier name variants by name similarity and shared phone or fax numbers."""
    return entities.resolve_suppliers(read_table(spark, data, "fournisseur"))


def resolve_products(spark: SparkSession, data: DataSource) -> DataFrame:
    """Cluster OCR variants of each product code, so that spend is not split across variants."""
    return entities.resolve_products(read_table(spark, data, "achat"))
