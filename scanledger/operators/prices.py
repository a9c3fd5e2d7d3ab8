"""Unit prices: those that stand out, how they move, and who is cheapest."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lag, struct, when, year

from scanledger.functions.numbers import percentage
from scanledger.operators.joins import skew_aware_join
from scanledger.operators.purchases import (
    has_text,
    cast_line_numerics,
    join_required_headers,
)
from scanledger.operators.ranking import compute_exact_medians
from scanledger.workspace import stage


def price_outliers(achat: DataFrame, factor: int = 3, min_lines: int = 5) -> DataFrame:
    """The lines priced more than ``factor`` times above or below their product's median."""
    lines = _filter_priced_lines(achat).select("id", "ref", "prix_unit")
    # Stored, the medians have a known size, so the lines are shuffled only if there are very many products.
    usual = stage(
        compute_exact_medians(lines, ["ref"], "prix_unit").filter(
            col("row_count") >= min_lines
        )
    )
    price = col("prix_unit")
    median = col("median")
    direction = when(price > median * factor, "high").when(
        price * factor < median, "low"
    )
    return (
        skew_aware_join(lines, usual, "ref")
        .filter(direction.isNotNull())
        .select(
            "id",
            "ref",
            "prix_unit",
            median.alias("median_price"),
            direction.alias("direction"),
        )
    )


def detect_price_changes(achat: DataFrame, facture: DataFrame) -> DataFrame:
    """Each day on which a supplier's lowest price for a product differs from that of its previous day.

    The window sees one row per calendar day, however many lines the product has.
    """
    daily = (
        join_required_headers(
            _filter_priced_lines(achat), facture, "fournisseur", "date"
        )
        .groupBy("fournisseur", "ref", "date")
        .agg(F.min("prix_unit").alias("prix_unit"))
    )
    in_time = Window.partitionBy("fournisseur", "ref").orderBy("date")
    price = col("prix_unit")
    previous = col("previous_price")
    return (
        daily.withColumns(
            {
                "previous_date": lag("date").over(in_time),
                "previous_price": lag(price).over(in_time),
            }
        )
        .filter(price != previous)
        .withColumn("change_pct", percentage(price - previous, previous))
    )


def cheapest_supplier_savings(achat: DataFrame, facture: DataFrame) -> DataFrame:
    """Per product and year with several suppliers: the lowest median price, and what paying it would have saved."""
    lines = join_required_headers(
        _filter_priced_lines(achat).filter("qte > 0"), facture, "fournisseur", "date"
    )
    offers = compute_exact_medians(
        lines.withColumn("annee", year("date")),
        ["ref", "annee", "fournisseur"],
        "prix_unit",
        "qte",
    )
    best = F.min(struct("median", "fournisseur"))
    savings = F.sum(col("qte") * col("median")) - F.sum("qte") * best["median"]
    return (
        offers.groupBy("ref", "annee")
        .agg(
            count("*").alias("supplier_count"),
            best["fournisseur"].alias("best_supplier"),
            best["median"].alias("best_price"),
            savings.cast("decimal(38,4)").alias("savings"),
        )
        .filter("supplier_count > 1")
    )


def _filter_priced_lines(achat: DataFrame) -> DataFrame:
    return cast_line_numerics(achat).filter(has_text("ref") & (col("prix_unit") > 0))
