"""Spend by supplier, month, product, VAT rate and client. Each line is counted once, under its invoice header."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    coalesce,
    col,
    count_distinct,
    desc,
    element_at,
    explode,
    greatest,
    grouping_id,
    lag,
    lead,
    lit,
    sequence,
    when,
    year,
)

from scanledger.functions.aggregates import first_by, sum_money, total
from scanledger.functions.dates import month_label, month_number, month_start
from scanledger.functions.numbers import percentage, vat_rate
from scanledger.functions.text import null_if_empty
from scanledger.operators.purchases import (
    has_text,
    aggregate_totals_with_headers,
    get_latest_invoice_headers,
    aggregate_invoice_totals,
    cast_line_numerics,
    join_required_headers,
)
from scanledger.operators.ranking import running_totals, get_top_n_rows
from scanledger.schemas import MONEY_TOTAL
from scanledger.workspace import checkpoint

# VAT rates reported on the tax return, in percent.
VAT_RATES = (0, 7, 13, 19)
# Cumulative spend thresholds for classes A and B, in percent.
CLASS_A_SHARE, CLASS_B_SHARE = 80, 95


def aggregate_supplier_totals(lines: DataFrame, invoices: DataFrame) -> DataFrame:
    """Aggregate invoice count, line count and spend per supplier. ``invoices`` must be unique by invoice number."""
    invoice_suppliers = invoices.select("num_facture", "fournisseur").dropna()
    return (
        aggregate_invoice_totals(lines)
        .join(invoice_suppliers, "num_facture")
        .groupBy("fournisseur")
        .agg(
            F.count("*").alias("invoice_count"),
            F.sum("line_count").alias("line_count"),
            sum_money().alias("montant"),
        )
    )


def spend_rollup(achat: DataFrame, facture: DataFrame) -> DataFrame:
    """Roll up line count, invoice count and spend by supplier, year and month, with subtotals and a grand total."""
    date = col("date")
    level = element_at(
        lit(["month", "year", "supplier", "total"]), bit_count(grouping_id()) + 1
    )
    return (
        aggregate_totals_with_headers(achat, facture, "left")
        .withColumns({"annee": year(date), "mois": month_label(date)})
        .rollup("fournisseur", "annee", "mois")
        .agg(
            level.alias("level"),
            F.sum("line_count").alias("line_count"),
            F.count("num_facture").alias("invoice_count"),
            sum_money().alias("montant"),
        )
        .select(
            "level",
            "fournisseur",
            "annee",
            "mois",
            "line_count",
            "invoice_count",
            "montant",
        )
    )


def supplier_monthly_trend(achat: DataFrame, facture: DataFrame) -> DataFrame:
    """Return gap-filled monthly spend per supplier, with month-over-month and year-over-year changes.

    The windows run over monthly aggregates, so high-volume suppliers do not cause skew.
    """
    window = Window.partitionBy("fournisseur").orderBy("month")
    month, spend = col("month"), col("montant")
    gap_filled = (
        _aggregate_supplier_monthly_spend(achat, facture)
        .withColumn(
            "idle_months", coalesce(lead(month).over(window) - month - 1, lit(0))
        )
        .withColumn("later", explode(sequence(lit(0), "idle_months")))
        .withColumns(
            {
                "month": month + col("later"),
                "montant": when(col("later") == 0, spend).otherwise(0),
            }
        )
    )
    metrics = {
        "montant": spend,
        "month_change": spend - lag(spend, 1).over(window),
        "year_change": spend - lag(spend, 12).over(window),
        "trailing_12": F.sum(spend).over(window.rowsBetween(-11, 0)),
    }
    return gap_filled.select(
        "fournisseur",
        month_label(month_start(month)).alias("mois"),
        *(metric.cast(MONEY_TOTAL).alias(name) for name, metric in metrics.items()),
    )


def forecast_supplier_spend(
    achat: DataFrame, facture: DataFrame, horizon: int = 3, min_months: int = 6
) -> DataFrame:
    """Forecast each supplier's monthly spend for ``horizon`` months using least-squares linear regression.

    Each series runs from the supplier's first month to the latest month across all suppliers. Months without
    spend contribute zero to the regression sums, so they are accounted for without generating rows.
    """
    series_stats = checkpoint(
        _aggregate_supplier_monthly_spend(achat, facture)
        .groupBy("fournisseur")
        .agg(
            F.min("month").alias("first"),
            F.max("month").alias("last"),
            sum_money().alias("sum_y"),
            F.sum(col("month") * col("montant")).alias("sum_xy"),
        )
    )
    first_month = col("first")
    latest_month = col("latest")
    sum_y = col("sum_y")
    n = (latest_month - first_month + 1).cast("double")
    slope = (
        (col("sum_xy") * 2 - (first_month + latest_month) * sum_y).cast("double")
        * 6
        / (n * (n * n - 1))
    )
    prediction = sum_y.cast("double") / n + slope * ((n - 1) / 2 + col("ahead"))
    return (
        series_stats.withColumn("latest", series_stats.agg(F.max("last")).scalar())
        .filter(n >= max(min_months, 2))
        .withColumn("ahead", explode(sequence(lit(1), lit(horizon))))
        .select(
            "fournisseur",
            month_label(month_start(latest_month + col("ahead"))).alias("mois"),
            slope.alias("slope"),
            greatest(prediction, lit(0.0)).alias("forecast"),
        )
    )


def product_abc_classes(achat: DataFrame) -> DataFrame:
    """Rank products with positive spend and assign ABC classes by the cumulative share of higher-ranked products."""
    products = (
        cast_line_numerics(achat)
        .filter(has_text("ref"))
        .groupBy("ref")
        .agg(sum_money().alias("montant"))
    )
    weights = {"rank": lit(1), "spent": col("montant")}
    ranked = running_totals(
        products.filter("montant > 0"), [desc("montant"), "ref"], weights
    )
    cumulative_spend = col("spent")
    total_spend = col("spent_total")
    prior_spend_x100 = (cumulative_spend - col("montant")) * 100
    abc_class = when(prior_spend_x100 < total_spend * CLASS_A_SHARE, "A").when(
        prior_spend_x100 < total_spend * CLASS_B_SHARE, "B"
    )
    return ranked.select(
        "ref",
        "montant",
        "rank",
        percentage(cumulative_spend, total_spend).alias("cumulative_pct"),
        abc_class.otherwise("C").alias("abc_class"),
    )


def top_products_per_supplier(
    achat: DataFrame, facture: DataFrame, count: int = 5
) -> DataFrame:
    """Return the top ``count`` product descriptions by spend for each supplier."""
    products = (
        join_required_headers(
            achat.filter(has_text("designation")), facture, "fournisseur"
        )
        .groupBy("fournisseur", "designation")
        .agg(sum_money().alias("montant"), total("qte").alias("qte"))
    )
    top_products = get_top_n_rows(
        products, [desc("montant"), "designation"], count, by=["fournisseur"]
    )
    return top_products.select("fournisseur", "rank", "designation", "montant", "qte")


def monthly_spend_by_vat_rate(achat: DataFrame, facture: DataFrame) -> DataFrame:
    """Pivot monthly spend into one column per VAT rate, plus one for all other or unparseable rates."""
    rate = col("rate")
    conditions = {f"rate_{known_rate}": rate == known_rate for known_rate in VAT_RATES}
    conditions["rate_other"] = rate.isNull() | ~rate.isin(*VAT_RATES)
    per_invoice = (
        cast_line_numerics(achat)
        .withColumn("rate", vat_rate(col("tva")))
        .groupBy("num_facture")
        .agg(
            *(
                F.sum(when(condition, col("montant"))).alias(name)
                for name, condition in conditions.items()
            )
        )
    )
    return (
        per_invoice.join(get_latest_invoice_headers(facture), "num_facture", "left")
        .groupBy(month_label(col("date")).alias("mois"))
        .agg(*(sum_money(name).alias(name) for name in conditions))
    )


def client_spend_profile(achat: DataFrame, facture: DataFrame) -> DataFrame:
    """Summarize invoices (with or without lines), suppliers, spend, active period and main supplier per client code."""
    per_supplier = (
        aggregate_totals_with_headers(achat, facture, "right")
        .dropna(subset="code_client")
        .groupBy("code_client", "fournisseur")
        .agg(
            F.count("*").alias("invoice_count"),
            sum_money().alias("spend"),
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
        )
    )
    return per_supplier.groupBy("code_client").agg(
        F.sum("invoice_count").alias("invoice_count"),
        F.count("fournisseur").alias("supplier_count"),
        sum_money("spend").alias("montant"),
        F.min("first_date").alias("first_date"),
        F.max("last_date").alias("last_date"),
        first_by("fournisseur", -col("spend"), "fournisseur").alias("main_supplier"),
    )


def aggregate_supplier_activity(achat: DataFrame, facture: DataFrame) -> DataFrame:
    """Aggregate invoice count, distinct product count and spend per supplier, excluding invoices without lines."""
    return (
        join_required_headers(achat, facture, "fournisseur")
        .groupBy("fournisseur")
        .agg(
            count_distinct("num_facture").alias("invoice_count"),
            count_distinct(null_if_empty(col("ref"))).alias("product_count"),
            sum_money().alias("montant"),
        )
    )


def _aggregate_supplier_monthly_spend(
    achat: DataFrame, facture: DataFrame
) -> DataFrame:
    totals = aggregate_totals_with_headers(achat, facture).dropna(
        subset=["fournisseur", "date"]
    )
    return totals.groupBy("fournisseur", month_number(col("date")).alias("month")).agg(
        sum_money().alias("montant")
    )
