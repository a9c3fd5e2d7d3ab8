"""Approximate aggregations using fixed-size sketches that are built per task and then merged."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    expr,
    floor,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    least,
    lit,
    percentile_approx,
    spark_partition_id,
    substring_index,
    when,
    xxhash64,
)

from scanledger.functions.dates import month_label
from scanledger.functions.text import null_if_empty
from scanledger.operators.joins import skew_aware_join
from scanledger.operators.purchases import (
    has_text,
    aggregate_totals_with_headers,
    join_required_headers,
)
from scanledger.schemas import MONEY_TOTAL
from scanledger.workspace import stage

# 2^14 registers give a standard error of 0.8%.
HLL_PRECISION = 14
# Bounds the relative rank error of a quantile at 1/2000.
QUANTILE_ACCURACY = 2000
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
# With this many counters, the frequency error is at most 0.022% of the line count.
MAX_TRACKED_PRODUCTS = 10_000

_MERGE_FAN_IN = 512
_DISTANCE_TYPE = "decimal(30,3)"


def estimate_monthly_distinct_counts(achat: DataFrame, facture: DataFrame) -> DataFrame:
    """Count lines and estimate distinct invoices, products and clients per month, per year and overall.

    HyperLogLog sketches are built once per month, then unioned for the yearly and overall estimates.
    """
    columns = {
        "invoice_count": col("num_facture"),
        "product_count": null_if_empty(col("ref")),
        "client_count": col("code_client"),
    }
    # Hash the values first because the sketch ignores empty strings.
    hashes = {
        name: when(column.isNotNull(), xxhash64(column))
        for name, column in columns.items()
    }
    monthly_sketches = (
        join_required_headers(achat, facture, "date")
        .groupBy(month_label(col("date")).alias("mois"))
        .agg(
            count("*").alias("line_count"),
            *(
                hll_sketch_agg(column, HLL_PRECISION).alias(name)
                for name, column in hashes.items()
            ),
        )
    )
    periods = array("mois", substring_index("mois", "-", 1), lit("all"))
    return (
        monthly_sketches.withColumn("period", explode(periods))
        .groupBy("period")
        .agg(
            F.sum("line_count").alias("line_count"),
            *(hll_sketch_estimate(hll_union_agg(name)).alias(name) for name in columns),
        )
    )


def estimate_invoice_quantiles(achat: DataFrame, facture: DataFrame) -> DataFrame:
    """Count invoices and estimate `QUANTILES` of their totals per supplier. Each estimate is an actual invoice total.

    The sketch stores doubles, so several high-precision totals may round to the same value. A second sketch
    over the residuals from the estimate distinguishes them, since small residuals are exact.
    """
    totals = stage(
        aggregate_totals_with_headers(achat, facture)
        .dropna(subset="fournisseur")
        .select("fournisseur", "montant")
    )
    total = col("montant")
    rounded = col("montant").cast("double")
    sketch = percentile_approx(rounded, list(QUANTILES.values()), QUANTILE_ACCURACY)
    estimates = totals.groupBy("fournisseur").agg(sketch.alias("estimates"))

    def refine_estimate(estimate: Column, quantile: float) -> Column:
        base = estimate.cast(_DISTANCE_TYPE)
        candidates = when(rounded == estimate, total)
        residual = percentile_approx(
            (total - base).cast("double"), quantile, QUANTILE_ACCURACY
        ).cast(_DISTANCE_TYPE)
        return greatest(
            F.min(candidates), least(F.max(candidates), F.max(base) + residual)
        ).cast(MONEY_TOTAL)

    return (
        skew_aware_join(totals, estimates, "fournisseur")
        .groupBy("fournisseur")
        .agg(
            count("*").alias("invoice_count"),
            *(
                refine_estimate(col("estimates")[i], q).alias(name)
                for i, (name, q) in enumerate(QUANTILES.items())
            ),
        )
    )


def estimate_frequent_products(
    achat: DataFrame, min_share: float = 0.00175
) -> DataFrame:
    """Return the product codes whose estimated share of lines is at least ``min_share``.

    The default includes every code on at least 0.2% of lines and none below 0.15%. Sketches are merged in
    two stages, so no single task receives a sketch from each of potentially a million input tasks.
    """
    sketches = (
        achat.filter(has_text("ref"))
        .groupBy(floor(spark_partition_id() / _MERGE_FAN_IN))
        .agg(
            expr(f"approx_top_k_accumulate(ref, {MAX_TRACKED_PRODUCTS})").alias(
                "sketch"
            ),
            count("*").alias("lines"),
        )
    )
    top_k = expr(
        f"approx_top_k_estimate(approx_top_k_combine(sketch, {MAX_TRACKED_PRODUCTS}), {MAX_TRACKED_PRODUCTS})"
    )
    # Group by a constant so that empty input yields no rows; merging zero sketches would fail.
    merged = sketches.groupBy(lit("all")).agg(
        top_k.alias("top"), F.sum("lines").alias("total_lines")
    )
    estimates = merged.select(
        inline("top").alias("ref", "estimated_lines"), "total_lines"
    )
    return estimates.filter(col("estimated_lines") >= col("total_lines") * min_share)
