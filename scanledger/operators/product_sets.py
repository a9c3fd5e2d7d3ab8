"""Frequent itemset mining for products bought on the same invoice.

Uses Apriori (Agrawal and Srikant, 1994): itemsets are extended one product at a time, and infrequent
ones are pruned. MLlib's FP-growth cannot limit the itemset size, so ten copies of one long invoice
would make it enumerate every subset of that invoice.
"""

from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    explode,
    lit,
    posexplode,
    sort_array,
    try_divide,
)

from scanledger.operators.joins import skew_aware_join, union_all
from scanledger.operators.purchases import has_text
from scanledger.workspace import checkpoint, stage


def get_basket_items(achat: DataFrame) -> DataFrame:
    """Return the distinct products of each invoice, as rows of ``num_facture`` and ``ref``."""
    return (
        achat.filter(has_text("ref") & col("num_facture").isNotNull())
        .select("num_facture", "ref")
        .distinct()
    )


def find_frequent_product_sets(
    achat: DataFrame, min_invoices: int = 10, one_in: int = 5000, max_size: int = 4
) -> DataFrame:
    """Find all frequent itemsets of 2 to ``max_size`` products.

    An itemset is frequent if it is on at least ``min_invoices`` invoices and has support of at least
    1 / ``one_in``. Counts are exact. At most ``one_in`` x the mean basket size products can be frequent,
    regardless of the number of invoices, and only those are collected per invoice.

    Each intermediate row holds an itemset within one basket and, in ``tail``, the later products that form a
    frequent itemset with it. Rows are repartitioned before every step to spread a large basket across tasks.
    """
    items = checkpoint(get_basket_items(achat))
    basket_count = items.select("num_facture").distinct().count()
    min_support_count = max(min_invoices, ceil(basket_count / one_in))

    frequent_items = (
        items.groupBy("ref").count().filter(col("count") >= min_support_count)
    )
    itemsets = (
        skew_aware_join(items, frequent_items, "ref", "left_semi")
        .groupBy("num_facture")
        .agg(sort_array(collect_list("ref")).alias("tail"))
        .groupBy("tail")
        .agg(count("*").alias("copies"), F.min("num_facture").alias("basket"))
    )
    ref_columns = [f"ref_{position}" for position in range(1, max_size + 1)]
    levels = []
    for size in range(2, max_size + 1):
        *prefix, last_col = ref_columns[:size]
        candidates = extend_itemsets(itemsets, prefix[-1], last_col)
        counts = candidates.groupBy(*prefix, last_col).agg(
            F.sum("copies").alias("invoice_count")
        )
        # Materialize the level so Spark knows its size and broadcasts it when it is small.
        levels.append(stage(counts.filter(col("invoice_count") >= min_support_count)))
        frequent_sets = candidates.join(levels[-1], [*prefix, last_col], "left_semi")
        itemsets = frequent_sets.groupBy("basket", "copies", *prefix).agg(
            sort_array(collect_list(last_col)).alias("tail")
        )
    support = try_divide("invoice_count", lit(basket_count))
    return union_all(levels).select(
        *ref_columns, "invoice_count", support.alias("support")
    )


def extend_itemsets(itemsets: DataFrame, first_col: str, second_col: str) -> DataFrame:
    """Extend each row with every in-order pair of products in its ``tail``, partitioned by basket and first product."""
    num_partitions = int(itemsets.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    exploded = itemsets.select("*", posexplode("tail").alias("at", first_col)).filter(
        col("at") + 1 < F.size("tail")
    )
    exploded = exploded.withColumn(
        "tail", F.slice("tail", col("at") + 2, F.size("tail"))
    ).drop("at")
    return (
        checkpoint(exploded.repartition(num_partitions, "basket", first_col))
        .withColumn(second_col, explode("tail"))
        .drop("tail")
    )
