"""Exact set-similarity join for invoices from the same supplier with nearly identical products.

To avoid an all-pairs comparison, identical baskets are deduplicated and candidate pairs are generated
by prefix filtering (Bayardo et al., 2007; Wang et al., 2012): with products sorted by ascending
frequency, two baskets that each lack at most d of the other's products share k of their first d + k.
"""

import json
from fractions import Fraction
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count,
    explode,
    expr,
    from_json,
    get,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    sort_array,
    struct,
    xxhash64,
)

from scanledger.functions.aggregates import multiset_fingerprint
from scanledger.operators.joins import skew_aware_join, tiled_join, union_all
from scanledger.operators.product_sets import get_basket_items
from scanledger.operators.purchases import get_latest_invoice_headers
from scanledger.operators.ranking import running_totals
from scanledger.workspace import checkpoint

# Small baskets must share this many rare products to be compared. With only one, frequent products would pair up
# a fixed fraction of all invoices. Large baskets have too many such combinations, so they only need to share one.
SIGNATURE_PRODUCTS = 3
MAX_COMBINED_PREFIX = 8

# Approximate number of baskets, or duplicates of a basket, on each side of the join in one task.
ROWS_PER_TILE = 256


def find_similar_invoices(
    achat: DataFrame, facture: DataFrame, threshold: float = 0.8, min_products: int = 5
) -> DataFrame:
    """Find all same-supplier invoice pairs whose product sets have a Jaccard ``similarity`` >= ``threshold``."""
    if not 0 < threshold <= 1:
        raise ValueError("The threshold must be above 0 and at most 1")
    min_jaccard = Fraction(str(threshold))
    items = checkpoint(get_basket_items(achat))
    invoice_baskets = checkpoint(_group_identical_baskets(items, facture, min_products))
    baskets = invoice_baskets.filter(col("num_facture") == col("basket"))
    basket_items = checkpoint(
        items.join(baskets, "num_facture").select(
            "fournisseur", "basket", "size", "ref"
        )
    )

    similar_pairs = _verify_candidate_pairs(
        _candidates(basket_items, min_jaccard, min_products), basket_items, min_jaccard
    )
    identical_pairs = baskets.filter("copies > 1").select(
        col("basket").alias("left"),
        col("basket").alias("right"),
        lit(1.0).alias("similarity"),
    )
    return _expand_to_invoice_pairs(
        union_all([similar_pairs, identical_pairs]), invoice_baskets
    )


def _group_identical_baskets(
    items: DataFrame, facture: DataFrame, min_products: int
) -> DataFrame:
    """Assign each invoice a ``basket`` ID: the lowest invoice number among the ``copies`` with the same products."""
    basket_keys = ["fournisseur", "size", "fingerprint"]
    invoices = (
        items.groupBy("num_facture")
        .agg(count("*").alias("size"), multiset_fingerprint("ref").alias("fingerprint"))
        .filter(col("size") >= min_products)
        .join(
            get_latest_invoice_headers(facture).dropna(subset="fournisseur"),
            "num_facture",
        )
    )
    baskets = invoices.groupBy(*basket_keys).agg(
        F.min("num_facture").alias("basket"), count("*").alias("copies")
    )
    return skew_aware_join(invoices, baskets, basket_keys).select(
        "num_facture", "fournisseur", "size", "basket", "copies"
    )


def _candidates(
    basket_items: DataFrame, min_jaccard: Fraction, min_products: int
) -> DataFrame:
    """Generate candidate basket pairs with no false negatives. ``left`` is never larger than ``right``."""
    size = col("size")
    # Maximum fraction of a basket's products that may be unshared, as the smaller or the larger basket of a pair.
    unshared_ratios = {
        "left": (1 - min_jaccard) / (1 + min_jaccard),
        "right": 1 - min_jaccard,
    }
    max_unshared = {
        side: expr(f"size * {ratio.numerator} div {ratio.denominator}")
        for side, ratio in unshared_ratios.items()
    }
    width = max(1, min(SIGNATURE_PRODUCTS, int(min_products * min_jaccard)))

    def is_small_basket(basket_size: Column) -> Column:
        ratio = unshared_ratios["right"]
        return (
            basket_size * ratio.numerator
            < (MAX_COMBINED_PREFIX - width + 1) * ratio.denominator
        )

    frequencies = basket_items.groupBy("fournisseur", "ref").agg(
        count("*").alias("popularity")
    )
    items_with_freq = skew_aware_join(basket_items, frequencies, ["fournisseur", "ref"])
    # The larger basket determines which signature type a pair matches on.
    max_match_size = expr(
        f"size * {min_jaccard.denominator} div {min_jaccard.numerator}"
    )
    combined = _build_combined_signatures(
        items_with_freq.filter(is_small_basket(size)), width, max_unshared["right"]
    )
    single = _build_single_signatures(
        items_with_freq.filter(~is_small_basket(max_match_size)), max_unshared["right"]
    )
    signatures = checkpoint(combined.unionByName(single))

    left, right = (
        signatures.filter(col("skipped") <= max_unshared[side]).select(
            "fournisseur",
            "signature",
            col("basket").alias(side),
            size.alias(f"{side}_size"),
        )
        for side in ("left", "right")
    )
    left_size = col("left_size")
    right_size = col("right_size")
    is_ordered = (left_size < right_size) | (
        (left_size == right_size) & (col("left") < col("right"))
    )
    return (
        tiled_join(left, right, ["signature", "fournisseur"], ROWS_PER_TILE)
        .filter(
            is_ordered
            & (
                left_size * min_jaccard.denominator
                >= right_size * min_jaccard.numerator
            )
        )
        .select("left", "right", (left_size + right_size).alias("sizes"))
        .distinct()
    )


def _build_single_signatures(
    items_with_freq: DataFrame, max_unshared: Column
) -> DataFrame:
    """Build a ``signature`` for each product in a basket's prefix, with the number of rarer products ``skipped``."""
    ranked = running_totals(
        items_with_freq, ["popularity", "ref"], {"place": lit(1)}, by=["basket"]
    )
    signature = xxhash64("ref")
    skipped = col("place") - 1
    return ranked.filter(skipped <= max_unshared).select(
        "fournisseur",
        "basket",
        "size",
        signature.alias("signature"),
        skipped.alias("skipped"),
    )


def _build_combined_signatures(
    items_with_freq: DataFrame, width: int, max_unshared: Column
) -> DataFrame:
    """Build a ``signature`` and ``skipped`` count per combination of ``width`` products in a small basket's prefix."""
    index_combos = from_json(
        lit(json.dumps(list(combinations(range(MAX_COMBINED_PREFIX), width)))),
        "array<array<int>>",
    )
    indices = col("places")
    return (
        items_with_freq.groupBy("fournisseur", "basket", "size")
        .agg(
            sort_array(collect_list(struct("popularity", "ref")))["ref"].alias(
                "rarest_first"
            )
        )
        .withColumn(
            "prefix", F.slice("rarest_first", 1, (max_unshared + width).cast("int"))
        )
        .withColumn("places", explode(index_combos))
        .filter(indices[width - 1] < F.size("prefix"))
        .select(
            "fournisseur",
            "basket",
            "size",
            xxhash64(*(get("prefix", indices[i]) for i in range(width))).alias(
                "signature"
            ),
            (indices[width - 1] - (width - 1)).alias("skipped"),
        )
    )


def _verify_candidate_pairs(
    candidates: DataFrame, basket_items: DataFrame, min_jaccard: Fraction
) -> DataFrame:
    """Filter candidates by Jaccard similarity, counting overlap with joins to avoid collecting baskets into arrays."""
    left, right = (
        basket_items.select(col("basket").alias(side), "ref")
        for side in ("left", "right")
    )
    intersection_size = col("count")
    union_size = col("sizes") - col("count")
    return (
        candidates.join(left, "left")
        .join(right, ["right", "ref"])
        .groupBy("left", "right", "sizes")
        .count()
        .filter(
            intersection_size * min_jaccard.denominator
            >= union_size * min_jaccard.numerator
        )
        .select("left", "right", (intersection_size / union_size).alias("similarity"))
    )


def _expand_to_invoice_pairs(
    basket_pairs: DataFrame, invoice_baskets: DataFrame
) -> DataFrame:
    """Expand basket pairs into invoice pairs, hashing both baskets' invoices into buckets before joining."""
    num_buckets = ceil(col("copies") / ROWS_PER_TILE)
    buckets = invoice_baskets.filter(col("num_facture") == col("basket")).select(
        "basket", explode(sequence(lit(0), num_buckets - 1))
    )
    invoices = invoice_baskets.select(
        "basket",
        pmod(xxhash64("num_facture"), num_buckets),
        "num_facture",
        "fournisseur",
    )
    left_keys = ["left", "left_band"]
    right_keys = ["right", "right_band"]
    tiles = basket_pairs.join(buckets.toDF(*left_keys), "left").join(
        buckets.toDF(*right_keys), "right"
    )
    # An explicit partition count stops Spark from coalescing buckets because their input is small.
    num_partitions = int(
        invoice_baskets.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    return (
        tiles.repartition(num_partitions, *left_keys)
        .join(invoices.toDF(*left_keys, "one", "fournisseur"), left_keys)
        .repartition(num_partitions, *right_keys)
        .join(invoices.drop("fournisseur").toDF(*right_keys, "other"), right_keys)
        .filter((col("left") != col("right")) | (col("one") < col("other")))
        .select(
            least("one", "other").alias("num_a"),
            greatest("one", "other").alias("num_b"),
            "fournisseur",
            "similarity",
        )
    )
