"""Data quality checks on the purchase tables: key integrity, amounts, duplicate invoices and misread product codes."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    left,
    length,
    lit,
    sequence,
    shiftright,
    struct,
    substr,
    when,
    xxhash64,
)

from scanledger.functions.aggregates import multiset_fingerprint
from scanledger.functions.dates import coerce_date
from scanledger.functions.numbers import vat_rate
from scanledger.operators.joins import skew_aware_join, union_all
from scanledger.operators.purchases import (
    has_text,
    get_latest_invoice_headers,
    aggregate_invoice_totals,
    cast_line_numerics,
)
from scanledger.workspace import checkpoint

INTEGRITY_RULES = (
    "line_without_number",
    "line_unknown_invoice",
    "invoice_without_number",
    "invoice_without_lines",
    "invoice_unknown_supplier",
    "invoice_bad_date",
    "number_repeated",
    "number_shared",
    "supplier_repeated",
    "supplier_unused",
)


def integrity_breaks(
    achat: DataFrame, facture: DataFrame, fournisseur: DataFrame
) -> DataFrame:
    """Count integrity ``violations`` per ``rule`` and offending ``key`` (an invoice number or a supplier name).

    Each table is pre-aggregated by key, so the joins have one row per key on each side.
    """
    key, line_count, invoice_count, supplier_count = map(
        col, ("key", "lines", "invoices", "entries")
    )

    def count_by_key(
        df: DataFrame, key_column: str, count_alias: str, *extra_aggs: Column
    ) -> DataFrame:
        return df.groupBy(col(key_column).alias("key")).agg(
            count("*").alias(count_alias), *extra_aggs
        )

    def evaluate_rules(counts: DataFrame, **rules: Column) -> DataFrame:
        wide = counts.select(
            key,
            *(
                violations.cast("bigint").alias(rule)
                for rule, violations in rules.items()
            ),
        )
        return wide.unpivot("key", list(rules), "rule", "violations").filter(
            "violations > 0"
        )

    bad_date_count = count_if(coerce_date(col("date")).isNull()).alias("bad_dates")
    has_multiple_suppliers = (F.min("fournisseur") != F.max("fournisseur")).alias(
        "shared"
    )
    counts_by_number = count_by_key(
        facture, "num_facture", "invoices", bad_date_count, has_multiple_suppliers
    )
    counts_by_supplier = count_by_key(facture, "fournisseur", "invoices")
    invoice_violations = evaluate_rules(
        counts_by_number.join(
            count_by_key(achat, "num_facture", "lines"), "key", "full"
        ),
        line_without_number=when(key.isNull(), line_count),
        line_unknown_invoice=when(key.isNotNull() & invoice_count.isNull(), line_count),
        invoice_without_number=when(key.isNull(), invoice_count),
        invoice_without_lines=when(
            key.isNotNull() & line_count.isNull(), invoice_count
        ),
        invoice_bad_date=col("bad_dates"),
        number_repeated=key.isNotNull() & (invoice_count > 1),
        number_shared=key.isNotNull() & col("shared"),
    )
    supplier_violations = evaluate_rules(
        counts_by_supplier.join(
            count_by_key(fournisseur, "fournisseur", "entries"), "key", "full"
        ),
        invoice_unknown_supplier=when(supplier_count.isNull(), invoice_count),
        supplier_repeated=key.isNotNull() & (supplier_count > 1),
        supplier_unused=key.isNotNull() & invoice_count.isNull(),
    )
    return union_all([invoice_violations, supplier_violations]).select(
        "rule", "key", "violations"
    )


def violations_per_rule(violations: DataFrame) -> DataFrame:
    """Sum the output of `integrity_breaks` by rule, reporting 0 for rules that pass."""
    rules = explode(lit(list(INTEGRITY_RULES))).alias("rule")
    zero_counts = violations.sparkSession.range(1, numPartitions=1).select(
        rules, lit(0).alias("violations")
    )
    return (
        union_all([violations, zero_counts])
        .groupBy("rule")
        .agg(F.sum("violations").alias("violations"))
    )


def line_amount_audit(achat: DataFrame) -> DataFrame:
    """Check whether each line's amount equals quantity x price, either exactly or net of VAT to within 0.001."""
    gross = col("qte") * col("prix_unit")
    amount = col("montant")
    # Multiply both sides by 100 + rate to avoid division and keep the comparison exact.
    gross_percent = (vat_rate(col("tva")) + 100).cast("decimal(3,0)")
    verdict = (
        when(col("difference").isNull(), "unreadable")
        .when(col("difference") == 0, "equal")
        .when(
            F.abs(amount * gross_percent - gross * 100) * 1000 <= gross_percent,
            "net_of_vat",
        )
        .otherwise("mismatch")
    )
    with_difference = cast_line_numerics(achat).withColumn(
        "difference", (amount - gross).cast("decimal(30,3)")
    )
    return with_difference.select("id", "difference", verdict.alias("verdict"))


def double_entered_invoices(achat: DataFrame, facture: DataFrame) -> DataFrame:
    """Find duplicate invoices with the same supplier, client, date and lines, ignoring line order."""
    match_keys = [
        "fournisseur",
        "code_client",
        "date",
        "line_count",
        "montant",
        "fingerprint",
    ]
    invoices = checkpoint(
        aggregate_invoice_totals(
            achat, multiset_fingerprint("ref", "qte", "montant").alias("fingerprint")
        )
        .join(get_latest_invoice_headers(facture), "num_facture")
        .select("num_facture", *match_keys)
        .dropna()
    )
    groups = invoices.groupBy(*match_keys).agg(
        F.min("num_facture").alias("first_number"), count("*").alias("group_size")
    )
    duplicates = skew_aware_join(invoices, groups.filter("group_size > 1"), match_keys)
    return duplicates.select("num_facture", "first_number", "group_size", "montant")


def misread_product_refs(achat: DataFrame, min_frequency_ratio: int = 5) -> DataFrame:
    """For each rare product code, suggest the most frequent code at edit distance 1 with the same description.

    Two codes are one edit apart if and only if they match after a wildcard replaces a character in
    one and replaces a character or is inserted in the other. Each wildcard pattern is hashed to 128
    bits and aggregated to its most frequent code, which avoids pairwise comparison.
    """
    lines_with_ref = achat.filter(has_text("ref"))
    description_counts = checkpoint(
        lines_with_ref.groupBy("ref", "designation").agg(count("*").alias("lines"))
    )
    line_counts = description_counts.groupBy("ref").agg(
        F.sum("lines").alias("line_count")
    )

    ref, wildcard_pos = col("ref"), col("cut")
    # Even positions insert the wildcard between characters; odd positions replace a character.
    prefix = left(ref, shiftright(wildcard_pos, 1))
    suffix = substr(ref, shiftright(wildcard_pos + 1, 1) + 1)
    pattern_hashes = {
        f"pattern_{seed}": xxhash64(lit(seed), "designation", prefix, suffix)
        for seed in "ab"
    }
    patterns = (
        skew_aware_join(
            description_counts.filter(has_text("designation")), line_counts, "ref"
        )
        .withColumn("cut", explode(sequence(lit(0), length(ref) * 2)))
        .withColumns(pattern_hashes)
        .select("ref", "line_count", *pattern_hashes)
    )
    suggested_count = -col("best.rarity")
    most_frequent_refs = (
        patterns.groupBy(*pattern_hashes)
        .agg(
            F.min(struct((-col("line_count")).alias("rarity"), "ref")).alias("best"),
            F.min("line_count").alias("fewest_lines"),
        )
        .filter(suggested_count >= col("fewest_lines") * min_frequency_ratio)
    )
    return (
        skew_aware_join(patterns, most_frequent_refs, list(pattern_hashes))
        .filter(
            (suggested_count >= col("line_count") * min_frequency_ratio)
            & (col("best.ref") != ref)
        )
        .groupBy("ref", "line_count")
        .agg(F.min("best").alias("best"))
        .select(
            "ref",
            "line_count",
            col("best.ref").alias("suggested_ref"),
            suggested_count.alias("suggested_count"),
        )
    )
