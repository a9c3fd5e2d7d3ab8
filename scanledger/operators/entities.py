"""Entity resolution for suppliers, products and candidates."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count,
    explode,
    length,
    lit,
    lower,
    regexp_replace,
    rtrim,
    when,
)

from scanledger.functions.aggregates import first_by, sum_money
from scanledger.functions.text import collapse_spaces, fold, null_if_empty
from scanledger.operators.components import group_by_shared_keys
from scanledger.operators.joins import skew_aware_join
from scanledger.operators.purchases import has_text, cast_line_numerics
from scanledger.operators.resumes import extract_resume_contacts
from scanledger.workspace import checkpoint

MIN_PHONE_DIGITS = 8


def resolve_suppliers(fournisseur: DataFrame) -> DataFrame:
    """Group supplier names that differ only in case, accents and spacing, or share a phone or fax number."""

    def to_phone_key(column: str) -> Column:
        digits = _extract_digits(col(column))
        return when(length(digits) >= MIN_PHONE_DIGITS, concat(lit("number:"), digits))

    name_key = concat(
        lit("name:"), null_if_empty(collapse_spaces(fold(col("fournisseur"))))
    )
    keys = fournisseur.withColumn(
        "key",
        explode(
            array(
                name_key,
                to_phone_key("tel_fournisseur"),
                to_phone_key("fax_fournisseur"),
            )
        ),
    )
    suppliers = group_by_shared_keys(
        fournisseur.select("fournisseur").dropna().distinct(), keys, "fournisseur"
    )
    with_counts = _with_group_aggregates(suppliers, count("*").alias("group_size"))
    return with_counts.select(
        "fournisseur", col("group").alias("canonical_name"), "group_size"
    )


def resolve_products(achat: DataFrame, max_refs_per_designation: int = 5) -> DataFrame:
    """Group product codes that share a non-generic description. The code with the most line items is canonical."""
    ref_descriptions = checkpoint(
        cast_line_numerics(achat)
        .filter(has_text("ref"))
        .groupBy("ref", null_if_empty(col("designation")).alias("key"))
        .agg(count("*").alias("lines"), sum_money().alias("montant"))
    )
    refs = ref_descriptions.groupBy("ref").agg(
        F.sum("lines").alias("lines"), sum_money().alias("montant")
    )
    products = _with_group_aggregates(
        group_by_shared_keys(refs, ref_descriptions, "ref", max_refs_per_designation),
        first_by("ref", -col("lines"), "ref").alias("product_ref"),
        count("*").alias("ref_count"),
        sum_money().alias("product_montant"),
    )
    return products.select("ref", "product_ref", "ref_count", "product_montant")


def resolve_candidates(
    cv_pages: DataFrame, max_resumes_per_contact: int = 20
) -> DataFrame:
    """Group CVs that share an email address or phone number, ignoring contacts common enough to be an agency's."""
    normalized = array(
        rtrim(lower("email"), lit(".")), _extract_digits(col("telephone"))
    )
    contacts = checkpoint(
        extract_resume_contacts(cv_pages).select("fichier", normalized.alias("keys"))
    )
    keys = contacts.withColumn("key", explode("keys"))
    candidates = group_by_shared_keys(
        contacts.select("fichier"), keys, "fichier", max_resumes_per_contact
    )
    with_counts = _with_group_aggregates(candidates, count("*").alias("cv_count"))
    return with_counts.select("fichier", col("group").alias("candidate"), "cv_count")


def _extract_digits(text: Column) -> Column:
    return regexp_replace(text, r"\D", "")


def _with_group_aggregates(members: DataFrame, *agg_exprs: Column) -> DataFrame:
    """Aggregate per group and join back, since a window would process a skewed group in a single task."""
    return skew_aware_join(members, members.groupBy("group").agg(*agg_exprs), "group")
