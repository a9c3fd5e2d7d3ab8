"""Merge staged rows into the existing tables. Every merge is idempotent."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct, when

from scanledger.functions.aggregates import last_by
from scanledger.functions.expressions import any_of
from scanledger.operators.joins import skew_aware_join, union_all
from scanledger.operators.purchases import cast_line_numerics
from scanledger.operators.staging import LOAD_ORDER, build_suppliers, parse_date_column
from scanledger.schemas import CONTACT_COLUMNS, ITEM_COLUMNS

INVOICE_VALUE_COLUMNS = ("date", "code_client", "fournisseur")


def upsert(
    target: DataFrame,
    source: DataFrame,
    key: str,
    value_columns: Sequence[str],
    clock: str | None = None,
) -> DataFrame:
    """Upsert non-null source values into the target and record each row's ``action``.

    Both inputs must have one row per key. With a ``clock`` column, a source row is applied only if it is
    newer than the target row.
    """
    columns = [*value_columns, clock] if clock else value_columns
    old, new = col("old"), col("new")
    joined = target.select(key, struct(*columns).alias("old")).join(
        source.select(key, struct(*columns).alias("new")), key, "full"
    )
    should_apply = (
        old[clock].isNull() | (new[clock] > old[clock]) if clock else lit(True)
    )
    merged = {
        name: coalesce(when(should_apply, new[name]), old[name]) for name in columns
    }
    has_changed = any_of(~merged[name].eqNullSafe(old[name]) for name in value_columns)
    action = (
        when(old.isNull(), "inserted").when(has_changed, "updated").otherwise("kept")
    )
    return joined.select(
        key,
        *(value.alias(name) for name, value in merged.items()),
        action.alias("action")
    )


def merge_invoices(headers: DataFrame, staging: DataFrame) -> DataFrame:
    """Upsert each staged invoice's latest non-null values, unless the stored ``loaded_at`` is the same or later."""
    staged = (
        parse_date_column(staging.filter(col("num_facture").isNotNull()))
        .groupBy("num_facture")
        .agg(
            *(last_by(name, *LOAD_ORDER) for name in INVOICE_VALUE_COLUMNS),
            F.max("loaded_at").alias("loaded_at")
        )
    )
    return upsert(
        headers, staged, "num_facture", INVOICE_VALUE_COLUMNS, clock="loaded_at"
    )


def deduplicate_suppliers(fournisseur: DataFrame) -> DataFrame:
    """Deduplicate suppliers by name, taking the maximum value of each contact column."""
    valid_suppliers = fournisseur.filter(col("fournisseur").isNotNull())
    return valid_suppliers.groupBy("fournisseur").agg(
        *(F.max(name).alias(name) for name in CONTACT_COLUMNS)
    )


def merge_suppliers(suppliers: DataFrame, staging: DataFrame) -> DataFrame:
    """Upsert the staged suppliers. Nulls in staging do not overwrite existing values."""
    return upsert(suppliers, build_suppliers(staging), "fournisseur", CONTACT_COLUMNS)


def replace_invoice_lines(lines: DataFrame, staging: DataFrame) -> DataFrame:
    """Replace all lines of each staged invoice with those from its latest batch."""
    valid_rows = staging.filter(col("num_facture").isNotNull())
    latest_batches = valid_rows.groupBy("num_facture").agg(
        last_by("batch_id", *LOAD_ORDER)
    )
    staged_lines = valid_rows.select(
        "batch_id", "line_no", "num_facture", *ITEM_COLUMNS
    )
    new_lines = skew_aware_join(
        staged_lines, latest_batches, ["num_facture", "batch_id"], "left_semi"
    ).distinct()
    unchanged_lines = skew_aware_join(lines, latest_batches, "num_facture", "left_anti")
    return union_all(
        [cast_line_numerics(unchanged_lines), cast_line_numerics(new_lines)]
    )
