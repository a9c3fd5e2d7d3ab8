"""Aggregates with fixed-size state, which Spark partially aggregates before the shuffle.

Even a skewed key with a third of all rows therefore reaches its reducer as one row per input task.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    max_by,
    min_by,
    struct,
    when,
    xxhash64,
)

from scanledger.schemas import MONEY_TOTAL


def total(values: Column | str) -> Column:
    """Sum the non-null values, returning 0 if there are none."""
    return coalesce(F.sum(values), lit(0))


def sum_money(amounts: Column | str = "montant") -> Column:
    """Sum monetary amounts with `total`, keeping the result type stable across repeated aggregations."""
    return total(amounts).cast(MONEY_TOTAL)


def first_by(column: str, *order_by: Column | str) -> Column:
    """Return the first non-null value of a column in the given order."""
    return min_by(column, when(col(column).isNotNull(), struct(*order_by))).alias(
        column
    )


def last_by(column: str, *order_by: Column | str) -> Column:
    """Return the last non-null value of a column in the given order."""
    return max_by(column, when(col(column).isNotNull(), struct(*order_by))).alias(
        column
    )


def multiset_fingerprint(*columns: str) -> Column:
    """Compute a 128-bit digest of a group's rows that is order-independent but sensitive to duplicates.

    The digest is a sum of row hashes, so identical groups can be found without collecting their rows.
    """
    # xxhash64 skips nulls, so also hash a null indicator for each column.
    hash_cols = [*map(col, columns), *(col(column).isNull() for column in columns)]
    return struct(
        *(
            F.sum(xxhash64(lit(seed), *hash_cols).cast("decimal(20,0)")).alias(seed)
            for seed in "ab"
        )
    )
