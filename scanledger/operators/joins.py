"""Join helpers for data with skewed keys."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    greatest,
    lit,
    pmod,
    sequence,
    xxhash64,
)


def skew_aware_join(
    df: DataFrame, agg_df: DataFrame, keys: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a large DataFrame to one aggregated by ``keys``, letting Spark split skewed partitions.

    Adaptive query execution (AQE) splits a skewed partition only if both sides come directly from a shuffle.
    An aggregate is already partitioned by its keys, so a plain join reuses that partitioning and sends every
    row of a hot key to one task. Wrapping the keys in a no-op expression hides the partitioning, at the cost
    of one extra shuffle of the smaller side. Spark still broadcasts that side when it is under the threshold.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    return df.join(
        agg_df.withColumns({key: greatest(key, key) for key in keys}), keys, how
    )


def tiled_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], rows_per_tile: int
) -> DataFrame:
    """Inner join two materialized tables, using salting to handle keys that are hot on both sides.

    Such a key has a small input but a very large output, so AQE does not detect the skew. Its rows are salted
    into buckets of about ``rows_per_tile`` on each side, and each pair of buckets (a tile) is joined separately.
    """

    def count_buckets(df: DataFrame, name: str) -> DataFrame:
        return df.groupBy(*keys).agg(ceil(count("*") / rows_per_tile).alias(name))

    def add_salt(df: DataFrame, salt_col: str, other_salt_col: str) -> DataFrame:
        salted = skew_aware_join(df, bucket_counts, keys).withColumn(
            salt_col, pmod(xxhash64(*df.columns), salt_col)
        )
        return salted.withColumn(
            other_salt_col, explode(sequence(lit(0), col(other_salt_col) - 1))
        ).repartition(num_partitions, *salted_keys)

    bucket_counts = count_buckets(left, "_across").join(
        count_buckets(right, "_down"), list(keys)
    )
    salted_keys = [*keys, "_across", "_down"]
    # An explicit partition count stops AQE from coalescing tiles because of their small input size.
    num_partitions = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        add_salt(left, "_across", "_down")
        .join(add_salt(right, "_down", "_across"), salted_keys)
        .drop("_across", "_down")
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )
