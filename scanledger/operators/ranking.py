"""Ranks, running totals and medians that never sort a whole table or a large group in one task."""

from collections import defaultdict
from collections.abc import Mapping, Sequence
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    broadcast,
    col,
    desc,
    get,
    inline,
    lead,
    lit,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from scanledger.workspace import checkpoint, stage

Order = Sequence[Column | str]

_SLICE, _PART = "_slice", "_part"
_ROW_NUMBER_BITS = 33
# Sample fraction for estimating group sizes, and the row count below which a group is not worth splitting.
_SIZING_SHARE, _LARGE_GROUP_ROWS = 0.01, 1_000


def running_totals(
    rows: DataFrame, order: Order, weights: Mapping[str, Column], by: Sequence[str] = ()
) -> DataFrame:
    """Add a running total (``<name>``) and a group total (``<name>_total``) for each weight.

    Rows are range-partitioned on ``by`` and ``order``, so a skewed group spans many tasks. Each
    partition is summed independently, then the few groups that cross a boundary are offset by their
    totals in other partitions. ``order`` must be unique within a group, and weights must not be null.
    """
    window = Window.partitionBy(*by, _SLICE).orderBy(*order)
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    sums = {
        name: F.sum(weight).over(running_window) for name, weight in weights.items()
    }
    sums |= {
        f"{name}_total": F.sum(weight).over(full_window)
        for name, weight in weights.items()
    }

    # Repartition by partition ID, since hash partitioning would put several ranges in one task.
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    range_partitioned = rows.repartitionByRange(*by, *order).withColumn(
        _SLICE, spark_partition_id()
    )
    # Range bounds are sampled, so materialize the partitions before reading them twice.
    partitioned = stage(
        range_partitioned.repartitionById(num_partitions, _SLICE).withColumns(sums)
    )
    offsets = _compute_boundary_group_offsets(partitioned, list(weights), by)
    if not offsets.num_rows:
        return partitioned.drop(_SLICE)
    join_condition = struct(*by, _SLICE) == col(_PART)
    return (
        partitioned.join(
            broadcast(rows.sparkSession.createDataFrame(offsets)),
            join_condition,
            "left",
        )
        .withColumns({name: col(name) + zeroifnull(f"{name}_shift") for name in sums})
        .select(*rows.columns, *sums)
    )


def _compute_boundary_group_offsets(
    partitioned: DataFrame, names: Sequence[str], by: Sequence[str]
) -> pa.Table:
    """Compute per-partition offsets to the running and group totals of groups that span partitions.

    Only a partition's first and last group can cross its boundaries, so the result has at most two rows
    per shuffle partition, regardless of table size.
    """
    subtotal = struct(
        struct(*by, _SLICE).alias(_PART),
        *(col(f"{name}_total").alias(name) for name in names),
    )
    boundaries = array_distinct(array(F.min(subtotal), F.max(subtotal)))
    subtotals = (
        partitioned.groupBy(_SLICE)
        .agg(boundaries.alias("ends"))
        .select(inline("ends"))
        .toArrow()
    )

    groups = defaultdict(list)
    for row in sorted(subtotals.to_pylist(), key=lambda row: row[_PART][_SLICE]):
        groups[tuple(row[_PART][key] for key in by)].append(row)
    split_groups = [group for group in groups.values() if len(group) > 1]

    offsets = {
        _PART: pa.array(
            [row[_PART] for group in split_groups for row in group],
            subtotals[_PART].type,
        )
    }
    for name in names:
        running_offsets, total_offsets = [], []
        for group in split_groups:
            *prefix_sums, total = accumulate((row[name] for row in group), initial=0)
            running_offsets += prefix_sums
            total_offsets += [total - row[name] for row in group]
        offsets[f"{name}_shift"] = pa.array(running_offsets, subtotals[name].type)
        offsets[f"{name}_total_shift"] = pa.array(total_offsets, subtotals[name].type)
    return pa.table(offsets)


def add_global_row_number(rows: DataFrame, order: Order, name: str) -> DataFrame:
    """Sort all rows and number them from 1, using one shuffle and the row counts of preceding partitions."""
    local_row_number = (
        monotonically_increasing_id().bitwiseAND((1 << _ROW_NUMBER_BITS) - 1) + 1
    )
    partitioned = checkpoint(
        rows.orderBy(*order).withColumns(
            {_SLICE: spark_partition_id(), name: local_row_number}
        )
    )
    row_counts = dict(partitioned.groupBy(_SLICE).count().collect())
    offsets = np.cumsum(
        [0, *(row_counts.get(i, 0) for i in range(max(row_counts, default=0)))]
    )
    return partitioned.withColumn(
        name, col(name) + get(lit(offsets), col(_SLICE))
    ).drop(_SLICE)


def sort_by_measure(rows: DataFrame, measure: str, key: str) -> DataFrame:
    """Rank and sort rows by a measure in descending order, breaking ties by ``key``."""
    return add_global_row_number(rows, [desc(measure), key], "rank")


def get_top_n_rows(
    rows: DataFrame, order: Order, count: int, by: Sequence[str] = ()
) -> DataFrame:
    """Return the top ``count`` rows, overall or per group, with their ``rank``.

    Each task keeps only its local top rows before the shuffle.
    """
    candidates = rows if by else rows.orderBy(*order).limit(count)
    rank = row_number().over(Window.partitionBy(*by).orderBy(*order))
    return candidates.withColumn("rank", rank).filter(col("rank") <= count)


def compute_exact_medians(
    rows: DataFrame, by: Sequence[str], value_col: str, *sum_cols: str
) -> DataFrame:
    """Compute ``row_count``, the exact ``median`` of a non-null column, and the sums of ``sum_cols`` per group.

    Spark's ``median`` holds all of a group's values in one task and returns a floating-point result.
    This counts each distinct value first, then finds the two middle values from cumulative counts.
    High-cardinality groups are first reduced to two rows in parallel, so the window only processes small groups.
    """
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sums = [F.sum(name).alias(name) for name in sum_cols]
    # Materialize the counts so they can be sampled and range-partitioned without rereading a shuffle.
    counts = stage(
        rows.groupBy(*by, value_col).agg(F.count("*").alias("repeats"), *sums)
    )
    is_large = _in_large_group(counts, by, num_partitions)
    reduced = counts.filter(~is_large).unionByName(
        _collapse_group_halves(counts.filter(is_large), by, value_col, sums)
    )

    window = Window.partitionBy(*by).orderBy(value_col)
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    # Range partitioning co-locates groups with the same leading keys, so aggregating on those keys shuffles little.
    cumulative = reduced.repartitionByRange(num_partitions, *by).withColumns(
        {
            "reached": F.sum("repeats").over(running_window),
            "row_count": F.sum("repeats").over(full_window),
            "following": lead(value_col).over(window),
            **{name: F.sum(name).over(full_window) for name in sum_cols},
        }
    )
    excess = col("reached") * 2 - col("row_count")
    lower = col(value_col)
    upper = when(excess > 0, col(value_col)).otherwise(col("following"))
    return cumulative.filter((excess >= 0) & (excess < col("repeats") * 2)).select(
        *by,
        "row_count",
        ((lower + upper) / 2).cast("decimal(19,4)").alias("median"),
        *sum_cols,
    )


def _in_large_group(rows: DataFrame, by: Sequence[str], num_partitions: int) -> Column:
    """Return a predicate for rows in the largest groups. The estimate affects work distribution, not results.

    At most ten groups per partition are selected, so any other group fills at most about a tenth of a partition.
    """
    group_hash = xxhash64(*by)
    sample_counts = (
        rows.sample(_SIZING_SHARE, seed=0).groupBy(group_hash.alias("group")).count()
    )
    large_groups = sample_counts.filter(
        col("count") > _LARGE_GROUP_ROWS * _SIZING_SHARE
    ).orderBy(desc("count"))
    return group_hash.isin(
        [row.group for row in large_groups.limit(10 * num_partitions).collect()]
    )


def _collapse_group_halves(
    counts: DataFrame, by: Sequence[str], value_col: str, sums: Sequence[Column]
) -> DataFrame:
    """Collapse each half of a group to the value nearest the middle, preserving the group's median, count and sums."""
    cumulative = running_totals(counts, [value_col], {"reached": col("repeats")}, by)
    is_lower = (col("reached") - col("repeats")) * 2 < col("reached_total")
    middle_value = when(col("is_lower"), F.max(value_col)).otherwise(F.min(value_col))
    return (
        cumulative.withColumn("is_lower", is_lower)
        .groupBy(*by, "is_lower")
        .agg(middle_value.alias(value_col), F.sum("repeats").alias("repeats"), *sums)
        .drop("is_lower")
    )
