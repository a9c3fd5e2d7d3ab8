"""Build a capture index over WARC archives, sorted by URL key and time so each URL's captures are contiguous.

The index is built with an external merge sort. Each task writes the captures of its archives to shared
storage as a sorted run. The runs are range-partitioned into ranges of bounded size using sampled
boundaries, and each range's slices are merged with a loser tree. Partitioning uses the full sort key,
so a heavily captured URL is spread over multiple ranges.
"""

from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lag,
    lit,
    max_by,
    spark_partition_id,
    struct,
    when,
)

from scanledger.llm.frames import scratch_tables, store
from scanledger.llm.urls import url_key
from scanledger.llm.warc import read_archives

RANGE_CAPTURES = 50_000

_ORDER = ("url_key", "timestamp", "page_order", "file", "offset")


def merge_runs[T](runs: Sequence[Iterable[T]]) -> Iterator[T]:
    """Merge k sorted runs with a loser tree (Knuth, vol. 3, 5.4.1). Ties go to the earlier run.

    Each internal node stores the loser of its comparison, so replacing the winner repeats only the
    log2(k) comparisons on its path to the root.
    """
    iterators = [iter(run) for run in runs]
    k = len(runs)

    def next_entry(run_idx: int) -> tuple:
        for value in iterators[run_idx]:
            return False, value, run_idx
        return (True,)

    losers = [None] * k
    winners = [None] * k + [next_entry(run_idx) for run_idx in range(k)]
    for node in reversed(range(1, k)):
        winners[node], losers[node] = sorted(winners[2 * node : 2 * node + 2])
    winner = winners[1] if k else (True,)
    while not winner[0]:
        _, value, run_idx = winner
        yield value
        winner, node = next_entry(run_idx), k + run_idx
        while node := node // 2:
            if losers[node] < winner:
                winner, losers[node] = losers[node], winner


def build_capture_index(
    spark: SparkSession, folder: str, captures_per_range: int = RANGE_CAPTURES
) -> DataFrame:
    """Index all archives in ``folder``, write sorted Parquet files to its ``index`` subfolder, and return the index.

    Captures with the same URL and timestamp are ordered by ``page_id``, nulls first, then by file and
    offset. Null and malformed URLs share the key ``)/``. The index is empty if there are no archives.
    """
    sort_key_cols = {
        "url_key": url_key(col("url")),
        "page_order": coalesce("page_id", lit(-(1 << 63))),
    }
    with scratch_tables(spark) as materialize:
        runs = materialize(
            read_archives(spark, folder, payloads=False)
            .withColumns(sort_key_cols)
            .sortWithinPartitions(*_ORDER)
        )
        num_ranges = max(
            runs.count() // captures_per_range + 1,
            spark.sparkContext.defaultParallelism,
        )
        partitioned = runs.repartitionByRange(num_ranges, *_ORDER).withColumn(
            "range", spark_partition_id()
        )
        merged = partitioned.mapInArrow(
            _merge_range,
            f"{partitioned.schema.toDDL()}, position long, capture_no long",
        )
        store(merged.drop("page_order"), f"{folder}/index")
    return read_capture_index(spark, folder)


def read_capture_index(spark: SparkSession, folder: str) -> DataFrame:
    """Return the captures with their ``url_key``, zero-based global ``position`` and per-URL ``capture_no``.

    Stored row numbers are local to each range. Global offsets are computed from one summary row per range.
    """
    index = spark.read.parquet(f"{folder}/index")
    range_stats = index.groupBy("range").agg(
        count("*").alias("size"),
        F.max("url_key").alias("last_key"),
        max_by("capture_no", "position").alias("tail"),
    )
    range_window = Window.orderBy("range")
    url_window = Window.partitionBy("last_key").orderBy("range")
    offsets = range_stats.withColumn("tail", F.sum("tail").over(url_window)).select(
        "range",
        (F.sum("size").over(range_window) - col("size")).alias("before"),
        lag(struct("last_key", "tail")).over(range_window).alias("previous"),
    )
    prior_captures = when(
        col("url_key") == col("previous.last_key"), col("previous.tail")
    ).otherwise(0)
    global_cols = {
        "position": col("position") + col("before"),
        "capture_no": col("capture_no") + prior_captures,
    }
    return index.join(offsets, "range").withColumns(global_cols).drop(*offsets.columns)


def _merge_range(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    if not (batches := list(batches)):
        return
    captures = pa.Table.from_batches(batches)
    keys = list(
        zip(*(captures[name].to_pylist() for name in _ORDER), range(len(captures)))
    )
    # Sorted slices arrive back to back, so a decrease in the sort key marks the start of a new run.
    run_bounds = [
        0,
        *(i for i, (prev, curr) in enumerate(pairwise(keys), 1) if curr < prev),
        len(keys),
    ]
    merged = list(merge_runs([keys[start:end] for start, end in pairwise(run_bounds)]))
    position = np.arange(len(merged))
    is_new_url = [True, *(prev[0] != curr[0] for prev, curr in pairwise(merged))]
    capture_no = position + 1 - np.maximum.accumulate(position * is_new_url)
    ordered = captures.take([key[-1] for key in merged])
    yield from ordered.append_column("position", [position]).append_column(
        "capture_no", [capture_no]
    ).to_batches()
