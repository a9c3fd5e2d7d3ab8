"""Prune candidates in oversized MinHash buckets of dissimilar shingle sets, without losing any similar pair.

Pages generated from one template share most of their shingles, so any number of them can collide in the
same MinHash buckets. Only their rare shingles distinguish them, and two exact steps make use of this:

- Sets of equal size that differ only in shingles unique to each set are equivalent. Any third set is
  equally similar to all of them, so one can serve as the representative of the group.
- With shingles sorted by ascending frequency, two similar sets share a shingle in their prefixes (prefix
  and positional filtering; Xiao et al., 2008). Bucketing by those shingles gives much smaller buckets.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    explode,
    md5,
    posexplode,
    sort_array,
    struct,
    unhex,
)

from scanledger.llm.frames import Store
from scanledger.operators.joins import skew_aware_join


def group_by_shared_shingles(shingle_sets: DataFrame, materialize: Store) -> DataFrame:
    """Group equivalent shingle sets and return each set with its group's representative in ``other``.

    The input has ``node`` and ``shingles`` columns. Sets that share no shingles are dropped. The output
    also has ``n_shingles`` and ``core``, the shingles shared with any other set, rarest first.
    """
    exploded = shingle_sets.select(
        "node",
        F.size("shingles").alias("n_shingles"),
        explode("shingles").alias("shingle"),
    )
    shared = skew_aware_join(
        exploded, exploded.groupBy("shingle").count().filter("count > 1"), "shingle"
    )
    sorted_shingles = sort_array(collect_list(struct("count", "shingle")))["shingle"]
    cores = shared.groupBy("node", "n_shingles").agg(sorted_shingles.alias("core"))
    cores = materialize(
        cores.withColumn(
            "kind", unhex(md5(struct("n_shingles", "core").cast("string")))
        )
    )
    return materialize(
        skew_aware_join(
            cores, cores.groupBy("kind").agg(F.min("node").alias("other")), "kind"
        ).drop("kind")
    )


def rare_shingle_buckets(
    grouped_sets: DataFrame, threshold: float, materialize: Store
) -> DataFrame:
    """Bucket the representative sets by rare shingle so that any two similar sets share a bucket.

    Each row has the bucket ``key``, the ``node``, a ``weight`` and a ``centrality``. Centrality is higher
    when fewer of the set's shingles are rarer than the key.
    """
    size = col("n_shingles")
    position = col("rarer")

    def can_meet_threshold(other_position: Column | int) -> Column:
        # In either set, shingles before the rarest common one add to the union but not the intersection.
        return (size - position) / (size + other_position) >= threshold

    num_unique = (size - F.size("core")).alias("own")
    postings = grouped_sets.filter("node = other").select(
        "node", size, num_unique, posexplode("core").alias("at", "key")
    )
    postings = postings.select(
        "key", "node", size, (col("own") + col("at")).alias("rarer")
    )
    postings = materialize(postings.filter(can_meet_threshold(0)))
    buckets = postings.groupBy("key").agg(
        F.min(position).alias("fewest"), count("*").alias("members")
    )
    candidates = skew_aware_join(postings, buckets.filter("members > 1"), "key").filter(
        can_meet_threshold(col("fewest"))
    )
    return materialize(
        candidates.select(
            "key", "node", size.alias("weight"), (-position).alias("centrality")
        )
    )


def link_to_representatives(
    grouped_sets: DataFrame, edges: DataFrame, threshold: float
) -> DataFrame:
    """Link each set to its representative if the two are similar or the representative appears in ``edges``."""
    degrees = (
        edges.select(explode(array("node", "other")).alias("other"))
        .groupBy("other")
        .count()
    )
    is_similar = F.size("core") / (2 * col("n_shingles") - F.size("core")) >= threshold
    members = grouped_sets.filter("node != other").select(
        "node", "other", is_similar.alias("is_similar")
    )
    return (
        skew_aware_join(members, degrees, "other", "left")
        .filter("is_similar OR count > 0")
        .select("node", "other")
    )
