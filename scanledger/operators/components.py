"""Connected components for grouping directly or transitively linked records.

Follows Kiveris et al., "Connected Components in MapReduce and Beyond" (2014): large-star and small-star
steps alternate until each component is a star centered on its minimum node. The edge count never grows,
and long paths shrink geometrically.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    posexplode,
)

from scanledger.operators.joins import skew_aware_join
from scanledger.workspace import checkpoint


def group_by_shared_keys(
    members: DataFrame, keys: DataFrame, id_column: str, max_holders: int | None = None
) -> DataFrame:
    """Add ``group`` to ``members``: the minimum member id reachable through shared keys.

    ``keys`` has a ``key`` column and the column named by ``id_column``. Keys shared by more than
    ``max_holders`` members are too common to be informative and are ignored. Members are linked to each
    key's minimum member rather than pairwise, so a key shared by n members produces n edges.
    """
    member_keys = keys.select(col(id_column).alias("child"), "key").dropna().distinct()
    shared_keys = (
        member_keys.groupBy("key")
        .agg(F.min("child").alias("parent"), count("*").alias("holders"))
        .filter("holders > 1")
    )
    if max_holders is not None:
        shared_keys = shared_keys.filter(col("holders") <= max_holders)
    roots = connected_components(
        skew_aware_join(member_keys, shared_keys, "key").select("child", "parent")
    ).toDF(id_column, "group")
    return members.join(roots, id_column, "left").withColumn(
        "group", coalesce("group", id_column)
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each node (``child``) of a two-column edge list to its component's minimum node (``parent``).

    The minimum nodes themselves get no output row.
    """
    oriented_edges = edges.select(
        greatest(*edges.columns).alias("child"), least(*edges.columns).alias("parent")
    )
    current_edges = checkpoint(oriented_edges.filter("child != parent").distinct())
    while not _is_star_forest(current_edges):
        current_edges = checkpoint(_small_star(_large_star(current_edges)))
    return current_edges


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every child has exactly one parent and no children of its own."""
    endpoints = edges.select(
        posexplode(array("parent", "child")).alias("is_child", "node")
    )
    nodes = endpoints.groupBy("node").agg(
        F.max("is_child").alias("is_child"), count("*").alias("degree")
    )
    return nodes.filter("is_child = 1 AND degree > 1").isEmpty()


def _smallest_parents(edges: DataFrame) -> DataFrame:
    return edges.groupBy("child").agg(F.min("parent").alias("smallest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Reattach each node's children to its minimum parent, if it has one."""
    min_parents = _smallest_parents(edges).withColumnRenamed("child", "parent")
    return skew_aware_join(edges, min_parents, "parent", "left").select(
        "child", coalesce("smallest", "parent").alias("parent")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Reattach each node and all its parents to the minimum of those parents."""
    return (
        skew_aware_join(edges, _smallest_parents(edges), "child")
        .select(
            explode(array("child", "parent")).alias("child"),
            col("smallest").alias("parent"),
        )
        .filter("child != parent")
        .distinct()
    )
