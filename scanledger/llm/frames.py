"""DataFrame utilities shared by the corpus operators."""

import uuid
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, ceil, col, greatest, lit, log2, pmod

from scanledger.sources.filesystem import Files
from scanledger.workspace import new_folder

type Store = Callable[[DataFrame], DataFrame]

# Composite key that distinguishes documents even when an id is reused for different texts.
DOCUMENT_KEY = ("doc_id", "version")

# Prime, so that regularly spaced ids are distributed across all buckets.
_ID_BUCKETS = 4_194_301

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def use_small_batches(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python to 4 MiB, unless the session already sets a limit.

    Several copies of each batch are held outside the JVM heap, where executor memory is limited.
    """
    if spark.conf.get(_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF, "4m")


def document_key() -> dict[str, Column]:
    """Return the column expressions that compute `DOCUMENT_KEY` for a document."""
    return {"doc_id": col("doc_id").cast("long"), "version": F.hash("text")}


def keyed_texts(documents: DataFrame) -> DataFrame:
    """Select the `DOCUMENT_KEY` columns and ``text``."""
    return documents.select(
        *(expr.alias(name) for name, expr in document_key().items()), "text"
    )


def store(rows: DataFrame, path: str | None = None) -> DataFrame:
    """Materialize ``rows`` as Parquet on shared storage, where they survive executor loss, and read them back.

    Upstream shuffle files are cleaned up immediately, so a pipeline needs only the disk space of its
    largest step rather than the total of all steps.
    """
    spark = rows.sparkSession
    path = path or new_folder(spark, "corpus")
    use_small_batches(spark)
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        rows.write.parquet(path, compression="zstd")
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_setting)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[Store]:
    """Yield a `store` function that writes to a temporary folder, which is deleted on exit."""
    with Files(spark).scratch_beside(new_folder(spark, "corpus")) as folder:
        yield lambda rows: store(rows, f"{folder}/{uuid.uuid4().hex}")


def temp_column_name() -> str:
    """Return a unique column name that will not collide with input columns."""
    return f"_{uuid.uuid4().hex}"


def with_struct_fields(rows: DataFrame, struct: Column) -> DataFrame:
    """Add a struct's fields as columns, replacing columns of the same names."""
    use_small_batches(rows.sparkSession)
    name = temp_column_name()
    rows = rows.withColumn(name, struct)
    return rows.withColumns(
        {field: col(name)[field] for field in rows.schema[name].dataType.names}
    ).drop(name)


def join_results(
    rows: DataFrame,
    results: DataFrame,
    join_keys: Mapping[str, Column],
    how: str = "left",
) -> DataFrame:
    """Join ``results`` to ``rows`` using null-safe equality.

    ``join_keys`` maps each key column of ``results`` to an expression over ``rows``. Non-key columns of
    ``results`` replace columns of the same names.
    """
    aliases = {name: temp_column_name() for name in results.columns}
    conditions = [
        expr.eqNullSafe(col(aliases[name])) for name, expr in join_keys.items()
    ]
    joined = rows.join(results.toDF(*aliases.values()), conditions, how)
    result_cols = {
        name: col(alias)
        for name, alias in aliases.items()
        if name not in join_keys and alias in joined.columns
    }
    return (joined.withColumns(result_cols) if result_cols else joined).drop(
        *aliases.values()
    )


def prefilter_by_doc_ids(texts: DataFrame, doc_ids: DataFrame) -> DataFrame:
    """Prefilter ``texts`` by the single id column of ``doc_ids`` to reduce the shuffle in a later join.

    Only the ids' hash buckets are broadcast, which bounds the broadcast size but allows false positives.
    With millions of ids every bucket is occupied, and the later join does all the filtering.
    """
    id_buckets = broadcast(
        doc_ids.select(
            pmod(doc_ids.columns[0], _ID_BUCKETS).alias("wanted_lot")
        ).distinct()
    )
    return texts.join(
        id_buckets, pmod("doc_id", _ID_BUCKETS) == col("wanted_lot"), "left_semi"
    )


def hash_to_fraction(hash_col: Column) -> Column:
    """Scale a 64-bit hash to the range [0, 1]."""
    return hash_col / 2.0**64 + 0.5


def lowest(rows: DataFrame, priority_col: str, n: int) -> DataFrame:
    """Return the ``n`` rows with the lowest positive priority, including ties, without repartitioning.

    A histogram by order of magnitude prunes most rows first, so not every task has to send its own lowest ``n``.
    """
    magnitude = ceil(log2(greatest(priority_col, lit(2.0**-64))))
    histogram = sorted(rows.groupBy(magnitude).count().collect())
    cumulative_counts = accumulate(count for _, count in histogram)
    max_magnitude = next(
        (
            bucket
            for (bucket, _), total in zip(histogram, cumulative_counts)
            if total > n
        ),
        None,
    )
    if max_magnitude is None:
        return rows
    candidates = rows.filter(magnitude <= max_magnitude).select(priority_col)
    return rows.filter(
        col(priority_col)
        <= candidates.orderBy(priority_col).limit(n).agg(F.max(priority_col)).first()[0]
    )
