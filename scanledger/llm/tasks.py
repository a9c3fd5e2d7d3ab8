"""Helpers for running NumPy code over texts inside Spark tasks, in chunks of bounded size."""

import pickle
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, lit, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType

type Columns = Mapping[str, Sequence | np.ndarray | pa.Array]

# Small enough for the arrays derived from a chunk to fit in the CPU cache.
CHUNK_BYTES = 1 << 19
_ROW_BYTES = 256


class CachedBroadcast[T]:
    """A broadcast value that each Python worker deserializes once and reuses, with its caches, across tasks."""

    def __init__(self, spark: SparkSession, value: T):
        self._broadcast = spark.sparkContext.broadcast(
            {"packed": cloudpickle.dumps(value)}
        )

    @property
    def value(self) -> T:
        cache = self._broadcast.value
        if "value" not in cache:
            cache["value"] = pickle.loads(cache.pop("packed"))
        return cache["value"]

    def release(self) -> None:
        """Destroy the broadcast on all nodes. Call only when nothing that depends on it can be recomputed."""
        self._broadcast.destroy()


def to_utf8(text: Column | str = "text") -> Column:
    """Convert a text column to valid UTF-8 bytes, treating null as empty."""
    return coalesce(make_valid_utf8(text), lit("")).cast("binary")


def arrow_schema(ddl: str) -> pa.Schema:
    """Convert a Spark DDL schema string to an Arrow schema."""
    return to_arrow_schema(DataType.fromDDL(ddl))


def chunk_slices(texts: pa.Array, target_bytes: int = CHUNK_BYTES) -> Iterator[slice]:
    """Return consecutive row slices of about ``target_bytes`` bytes each. A text is never split across chunks."""
    sizes = pc.binary_length(texts).to_numpy().astype(np.int64) + _ROW_BYTES
    chunk_ids = (np.cumsum(sizes) - sizes) // target_bytes
    boundaries = [*np.flatnonzero(np.diff(chunk_ids, prepend=-1)).tolist(), len(texts)]
    return map(slice, boundaries, boundaries[1:])


def batch_by_size[T](
    items: Iterable[T], target_size: int, size_fn: Callable[[T], int]
) -> Iterator[list[T]]:
    """Group consecutive items into batches, yielding each as soon as its total size reaches ``target_size``."""
    batch, batch_size = [], 0
    for item in items:
        batch.append(item)
        batch_size += size_fn(item)
        if batch_size >= target_size:
            yield batch
            batch, batch_size = [], 0
    if batch:
        yield batch


def apply_text_udf(
    func: Callable[..., Columns],
    schema_ddl: str,
    *args: Column,
    text: Column | str = "text",
) -> Column:
    """Apply ``func(texts, *args)`` to chunks passed as lists, returning one ``schema_ddl`` struct per row."""
    schema = arrow_schema(schema_ddl)

    def process_batch(*columns: pa.Array) -> pa.Array:
        results = (
            func(*(column[chunk].to_pylist() for column in columns))
            for chunk in chunk_slices(columns[0])
        )
        structs = [
            pa.RecordBatch.from_pydict(result, schema).to_struct_array()
            for result in results
        ]
        return pa.chunked_array(structs, pa.struct(schema)).combine_chunks()

    # Mark the UDF nondeterministic so the optimizer does not duplicate it into filters that use its result.
    return arrow_udf(process_batch, schema_ddl).asNondeterministic()(
        to_utf8(text), *args
    )


def map_texts(
    df: DataFrame,
    func: Callable[[list[bytes], pa.RecordBatch], Columns],
    schema_ddl: str,
) -> DataFrame:
    """Apply ``func`` to each chunk's texts and record batch, producing any number of ``schema_ddl`` rows."""
    schema = arrow_schema(schema_ddl)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in chunk_slices(batch["text"]):
                yield pa.RecordBatch.from_pydict(
                    func(batch["text"][chunk].to_pylist(), batch[chunk]), schema
                )

    return df.withColumn("text", to_utf8()).mapInArrow(process_partition, schema_ddl)
