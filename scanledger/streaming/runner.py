"""File stream sources and output tables with exactly-once micro-batch writes."""

from collections.abc import Callable, Collection
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.types import StructType

from scanledger.schemas import TABLE_SCHEMAS, to_ddl
from scanledger.sources.documents import LISTING_SCHEMA, filter_data_files, list_objects
from scanledger.sources.filesystem import Files
from scanledger.sources.inputs import raw_folder
from scanledger.sources.outputs import Output
from scanledger.sources.stores import ParquetStore


@dataclass(frozen=True)
class Pace:
    """Trigger settings for a stream. By default it processes all available input and then stops.

    With an ``interval`` such as "1 minute", it keeps running and polls for new files at that interval.
    """

    files_per_batch: int = 10_000
    interval: str | None = None


class StreamSource:
    """Reads a streaming job's inputs from the folder ``data`` and checkpoints its progress under ``out``."""

    def __init__(self, data: str, out: Output, job: str, pace: Pace):
        self._spark = out.spark
        self._data = data
        self._pace = pace
        self._progress = out.path(f"progress/{job}")
        self._arrivals = out.path(f"arrivals/{job}")
        self._watched: str | None = None

    def table(self, name: str) -> DataFrame:
        """Read an input table as a stream with its declared schema."""
        if not Files(self._spark).exists(f"{self._data}/{name}.parquet"):
            raise LookupError(f"There is no {name}.parquet in {self._data}")
        reader = self._spark.readStream.option(
            "maxFilesPerTrigger", self._pace.files_per_batch
        )
        # Using a glob lets the path refer to either a single file or a folder.
        return reader.schema(to_ddl(TABLE_SCHEMAS[name])).parquet(
            f"{self._data}/{{{name}.parquet}}"
        )

    def raw_folder(self, name: str) -> str | None:
        """Return the folder containing an input's raw files, or None if there is none."""
        return raw_folder(self._spark, self._data, name)

    def files(self, folder: str) -> DataFrame:
        """Stream a folder's listing, emitting each file once.

        Spark's built-in file source skips empty files and names with a leading underscore. Instead, the
        executors list the folder, new files are appended to an arrival log, and Spark streams that log.
        """
        self._watched = folder
        Files(self._spark).make_folder(self._arrivals)
        return (
            self._spark.readStream.option("maxFilesPerTrigger", 1)
            .schema(LISTING_SCHEMA)
            .parquet(self._arrivals)
        )

    def run(
        self,
        stream: DataFrame,
        apply_batch: Callable[[DataFrame, int], None],
        mode: str = "append",
    ) -> None:
        """Call ``apply_batch`` with each micro-batch and its ID, resuming from the job's checkpoint.

        After a restart, the last batch may be replayed with the same rows and ID.
        """
        interval = self._pace.interval
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        self._log_arrivals()
        writer = (
            stream.writeStream.outputMode(mode)
            .foreachBatch(apply_batch)
            .trigger(**trigger)
        )
        query = writer.start(checkpointLocation=self._progress)
        try:
            if interval and self._watched:
                poll_interval = (
                    self._spark.range(1).selectExpr(f"INTERVAL {interval}").first()[0]
                )
                while not query.awaitTermination(poll_interval.total_seconds()):
                    self._log_arrivals()
            query.awaitTermination()
        finally:
            query.stop()

    def _log_arrivals(self) -> None:
        if self._watched:
            logged_files = self._spark.read.schema(LISTING_SCHEMA).parquet(
                self._arrivals
            )
            new_files = filter_data_files(
                list_objects(self._spark, self._watched)
            ).join(logged_files, "object_key", "left_anti")
            if num_batches := -(-new_files.count() // self._pace.files_per_batch):
                new_files.repartition(num_batches).write.parquet(
                    self._arrivals, mode="append"
                )


@dataclass(frozen=True, eq=False)
class StreamTable:
    """A table versioned by batch ID, which makes writes idempotent when a batch is replayed.

    ``part_of`` splits it into a bounded number of partitions, such as months or hash buckets. A batch then
    reads and rewrites only the affected partitions.
    """

    store: ParquetStore
    name: str
    schema: StructType | str
    part_of: Column | None = None

    def parts_of(self, df: DataFrame) -> set[int]:
        """Return the partitions that the rows of ``df`` belong to."""
        return {part for (part,) in df.select(self.part_of).distinct().collect()}

    def read(self, parts: Collection[int] | None = None) -> DataFrame:
        """Read the table, or only the partitions in ``parts``. The result is empty before the first batch."""
        if self.store.exists(self.name):
            return self.store.read(self.name, parts)
        return self.store.spark.read.schema(self.schema).parquet().limit(0)

    def append(
        self,
        df: DataFrame,
        batch_id: int,
        reduce: Callable[[DataFrame], DataFrame] | None = None,
    ) -> None:
        """Append a batch's rows. ``reduce`` may drop superseded rows during compaction."""
        self.store.append(
            self.name, self._declared(df), batch_id + 1, self.part_of, reduce
        )

    def replace(self, df: DataFrame, batch_id: int, parts: Collection[int]) -> None:
        """Overwrite the partitions in ``parts`` with ``df`` as of the given batch."""
        self.store.replace(
            self.name, self._declared(df), batch_id + 1, self.part_of, parts
        )

    def _declared(self, df: DataFrame) -> DataFrame:
        return df.select(
            (
                StructType.fromDDL(self.schema)
                if isinstance(self.schema, str)
                else self.schema
            ).names
        )
