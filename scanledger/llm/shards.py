"""Folders of binary shard files written by parallel tasks, tolerant of executor failures.

Each task attempt writes to unique file names. Committed files are listed in the manifest, a Parquet
table for which Spark commits one attempt per task, so orphan files from failed attempts are ignored.
"""

import uuid

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from scanledger.llm.frames import store
from scanledger.sources.filesystem import Files, resolve_task_filesystem


class ShardFolder:
    """Task-side access to a folder shared by all executors."""

    def __init__(self, spark: SparkSession, folder: str):
        self._store, self._path = resolve_task_filesystem(spark, folder)

    def create(self, suffix: str) -> tuple[str, pa.NativeFile]:
        """Create a uniquely named file and return its name and output stream."""
        name = f"{TaskContext.get().partitionId():06d}-{uuid.uuid4().hex}{suffix}"
        self._store.create_dir(self._path)
        return name, self._store.open_output_stream(
            f"{self._path}/{name}", compression=None
        )

    def open(self, name: str) -> pa.NativeFile:
        """Open a file for random-access reads."""
        return self._store.open_input_file(f"{self._path}/{name}")


def create_shard_folder(spark: SparkSession, folder: str) -> ShardFolder:
    """Return a `ShardFolder` for writing. Raise `FileExistsError` if it already has a manifest."""
    if Files(spark).exists(f"{folder}/manifest"):
        raise FileExistsError(f"{folder} has a manifest already")
    return ShardFolder(spark, folder)


def write_manifest(files: DataFrame, folder: str) -> DataFrame:
    """Commit a folder by writing its manifest: one row per file, with the name in the ``file`` column."""
    return store(files, f"{folder}/manifest")


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Read the manifest of committed files."""
    return spark.read.parquet(f"{folder}/manifest")


def read_partitioned_manifest(
    spark: SparkSession, folder: str, files_per_task: int = 2
) -> DataFrame:
    """Read the manifest and repartition it so each task reads only a few files."""
    files = read_manifest(spark, folder)
    n_files = files.count()
    return files.repartition(
        max(
            n_files // files_per_task,
            min(n_files, spark.sparkContext.defaultParallelism),
            1,
        )
    )
