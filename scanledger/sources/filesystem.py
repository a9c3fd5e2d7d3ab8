"""File operations that Spark's readers and writers lack, using the session's Hadoop configuration."""

import posixpath
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from urllib.parse import quote

from py4j.protocol import Py4JJavaError
from pyarrow import fs
from pyspark.sql import SparkSession

from scanledger.sources.s3 import S3

S3_SCHEMES = ("s3", "s3a")

_CONCAT_CAPABILITY = "fs.capability.paths.concat"


def resolve_task_filesystem(
    spark: SparkSession, path: str
) -> tuple[fs.FileSystem, str]:
    """Return the PyArrow file system that Python tasks use to access ``path``, and the path within it.

    S3 uses the session's S3A settings.
    """
    scheme, _, location = Files(spark).qualified(path).partition(":")
    if scheme == "file":
        return fs.LocalFileSystem(), location
    if scheme in S3_SCHEMES:
        return S3.of(spark).file_system(), location.strip("/")
    return fs.FileSystem.from_uri(f"{scheme}:{quote(location, safe='/:@')}")


class Files:
    """Wrapper around the Hadoop FileSystem API that resolves the file system from each path."""

    def __init__(self, spark: SparkSession):
        self._gateway = spark.sparkContext._gateway
        self._hadoop = self._gateway.jvm.org.apache.hadoop
        self._path = self._hadoop.fs.Path
        self._settings = spark._jsparkSession.sessionState().newHadoopConf()

    def exists(self, path: str) -> bool:
        """Return whether a file or directory exists at ``path``."""
        hadoop_fs, hadoop_path = self._locate(path)
        return hadoop_fs.exists(hadoop_path)

    def is_folder(self, path: str) -> bool:
        """Return whether ``path`` is an existing directory."""
        hadoop_fs, hadoop_path = self._locate(path)
        return (
            hadoop_fs.exists(hadoop_path)
            and hadoop_fs.getFileStatus(hadoop_path).isDirectory()
        )

    def qualified(self, path: str) -> str:
        """Return the fully qualified path, including its scheme, as Spark's file sources report it."""
        hadoop_fs, hadoop_path = self._locate(path)
        return hadoop_fs.makeQualified(hadoop_path).toString()

    def scheme(self, path: str) -> str:
        """Return the URI scheme of a path, such as ``file`` or ``s3a``."""
        return self.qualified(path).partition(":")[0]

    def sizes(self, folder: str) -> dict[str, int]:
        """Return the size in bytes of each directory entry, by name. A missing directory is treated as empty."""
        hadoop_fs, hadoop_path = self._locate(folder)
        entries = (
            hadoop_fs.listStatus(hadoop_path) if hadoop_fs.exists(hadoop_path) else []
        )
        return dict(
            sorted((entry.getPath().getName(), entry.getLen()) for entry in entries)
        )

    def make_folder(self, path: str) -> None:
        """Create a directory and any missing parents."""
        hadoop_fs, hadoop_path = self._locate(path)
        hadoop_fs.mkdirs(hadoop_path)

    def read_text(self, path: str) -> str:
        """Read a small UTF-8 file."""
        hadoop_fs, hadoop_path = self._locate(path)
        stream = hadoop_fs.open(hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, path: str, text: str = "") -> None:
        """Write a small UTF-8 file, such as a marker or a header."""
        hadoop_fs, hadoop_path = self._locate(path)
        stream = hadoop_fs.create(hadoop_path)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def joins_in_place(self, path: str) -> bool:
        """Return whether the file system supports native concatenation, as HDFS does."""
        hadoop_fs, hadoop_path = self._locate(path)
        return hadoop_fs.hasPathCapability(hadoop_path, _CONCAT_CAPABILITY)

    def concatenate(self, parts: Sequence[str], target: str) -> None:
        """Natively concatenate non-empty files into a new file in the same directory."""
        hadoop_fs, hadoop_path = self._locate(target)
        hadoop_fs.create(hadoop_path).close()
        hadoop_fs.concat(
            hadoop_path,
            self._java_array(self._path, [self._path(part) for part in parts]),
        )

    def replace(self, source: str, target: str) -> None:
        """Rename a completed file over ``target`` so that readers never see a partial write."""
        hadoop_fs, hadoop_path = self._locate(target)
        try:
            if hadoop_fs.rename(self._path(source), hadoop_path):
                return
        except Py4JJavaError:
            if not hadoop_fs.exists(hadoop_path):
                raise
        # On HDFS and S3A, renaming over an existing file requires the FileContext API.
        rename_enum = getattr(self._hadoop.fs, "Options$Rename")
        file_context = self._hadoop.fs.FileContext.getFileContext(
            hadoop_fs.getUri(), self._settings
        )
        file_context.rename(
            self._path(source),
            hadoop_path,
            self._java_array(rename_enum, [rename_enum.OVERWRITE]),
        )

    def exchange_folder(self, source: str, target: str) -> None:
        """Replace ``target`` with a completed directory, keeping the old one as a sibling ``_replaced-<id>`` backup."""
        backup_path = _make_sibling_path(target, "replaced")
        if self.exists(target):
            self.replace(target, backup_path)
        try:
            self.replace(source, target)
        finally:
            if self.exists(backup_path) and not self.exists(target):
                self.replace(backup_path, target)

    @contextmanager
    def scratch_beside(self, path: str) -> Iterator[str]:
        """Yield a temporary directory path next to ``path``, hidden from Spark's readers and deleted on exit."""
        temp_dir = _make_sibling_path(path, "unfinished")
        hadoop_fs, hadoop_path = self._locate(temp_dir)
        try:
            yield temp_dir
        finally:
            hadoop_fs.delete(hadoop_path, True)

    def _locate(self, path: str):
        hadoop_path = self._path(path)
        return hadoop_path.getFileSystem(self._settings), hadoop_path

    def _java_array(self, java_class, values: Sequence):
        array = self._gateway.new_array(java_class, len(values))
        for i, value in enumerate(values):
            array[i] = value
        return array


def _make_sibling_path(path: str, label: str) -> str:
    return posixpath.join(
        posixpath.dirname(path.rstrip("/")), f"_{label}-{uuid.uuid4().hex}"
    )
