"""Storage for the named tables that jobs read and write."""

import json
import uuid
from bisect import bisect_left
from collections.abc import Callable, Collection
from itertools import count
from typing import NamedTuple, Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from scanledger.sources.filesystem import Files

_PARTITION_COLUMN = "table_part"


class TableStore(Protocol):
    """Interface for storing tables by name, implemented by `ParquetStore` and `scanledger.sources.jdbc.JdbcStore`."""

    def exists(self, name: str) -> bool:
        """Return whether the table exists."""

    def read(self, name: str) -> DataFrame:
        """Read the table."""

    def replace(self, name: str, df: DataFrame) -> None:
        """Atomically overwrite the table with ``df``, which may be derived from the same table."""

    def append(self, name: str, df: DataFrame) -> None:
        """Atomically append ``df`` to the table, creating the table if needed."""


class Manifest(NamedTuple):
    """A table snapshot: the schema and, for each partition, the compaction level and name of each folder."""

    number: int
    version: int
    schema: str | None
    parts: dict[str, list[tuple[int, str]]]


class ParquetStore:
    """Parquet tables under a root folder. Supports one writer per table at a time.

    Each write goes to a new folder and is committed by a numbered manifest, so readers get snapshot
    isolation and opening a table reads one small file. Appends use tiered compaction: every ``merge_every``
    folders at one level are merged into one at the next, which keeps both the folder count and write
    amplification low. Cleanup of superseded folders is left to the storage system's retention policy.

    A table may be split into numbered partitions, so that readers and writers access only those they need.
    """

    def __init__(self, spark: SparkSession, root: str, merge_every: int = 8):
        self.spark = spark
        self.root = root.rstrip("/")
        self.merge_every = merge_every
        self._files = Files(spark)

    def version(self, name: str) -> int:
        """Return the table's latest committed version, or 0 if there is none."""
        return self._manifest(name).version

    def exists(self, name: str) -> bool:
        return self._files.exists(self._manifest_path(name, 1))

    def read(self, name: str, parts: Collection[int] | None = None) -> DataFrame:
        """Read the table, or only the partitions in ``parts``."""
        manifest = self._manifest(name)
        if not manifest.version:
            raise LookupError(f"There is no table {name} in {self.root}")
        selected_parts = (
            manifest.parts
            if parts is None
            else manifest.parts.keys() & set(map(str, parts))
        )
        return self._open(
            name,
            manifest,
            [folder for part in selected_parts for _, folder in manifest.parts[part]],
        )

    def replace(
        self,
        name: str,
        df: DataFrame,
        version: int | None = None,
        part_of: Column | None = None,
        parts: Collection[int] | None = None,
    ) -> None:
        """Overwrite the table, or only the partitions in ``parts``, to which ``part_of`` must map every row of ``df``.

        This is a no-op if the table has already reached ``version``.
        """
        current = self._manifest(name)
        if version is None or version > current.version:
            retained = (
                {}
                if parts is None
                else {
                    part: entries
                    for part, entries in current.parts.items()
                    if int(part) not in parts
                }
            )
            written = {
                part: [(0, folder)]
                for part, folder in self._write(name, df, part_of).items()
            }
            self._commit(
                name,
                Manifest(
                    current.number + 1,
                    version or current.version + 1,
                    df.schema.json(),
                    retained | written,
                ),
            )

    def append(
        self,
        name: str,
        df: DataFrame,
        version: int | None = None,
        part_of: Column | None = None,
        reduce: Callable[[DataFrame], DataFrame] | None = None,
    ) -> None:
        """Append ``df`` to the table. This is a no-op if the table has already reached ``version``.

        ``reduce`` is applied during compaction and may drop superseded rows.
        """
        current = self._manifest(name)
        if version is not None and version <= current.version:
            return
        updated = Manifest(
            current.number + 1,
            version or current.version + 1,
            current.schema or df.schema.json(),
            current.parts,
        )
        folders_to_compact, target_levels = [], {}
        for part, folder in self._write(name, df, part_of).items():
            entries, level, candidates = updated.parts.setdefault(part, []), 0, [folder]
            while [
                entry_level for entry_level, _ in entries[1 - self.merge_every :]
            ] == [level] * (self.merge_every - 1):
                candidates += [entries.pop()[1] for _ in range(self.merge_every - 1)]
                level += 1
            if level:
                folders_to_compact, target_levels[part] = (
                    folders_to_compact + candidates,
                    level,
                )
            else:
                entries.append((0, folder))
        if folders_to_compact:
            merged = self._open(name, updated, folders_to_compact)
            for part, folder in self._write(
                name, reduce(merged) if reduce else merged, part_of, balanced=True
            ).items():
                updated.parts[part].append((target_levels[part], folder))
        self._commit(name, updated)

    def _open(self, name: str, manifest: Manifest, folders: list[str]) -> DataFrame:
        reader = self.spark.read.schema(
            StructType.fromJson(json.loads(manifest.schema))
        )
        return reader.parquet(*(f"{self.root}/{name}/{folder}" for folder in folders))

    def _write(
        self, name: str, df: DataFrame, part_of: Column | None, balanced: bool = False
    ) -> dict[str, str]:
        """Write ``df`` to a new folder and return a mapping from each written partition to its folder."""
        folder = uuid.uuid4().hex
        path = f"{self.root}/{name}/{folder}"
        if part_of is None:
            (df.hint("rebalance") if balanced else df).write.parquet(path)
            return {"0": folder}
        df.withColumn(_PARTITION_COLUMN, part_of).hint(
            "rebalance", _PARTITION_COLUMN
        ).write.parquet(path, partitionBy=_PARTITION_COLUMN)
        return {
            entry.split("=")[1]: f"{folder}/{entry}"
            for entry in self._files.sizes(path)
            if "=" in entry
        }

    def _commit(self, name: str, manifest: Manifest) -> None:
        path = self._manifest_path(name, manifest.number)
        self._files.write_text(f"{path}.unfinished", json.dumps(manifest._asdict()))
        self._files.replace(f"{path}.unfinished", path)

    def _manifest(self, name: str) -> Manifest:
        """Load the latest manifest. Manifest numbers are contiguous, so binary search avoids a directory listing."""

        def is_missing(number: int) -> bool:
            return not self._files.exists(self._manifest_path(name, number))

        upper_bound = next(1 << bits for bits in count() if is_missing(1 << bits))
        latest = (
            bisect_left(range(upper_bound), True, upper_bound // 2 + 1, key=is_missing)
            - 1
        )
        if not latest:
            return Manifest(0, 0, None, {})
        return Manifest(
            **json.loads(self._files.read_text(self._manifest_path(name, latest)))
        )

    def _manifest_path(self, name: str, number: int) -> str:
        return f"{self.root}/{name}/manifests/{number:010d}.json"
