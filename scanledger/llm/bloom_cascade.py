"""Bloom filter cascades (Larisch et al., 2017): exact set membership over a known universe in a few bytes per key.

Level 0 stores the member keys. Level 1 stores the non-members that are false positives of level 0,
level 2 the members that are false positives of level 1, and so on until a level has no false positives.
A key is a member if it passes an odd number of levels. Keys are identified by a 128-bit hash.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, arrow_udf, bit_or, lit, struct, xxhash64

from scanledger.llm.frames import scratch_tables
from scanledger.llm.tasks import CachedBroadcast
from scanledger.llm.words import mix64

# Maximum storage per member key across all levels: 32 probes at 1.44 bits each in the first, 8 in the second.
MAX_BYTES_PER_KEY = 8

_MAX_PROBES = 32


def key_hash(key: Column) -> Column:
    """Compute the pair of 64-bit hashes that identifies a key in a cascade."""
    return struct(xxhash64(key).alias("high"), xxhash64(lit(1), key).alias("low"))


@dataclass(frozen=True)
class BloomFilterSpec:
    """Bloom filter size and hash parameters. Each level has its own ``seed``, so false positives are independent."""

    bits: int
    probes: int
    seed: int

    def positions(self, keys: pa.StructArray) -> np.ndarray:
        """Return one row of bit positions per key."""
        high, low = (
            field.to_numpy().view(np.uint64)[:, None] for field in keys.flatten()
        )
        salts = np.arange(self.probes, dtype=np.uint64) + np.uint64(
            self.seed * _MAX_PROBES
        )
        return (mix64(mix64(high + salts) ^ low) % np.uint64(self.bits)).view(np.int64)


@dataclass(frozen=True)
class BloomCascade:
    """The filter spec and bit array (stored as 64-bit words) of each level."""

    levels: Sequence[tuple[BloomFilterSpec, np.ndarray]]

    def contains(self, keys: pa.StructArray) -> np.ndarray:
        """Test each key for membership. Exact for the members and universe the cascade was built from."""
        is_member = np.zeros(len(keys), bool)
        candidates = np.arange(len(keys))
        for shape, words in self.levels:
            positions = shape.positions(keys.take(candidates))
            candidates = candidates[
                (words[positions >> 6] >> (positions & 63) & 1).all(axis=1)
            ]
            is_member[candidates] ^= True
        return is_member


def build_cascade(
    members_df: DataFrame, universe_df: DataFrame, min_probes: int = 8
) -> BloomCascade:
    """Build a cascade from two DataFrames with `key_hash` values in the ``key`` column. Duplicates are allowed.

    Bits are set on the executors, and only the finished filters are collected. The universe is scanned but
    not shuffled: only the few keys that pass the first level are anti-joined against the members.
    """
    spark, levels = members_df.sparkSession, []
    with scratch_tables(spark) as materialize:
        build_df, probe_df = materialize(
            members_df.select("key").distinct()
        ), universe_df.select("key")
        n_build_keys, n_probe_keys = build_df.count(), probe_df.count()
        while n_build_keys:
            # Use enough probes that the next level is no larger than this one.
            probes = min(
                max((n_probe_keys // n_build_keys).bit_length(), min_probes),
                _MAX_PROBES,
            )
            shape = BloomFilterSpec(
                64 * math.ceil(n_build_keys * probes / math.log(2) / 64),
                probes,
                len(levels),
            )
            levels.append((shape, _set_bits(build_df, shape)))
            level_broadcast = CachedBroadcast(spark, BloomCascade(levels[-1:]))
            false_positives_df = probe_df.filter(
                contains_any(level_broadcast, array("key"))
            )
            if len(levels) == 1:
                false_positives_df = false_positives_df.distinct().join(
                    build_df, "key", "left_anti"
                )
            build_df, probe_df = materialize(false_positives_df), build_df
            n_build_keys, n_probe_keys = build_df.count(), n_build_keys
            level_broadcast.release()
    return BloomCascade(levels)


def contains_any(cascade: CachedBroadcast[BloomCascade], keys: Column) -> Column:
    """Check whether an array of `key_hash` values contains any member of the cascade."""

    def has_member(key_lists: pa.Array) -> pa.Array:
        row_ids = np.repeat(
            np.arange(len(key_lists)), key_lists.value_lengths().to_numpy()
        )
        return pa.array(
            np.bincount(
                row_ids[cascade.value.contains(key_lists.flatten())],
                minlength=len(key_lists),
            )
            > 0
        )

    return arrow_udf(has_member, "boolean")(keys)


def _set_bits(keys_df: DataFrame, shape: BloomFilterSpec) -> np.ndarray:
    masks_df = keys_df.mapInArrow(partial(_bits, shape), "word long, bits long")
    merged_masks = masks_df.groupBy("word").agg(bit_or("bits").alias("bits")).toArrow()
    words = np.zeros(shape.bits // 64, np.int64)
    words[merged_masks["word"].to_numpy()] = merged_masks["bits"].to_numpy()
    return words


def _bits(
    shape: BloomFilterSpec, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        positions = shape.positions(batch["key"]).ravel()
        yield pa.record_batch({"word": positions >> 6, "bits": 1 << (positions & 63)})
